-- What each of the three methods would charge, with every fee rounded to cents.
WITH payments AS (
    SELECT *, actual_premium_paid_dt - next_premium_dt AS late_days,
        date_diff('month', next_premium_dt, actual_premium_paid_dt)
            - (day(actual_premium_paid_dt) < day(next_premium_dt))::INT AS months,
        (premium_amt::DECIMAL(28,2) * 100)::HUGEINT AS cents
    FROM policy_records
    WHERE actual_premium_paid_dt > next_premium_dt AND premium_amt IS NOT NULL
), priced AS (
    SELECT p.*, r.rule_id, coalesce(r.flat_fee, 0) AS flat_fee,
        round(p.premium_amt::DECIMAL(28,2) * coalesce(r.pct_fee, 0), 2) AS percentage_fee
    FROM payments p LEFT JOIN late_fee_rules r
        ON p.late_days > 0
        AND (r.region IS NULL OR r.region = p.region)
        AND (r.due_month IS NULL OR r.due_month = month(p.next_premium_dt))
        AND (r.min_days IS NULL OR p.late_days >= r.min_days)
        AND (r.max_days IS NULL OR p.late_days <= r.max_days)
    QUALIFY row_number() OVER (
        PARTITION BY p.record_id ORDER BY r.priority NULLS LAST, r.rule_id) = 1
)
SELECT feed_region, year(next_premium_dt)::INT AS due_year, count(*) AS late_rows,
    sum(sign(cents) * ((abs(cents) * late_days + 600) // 1200))::DECIMAL(35,0) * 0.01
        AS prorated_fees,
    sum(sign(cents) * ((abs(cents) * months + 100) // 200))::DECIMAL(35,0) * 0.01 AS monthly_fees,
    sum(flat_fee + percentage_fee) AS rule_fees
FROM priced
GROUP BY ALL
