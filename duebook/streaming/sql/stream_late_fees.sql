-- One charge for each distinct incoming late payment.
WITH payments AS (
    SELECT customer_id, policy_id, next_premium_dt, actual_premium_paid_dt, premium_amt, region,
        (actual_premium_paid_dt - next_premium_dt)::INT AS late_days, min(record_id) AS record_id
    FROM incoming_records
    WHERE customer_id IS NOT NULL AND policy_id IS NOT NULL AND premium_amt IS NOT NULL
      AND late_days > 0
    GROUP BY ALL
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
SELECT * EXCLUDE (record_id, flat_fee, percentage_fee),
    (flat_fee + percentage_fee)::DECIMAL(38,2) AS late_fee_amount
FROM priced
