-- Each record priced by its winning fee rule.
WITH payments AS (
    SELECT *, CASE WHEN actual_premium_paid_dt < next_premium_dt THEN 0
        ELSE actual_premium_paid_dt - next_premium_dt END::INT AS late_days
    FROM policy_records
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
SELECT record_id, late_days, rule_id, flat_fee,
    if(rule_id IS NULL, 0, priced.percentage_fee)::DECIMAL(38,2) AS percentage_fee,
    if(rule_id IS NULL, 0, flat_fee + priced.percentage_fee)::DECIMAL(38,2) AS late_fee_amount
FROM priced
