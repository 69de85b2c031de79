-- The payments, one term after another, whose running total is not the earlier one plus premium.
WITH installments AS (
    SELECT * FROM policy_records
    WHERE customer_id IS NOT NULL AND policy_id IS NOT NULL AND next_premium_dt IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, policy_id, next_premium_dt
        ORDER BY actual_premium_paid_dt IS NULL, record_id DESC) = 1
), neighbours AS (
    SELECT *,
        date_diff('month', lag(next_premium_dt) OVER by_due, next_premium_dt) AS months,
        lag(premium_amt_paid_tilldate::DECIMAL(38, 2)) OVER by_due + premium_amt AS expected_total,
        CASE lower(trim(lag(policy_term) OVER by_due, ' '))
            WHEN 'monthly' THEN 1 WHEN 'quarterly' THEN 3 WHEN 'semiannual' THEN 6
            WHEN 'half yearly' THEN 6 WHEN 'annual' THEN 12 END AS step
    FROM installments
    WHERE actual_premium_paid_dt IS NOT NULL
    WINDOW by_due AS (PARTITION BY customer_id, policy_id ORDER BY next_premium_dt)
)
SELECT record_id, customer_id, policy_id, next_premium_dt, expected_total,
    premium_amt_paid_tilldate AS reported_total
FROM neighbours
WHERE months = step AND reported_total != expected_total
