-- The gaps of two or more terms between neighbouring installments of a holding.
WITH installments AS (
    SELECT * FROM policy_records
    WHERE customer_id IS NOT NULL AND policy_id IS NOT NULL AND next_premium_dt IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, policy_id, next_premium_dt
        ORDER BY actual_premium_paid_dt IS NULL, record_id DESC) = 1
), neighbours AS (
    SELECT customer_id, policy_id,
        lag(next_premium_dt) OVER by_due AS after_due, next_premium_dt AS before_due,
        lag(premium_amt) OVER by_due AS premium,
        CASE lower(trim(lag(policy_term) OVER by_due, ' '))
            WHEN 'monthly' THEN 1 WHEN 'quarterly' THEN 3 WHEN 'semiannual' THEN 6
            WHEN 'half yearly' THEN 6 WHEN 'annual' THEN 12 END AS step
    FROM installments
    WINDOW by_due AS (PARTITION BY customer_id, policy_id ORDER BY next_premium_dt)
)
SELECT customer_id, policy_id, after_due, before_due,
    (date_diff('month', after_due, before_due) // step - 1)::INT AS missing_installments,
    premium::DECIMAL(38, 2) * missing_installments AS missing_premium
FROM neighbours
WHERE missing_installments > 0
