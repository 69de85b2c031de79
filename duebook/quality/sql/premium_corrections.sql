-- Each change of an installment's amount from one feed day to a later one.
WITH daily AS (
    SELECT * FROM policy_records
    WHERE customer_id IS NOT NULL AND policy_id IS NOT NULL AND next_premium_dt IS NOT NULL
        AND premium_amt IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (
        PARTITION BY customer_id, policy_id, next_premium_dt, feed_day)
)
SELECT customer_id, policy_id, next_premium_dt, feed_day, record_id,
    lag(premium_amt) OVER (
        PARTITION BY customer_id, policy_id, next_premium_dt ORDER BY feed_day NULLS FIRST
    ) AS old_amount,
    premium_amt AS new_amount,
    new_amount::DECIMAL(38, 2) - old_amount AS correction
FROM daily
QUALIFY old_amount != new_amount
