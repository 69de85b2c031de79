-- The latest incoming record of each holding.
WITH holdings AS (
    SELECT * FROM incoming_records
    WHERE customer_id IS NOT NULL AND policy_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, policy_id ORDER BY feed_day DESC NULLS LAST, record_id DESC) = 1
)
SELECT customer_id, policy_id, record_id, feed_day, premium_amt, next_premium_dt,
    actual_premium_paid_dt, policy_end_dt, total_policy_amt, premium_amt_paid_tilldate
FROM holdings
