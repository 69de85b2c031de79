-- Each noticed installment with its first payment, judged by a deadline of 720 hours.
WITH matches AS (
    SELECT customer_id, policy_id, next_premium_dt,
        min(received_at) FILTER (actual_premium_paid_dt IS NULL) AS noticed_at,
        min(received_at) FILTER (actual_premium_paid_dt IS NOT NULL) AS settled_at,
        epoch_us(noticed_at) + 720 * 3600000000 AS deadline
    FROM incoming_records
    WHERE customer_id IS NOT NULL AND policy_id IS NOT NULL AND next_premium_dt IS NOT NULL
    GROUP BY customer_id, policy_id, next_premium_dt
)
SELECT * EXCLUDE (deadline), CASE
    WHEN epoch_us(settled_at) <= deadline THEN 'settled'
    WHEN epoch_us(settled_at) > deadline THEN 'settled_late'
    WHEN deadline < (SELECT epoch_us(max(received_at)) FROM incoming_records) THEN 'overdue'
    ELSE 'open' END AS status
FROM matches
WHERE noticed_at IS NOT NULL
