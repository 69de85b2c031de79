-- The runs of three or more late installments of a holding.
WITH installments AS (
    SELECT *, actual_premium_paid_dt - next_premium_dt AS delay FROM policy_records
    WHERE customer_id IS NOT NULL AND policy_id IS NOT NULL AND next_premium_dt IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, policy_id, next_premium_dt
        ORDER BY actual_premium_paid_dt IS NULL, record_id DESC) = 1
), runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY customer_id, policy_id ORDER BY next_premium_dt)
        - row_number() OVER (
            PARTITION BY customer_id, policy_id, delay > 0 ORDER BY next_premium_dt) AS run
    FROM installments
)
SELECT customer_id, policy_id, min(next_premium_dt) AS first_due, max(next_premium_dt) AS last_due,
    count(*) AS installments, sum(delay)::BIGINT AS total_delay_days,
    max(delay)::INT AS max_delay_days
FROM runs
WHERE delay > 0
GROUP BY customer_id, policy_id, run
HAVING count(*) >= 3
