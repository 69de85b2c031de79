-- The mean delay and the punctual payments of each real policy type.
WITH products AS (
    SELECT * FROM policy_records
    QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY record_id) = 1
), payments AS (
    SELECT policy_id, actual_premium_paid_dt - next_premium_dt AS delay FROM policy_records
)
SELECT policy_type, avg(delay) AS avg_delay_days,
    count(*) FILTER (delay <= 0) AS on_time_or_early, count(*) AS total_payments
FROM payments JOIN products USING (policy_id)
WHERE trim(policy_type, ' ') <> '' AND policy_type NOT LIKE '%1900%'
GROUP BY policy_type
ORDER BY avg_delay_days NULLS FIRST, policy_type
