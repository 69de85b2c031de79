-- The moves between policy types from each holding of a customer to their next.
WITH holdings AS (
    SELECT * FROM policy_records
    WHERE customer_id IS NOT NULL AND policy_id IS NOT NULL AND policy_start_dt IS NOT NULL
      AND trim(policy_type, ' ') <> '' AND policy_type NOT LIKE '%1900%'
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, policy_id ORDER BY feed_day DESC NULLS LAST, record_id DESC) = 1
), neighbours AS (
    SELECT customer_id, lag(policy_type) OVER starts AS from_type, policy_type AS to_type,
        policy_start_dt - lag(policy_start_dt) OVER starts AS gap
    FROM holdings
    WINDOW starts AS (PARTITION BY customer_id ORDER BY policy_start_dt, policy_id)
)
SELECT from_type, to_type, count(*) AS switches, count(DISTINCT customer_id) AS customers,
    avg(gap) AS avg_gap_days
FROM neighbours
WHERE from_type <> to_type
GROUP BY from_type, to_type
