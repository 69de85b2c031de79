-- The records that regional reports count, and why they leave out the others.
WITH outcomes AS (
    SELECT customer_id, CASE
        WHEN country || region || state_or_province || city || postal_code IS NULL
            THEN 'incomplete_address'
        WHEN trim(region, ' ') = '' THEN 'blank_region'
        ELSE 'reported' END AS first_outcome
    FROM policy_records
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY record_id) = 1
)
SELECT feed_region, coalesce(first_outcome, 'no_customer') AS outcome, count(*) AS row_count,
    count(DISTINCT customer_id) AS customers, sum(premium_amt) AS premium
FROM policy_records LEFT JOIN outcomes USING (customer_id)
GROUP BY ALL
