-- The regional premium report, rebuilt in full from the master and the incoming batch.
WITH delivered AS (
    SELECT false AS is_incoming, * FROM policy_records
    UNION ALL
    SELECT DISTINCT true, * FROM incoming_records
), homes AS (
    SELECT customer_id, region FROM delivered
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY is_incoming, record_id) = 1
        AND trim(region, ' ') <> ''
        AND country || region || state_or_province || city || postal_code IS NOT NULL
)
SELECT homes.region, sum(premium_amt) AS total_premium,
    sum(total_policy_amt) AS total_policy_amount,
    sum(premium_amt) FILTER (is_incoming) AS added_premium
FROM delivered JOIN homes USING (customer_id)
GROUP BY homes.region
