-- The premium of each first region, by the region that the records name.
WITH customers AS (
    SELECT * FROM policy_records
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY record_id) = 1
), homes AS (
    SELECT customer_id, customer_name, region FROM customers
    WHERE customer_id IS NOT NULL AND trim(region, ' ') <> ''
      AND country || region || state_or_province || city || postal_code IS NOT NULL
)
SELECT homes.region AS first_region, if(trim(r.region, ' ') <> '', r.region, NULL) AS record_region,
    count(*) AS row_count, count(DISTINCT customer_id) AS customers, sum(premium_amt) AS premium
FROM policy_records r JOIN homes USING (customer_id)
GROUP BY ALL
