-- The customers of each region.
WITH customers AS (
    SELECT * FROM policy_records
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY record_id) = 1
), homes AS (
    SELECT customer_id, customer_name, region FROM customers
    WHERE customer_id IS NOT NULL AND trim(region, ' ') <> ''
      AND country || region || state_or_province || city || postal_code IS NOT NULL
)
SELECT region, count(*) AS customers FROM homes GROUP BY region ORDER BY customers DESC, region
