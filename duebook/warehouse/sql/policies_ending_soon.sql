-- The records whose policy ends in the year from 2025-01-01.
WITH customers AS (
    SELECT * FROM policy_records
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY record_id) = 1
), homes AS (
    SELECT customer_id, customer_name, region FROM customers
    WHERE customer_id IS NOT NULL AND trim(region, ' ') <> ''
      AND country || region || state_or_province || city || postal_code IS NOT NULL
), products AS (
    SELECT * FROM policy_records
    QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY record_id) = 1
)
SELECT r.policy_id, products.policy_name, r.policy_end_dt AS policy_end_date,
    homes.customer_name, homes.region
FROM policy_records r
JOIN homes ON r.customer_id = homes.customer_id
JOIN products ON r.policy_id = products.policy_id
WHERE r.policy_end_dt >= DATE '2025-01-01' AND r.policy_end_dt < DATE '2026-01-01'
ORDER BY policy_end_date, r.policy_id
