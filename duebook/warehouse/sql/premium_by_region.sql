-- Premiums and policy amounts by the customer's first region.
WITH customers AS (
    SELECT * FROM policy_records
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY record_id) = 1
), homes AS (
    SELECT customer_id, customer_name, region FROM customers
    WHERE customer_id IS NOT NULL AND trim(region, ' ') <> ''
      AND country || region || state_or_province || city || postal_code IS NOT NULL
)
SELECT homes.region, sum(premium_amt) AS total_premium, sum(total_policy_amt) AS total_policy_amount
FROM policy_records JOIN homes USING (customer_id)
GROUP BY homes.region
ORDER BY total_premium DESC NULLS LAST, homes.region
