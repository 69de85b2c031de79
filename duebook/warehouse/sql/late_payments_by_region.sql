-- The mean delay and estimated fees of late payments by the customer's first region.
WITH customers AS (
    SELECT * FROM policy_records
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY record_id) = 1
), homes AS (
    SELECT customer_id, customer_name, region FROM customers
    WHERE customer_id IS NOT NULL AND trim(region, ' ') <> ''
      AND country || region || state_or_province || city || postal_code IS NOT NULL
), payments AS (
    SELECT *, actual_premium_paid_dt - next_premium_dt AS delay FROM policy_records
)
SELECT homes.region, avg(delay) AS avg_delay_days,
    sum(premium_amt::DOUBLE * 0.025 * delay / 30) AS estimated_late_fees
FROM payments JOIN homes USING (customer_id)
WHERE delay > 0
GROUP BY homes.region
ORDER BY avg_delay_days DESC, homes.region
