-- The incoming late payments by the region that the master knows for their customer.
WITH customers AS (
    SELECT * FROM policy_records
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY record_id) = 1
), homes AS (
    SELECT customer_id, customer_name, region FROM customers
    WHERE customer_id IS NOT NULL AND trim(region, ' ') <> ''
      AND country || region || state_or_province || city || postal_code IS NOT NULL
), late AS (
    SELECT DISTINCT *, actual_premium_paid_dt - next_premium_dt AS delay
    FROM incoming_records
    WHERE delay > 0
)
SELECT homes.region, count(*) AS late_rows, avg(delay) AS avg_delay_days,
    sum(premium_amt::DOUBLE * 0.025 * delay / 30) AS estimated_late_fees
FROM late LEFT JOIN homes USING (customer_id)
GROUP BY homes.region
