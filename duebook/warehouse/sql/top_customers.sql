-- The ten customer names with the highest summed paid-to-date amounts.
WITH customers AS (
    SELECT * FROM policy_records
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY record_id) = 1
)
SELECT customers.customer_name, sum(r.premium_amt_paid_tilldate) AS paid_to_date
FROM policy_records r JOIN customers USING (customer_id)
GROUP BY customers.customer_name
HAVING paid_to_date IS NOT NULL
ORDER BY paid_to_date DESC, customers.customer_name NULLS FIRST
LIMIT 10
