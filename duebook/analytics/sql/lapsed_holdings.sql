-- The holdings whose installments had all been open since more than 60 days before 2025-01-01.
WITH installments AS (
    SELECT * FROM policy_records
    WHERE customer_id IS NOT NULL AND policy_id IS NOT NULL AND next_premium_dt IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, policy_id, next_premium_dt
        ORDER BY actual_premium_paid_dt IS NULL, record_id DESC) = 1
), due AS (
    SELECT * FROM installments WHERE next_premium_dt < DATE '2025-01-01'
), paid AS (
    SELECT customer_id, policy_id, max(next_premium_dt) AS last_paid_due
    FROM installments
    WHERE actual_premium_paid_dt <= DATE '2025-01-01'
    GROUP BY ALL
)
SELECT customer_id, policy_id, last_paid_due, min(next_premium_dt) AS first_unpaid_due,
    (DATE '2025-01-01' - first_unpaid_due)::INT AS days_overdue,
    count(*) AS unpaid_installments, sum(premium_amt) AS arrears
FROM due LEFT JOIN paid USING (customer_id, policy_id)
WHERE coalesce(next_premium_dt > last_paid_due, true)
GROUP BY customer_id, policy_id, last_paid_due
HAVING days_overdue > 60
