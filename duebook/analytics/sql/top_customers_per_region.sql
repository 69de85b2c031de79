-- Each region's ten customers with the highest latest running totals.
WITH holdings AS (
    SELECT * FROM policy_records
    WHERE customer_id IS NOT NULL AND policy_id IS NOT NULL
      AND premium_amt_paid_tilldate IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, policy_id ORDER BY feed_day DESC NULLS LAST, record_id DESC) = 1
), payers AS (
    SELECT customer_id, count(*) AS policies, sum(premium_amt_paid_tilldate) AS paid_to_date,
        first(region ORDER BY feed_day DESC NULLS LAST, record_id DESC) AS region,
        first(customer_name ORDER BY feed_day DESC NULLS LAST, record_id DESC) AS customer_name
    FROM holdings
    GROUP BY customer_id
)
SELECT region,
    (row_number() OVER (PARTITION BY region ORDER BY paid_to_date DESC, customer_id))::INT
        AS position,
    customer_id, customer_name, policies, paid_to_date
FROM payers
WHERE trim(region, ' ') <> ''
QUALIFY position <= 10
