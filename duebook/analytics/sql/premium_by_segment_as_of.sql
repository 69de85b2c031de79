-- Installments by due month and the segment last reported for the customer by the due date.
WITH installments AS (
    SELECT *, actual_premium_paid_dt - next_premium_dt AS delay FROM policy_records
    WHERE customer_id IS NOT NULL AND policy_id IS NOT NULL AND next_premium_dt IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, policy_id, next_premium_dt
        ORDER BY actual_premium_paid_dt IS NULL, record_id DESC) = 1
), segmented AS (
    SELECT i.next_premium_dt, i.premium_amt, known.customer_segment
    FROM installments i LEFT JOIN policy_records known
        ON known.customer_id = i.customer_id AND known.customer_segment IS NOT NULL
        AND known.batch_date <= i.next_premium_dt
    QUALIFY row_number() OVER (
        PARTITION BY i.record_id ORDER BY known.batch_date DESC, known.record_id DESC) = 1
)
SELECT date_trunc('month', next_premium_dt)::DATE AS due_month, customer_segment AS segment,
    count(*) AS installments, sum(premium_amt) AS premium
FROM segmented
GROUP BY ALL
