-- Each installment after the incoming batch, and what the batch did to it.
WITH stored AS (
    SELECT *, actual_premium_paid_dt - next_premium_dt AS delay FROM policy_records
    WHERE customer_id IS NOT NULL AND policy_id IS NOT NULL AND next_premium_dt IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, policy_id, next_premium_dt
        ORDER BY actual_premium_paid_dt IS NULL, record_id DESC) = 1
), sent AS (
    SELECT *, actual_premium_paid_dt - next_premium_dt AS delay FROM incoming_records
    WHERE customer_id IS NOT NULL AND policy_id IS NOT NULL AND next_premium_dt IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, policy_id, next_premium_dt
        ORDER BY actual_premium_paid_dt IS NULL, record_id DESC) = 1
), compared AS (
    SELECT customer_id, policy_id, next_premium_dt, stored.record_id IS NULL AS is_new,
        stored.premium_amt AS old_premium, stored.actual_premium_paid_dt AS old_paid,
        sent.record_id IS NOT NULL AND (sent.delay IS NOT NULL OR stored.delay IS NULL) AS replaces,
        if(replaces, sent.premium_amt, old_premium) AS premium,
        if(replaces, sent.actual_premium_paid_dt, old_paid) AS paid
    FROM stored FULL JOIN sent USING (customer_id, policy_id, next_premium_dt)
)
SELECT customer_id, policy_id, next_premium_dt, premium AS premium_amt,
    paid AS actual_premium_paid_dt,
    CASE WHEN is_new THEN 'inserted'
        WHEN old_paid IS NULL AND paid IS NOT NULL THEN 'settled'
        WHEN premium IS DISTINCT FROM old_premium OR paid IS DISTINCT FROM old_paid THEN 'corrected'
        ELSE 'unchanged' END AS action
FROM compared
