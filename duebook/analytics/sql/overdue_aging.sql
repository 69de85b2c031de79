-- The installments that were overdue on 2024-12-01, by age.
WITH installments AS (
    SELECT *, actual_premium_paid_dt - next_premium_dt AS delay FROM policy_records
    WHERE customer_id IS NOT NULL AND policy_id IS NOT NULL AND next_premium_dt IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, policy_id, next_premium_dt
        ORDER BY actual_premium_paid_dt IS NULL, record_id DESC) = 1
), overdue AS (
    SELECT *, DATE '2024-12-01' - next_premium_dt AS days
    FROM installments
    WHERE days > 0 AND coalesce(actual_premium_paid_dt > DATE '2024-12-01', true)
)
SELECT feed_region,
    CASE WHEN days > 180 THEN '181+' WHEN days > 90 THEN '91-180' WHEN days > 60 THEN '61-90'
        WHEN days > 30 THEN '31-60' ELSE '1-30' END AS bucket,
    count(*) AS installments, count(DISTINCT customer_id) AS customers, sum(premium_amt) AS amount,
    sum(premium_amt::DOUBLE * 0.025 * days / 30) AS accrued_fees
FROM overdue
GROUP BY ALL
