-- The delay of paid installments by age at policy start and gender.
WITH installments AS (
    SELECT *, actual_premium_paid_dt - next_premium_dt AS delay FROM policy_records
    WHERE customer_id IS NOT NULL AND policy_id IS NOT NULL AND next_premium_dt IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, policy_id, next_premium_dt
        ORDER BY actual_premium_paid_dt IS NULL, record_id DESC) = 1
)
SELECT if(policy_start_dt >= dob, (policy_start_dt - dob) // 3650 * 10, NULL)::INT AS age_band,
    CASE WHEN lower(trim(gender, ' ')) IN ('m', 'male') THEN 'Male'
        WHEN lower(trim(gender, ' ')) IN ('f', 'female') THEN 'Female'
        ELSE 'Other' END AS gender,
    count(*) AS payments, avg((delay > 0)::INT) AS late_share, avg(delay) AS avg_delay_days,
    median(delay::DOUBLE) AS median_delay_days
FROM installments
WHERE delay IS NOT NULL
GROUP BY 1, 2
