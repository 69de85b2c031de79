-- The new, changed and repeated installments of each region's daily feed.
WITH reports AS (
    SELECT *, (
        customer_id, customer_name, customer_segment, marital_status, gender, dob,
        effective_start_dt, effective_end_dt, policy_type_id, policy_type, policy_type_desc,
        policy_id, policy_name, premium_amt, policy_term, policy_start_dt, policy_end_dt,
        next_premium_dt, actual_premium_paid_dt, country, region, state_or_province, city,
        postal_code, total_policy_amt, premium_amt_paid_tilldate) AS content
    FROM policy_records
    WHERE customer_id IS NOT NULL AND policy_id IS NOT NULL AND next_premium_dt IS NOT NULL
      AND feed_day IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, policy_id, next_premium_dt, feed_day ORDER BY record_id DESC) = 1
), compared AS (
    SELECT feed_day, feed_region, row_number() OVER days = 1 AS is_new,
        content IS NOT DISTINCT FROM lag(content) OVER days AS is_repeated
    FROM reports
    WINDOW days AS (PARTITION BY customer_id, policy_id, next_premium_dt ORDER BY feed_day)
)
SELECT feed_day, feed_region, count(*) FILTER (is_new) AS new_rows,
    count(*) FILTER (NOT is_new AND NOT is_repeated) AS changed_rows,
    count(*) FILTER (is_repeated) AS repeated_rows
FROM compared
GROUP BY feed_day, feed_region
