-- The holdings and the sum insured in force in each month in which any starts or ends.
WITH holdings AS (
    SELECT * FROM policy_records
    WHERE customer_id IS NOT NULL AND policy_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, policy_id ORDER BY feed_day DESC NULLS LAST, record_id DESC) = 1
), spans AS (
    SELECT feed_region, total_policy_amt, date_trunc('month', policy_start_dt)::DATE AS enters,
        date_trunc('month', policy_end_dt)::DATE AS leaves
    FROM holdings
    WHERE policy_start_dt <= policy_end_dt
), months AS (
    SELECT DISTINCT feed_region, unnest([enters, leaves]) AS month_start FROM spans
)
SELECT feed_region, month_start, count(*) FILTER (enters = month_start) AS started,
    count(*) FILTER (leaves = month_start) AS ended,
    count(*) FILTER (leaves > month_start) AS in_force,
    coalesce(sum(total_policy_amt) FILTER (leaves > month_start), 0) AS sum_insured
FROM months JOIN spans USING (feed_region)
WHERE month_start BETWEEN enters AND leaves
GROUP BY feed_region, month_start
