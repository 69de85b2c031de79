-- Each record once per key that it lacks.
WITH records AS (
    SELECT * EXCLUDE (source_file, feed_region, feed_day, batch_date, received_at)
    FROM policy_records
)
SELECT *, 'missing_customer_id' AS issue FROM records WHERE customer_id IS NULL
UNION ALL
SELECT *, 'missing_policy_id' FROM records WHERE policy_id IS NULL
