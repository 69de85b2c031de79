-- Whether each region's feed of each day came, and whether on time.
WITH dated AS (
    SELECT *, make_timestamp(epoch_us(received_at))::DATE - batch_date AS lag_days
    FROM policy_records
    WHERE feed_day IS NOT NULL
), expected AS (
    SELECT feed_region, unnest((SELECT list(DISTINCT feed_day) FROM dated)) AS feed_day
    FROM (SELECT DISTINCT feed_region FROM dated)
)
SELECT feed_region, feed_day, count(DISTINCT source_file) AS files, count(record_id) AS row_count,
    count(*) FILTER (lag_days > 0) AS late_rows, max(lag_days)::INT AS max_lag_days,
    CASE WHEN row_count = 0 THEN 'missing'
        WHEN count(lag_days) = 0 THEN 'undated'
        WHEN min(lag_days) > 0 THEN 'late'
        WHEN max(lag_days) > 0 THEN 'partly_late'
        ELSE 'on_time' END AS status
FROM expected LEFT JOIN dated USING (feed_region, feed_day)
GROUP BY feed_region, feed_day
