-- Each distinct record, with how often and on which feed days it was sent.
SELECT min(record_id) AS record_id,
    * EXCLUDE (record_id, source_file, feed_region, feed_day, batch_date, received_at),
    count(*) AS copies, min(feed_day) AS first_feed_day, max(feed_day) AS last_feed_day
FROM policy_records
GROUP BY ALL
