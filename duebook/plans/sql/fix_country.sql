-- The master with one country label.
SELECT * EXCLUDE (source_file, feed_region, feed_day, batch_date, received_at)
    REPLACE ('United States' AS country)
FROM policy_records
