-- Each feed day on which a customer's marital status changed.
WITH daily AS (
    SELECT customer_id, feed_day, lower(trim(marital_status, ' ')) AS status
    FROM policy_records
    WHERE customer_id IS NOT NULL AND feed_day IS NOT NULL AND status <> ''
    QUALIFY row_number() OVER (PARTITION BY customer_id, feed_day ORDER BY record_id DESC) = 1
)
SELECT customer_id, feed_day, lag(feed_day) OVER days AS previous_day,
    lag(status) OVER days AS old_status, status AS new_status
FROM daily
WINDOW days AS (PARTITION BY customer_id ORDER BY feed_day)
QUALIFY old_status <> new_status
