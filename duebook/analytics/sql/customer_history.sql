-- Every version of each customer's segment, marital status and address.
WITH daily AS (
    SELECT customer_id, feed_day, struct_pack(
        customer_segment, marital_status, region, state_or_province, city, postal_code) AS state
    FROM policy_records
    WHERE customer_id IS NOT NULL AND feed_day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, feed_day ORDER BY record_id DESC) = 1
), changes AS (
    SELECT * FROM daily
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY feed_day)
)
SELECT customer_id, (row_number() OVER days)::INT AS version, unnest(state),
    feed_day AS valid_from_day, lead(feed_day) OVER days AS valid_to_day,
    lead(feed_day) OVER days IS NULL AS is_current
FROM changes
WINDOW days AS (PARTITION BY customer_id ORDER BY feed_day)
