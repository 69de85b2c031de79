-- Each customer's latest version after the incoming batch, and what the batch did to it.
WITH stored AS (
    SELECT customer_id, feed_day, struct_pack(
        customer_name, customer_segment, marital_status, gender, dob,
        country, region, state_or_province, city, postal_code) AS details
    FROM policy_records
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY feed_day DESC NULLS LAST, record_id DESC) = 1
), sent AS (
    SELECT customer_id, feed_day, struct_pack(
        customer_name, customer_segment, marital_status, gender, dob,
        country, region, state_or_province, city, postal_code) AS details
    FROM incoming_records
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY feed_day DESC NULLS LAST, record_id DESC) = 1
), compared AS (
    SELECT customer_id, stored, sent, CASE
        WHEN stored.customer_id IS NULL THEN 'inserted'
        WHEN sent.customer_id IS NULL THEN 'untouched'
        WHEN sent.feed_day < stored.feed_day
            OR (sent.feed_day IS NULL AND stored.feed_day IS NOT NULL) THEN 'stale'
        WHEN sent.details IS DISTINCT FROM stored.details THEN 'updated'
        ELSE 'unchanged' END AS action
    FROM stored FULL JOIN sent USING (customer_id)
), kept AS (
    SELECT customer_id, action, if(action IN ('untouched', 'stale'), stored, sent) AS latest
    FROM compared
)
SELECT customer_id, action, latest.feed_day, unnest(latest.details) FROM kept
