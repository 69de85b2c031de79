-- The facts of the master without its re-sent files and with the delivery behind it.
WITH delivered AS (
    SELECT 'master' AS origin, 0 AS turn, * FROM policy_records
    UNION ALL
    SELECT DISTINCT 'incoming', 1, * FROM incoming_records
), addresses AS (
    SELECT coalesce(country, '') AS country, coalesce(region, '') AS region,
        coalesce(state_or_province, '') AS state_or_province, coalesce(city, '') AS city,
        coalesce(postal_code, '') AS postal_code,
        row_number() OVER (ORDER BY min([turn, record_id])) AS address_id
    FROM delivered
    GROUP BY 1, 2, 3, 4, 5
), book AS (
    SELECT *, (actual_premium_paid_dt - next_premium_dt)::INT AS days_delay,
        (100 * premium_amt::DECIMAL(38, 2))::HUGEINT * greatest(days_delay, 0) AS cent_days,
        sign(cent_days) * ((50 * abs(cent_days) + 3) // 6) AS fee_millionths
    FROM delivered LEFT JOIN addresses USING (country, region, state_or_province, city, postal_code)
    WHERE origin = 'incoming' OR source_file NOT IN (SELECT source_file FROM incoming_records)
)
SELECT origin, record_id, customer_id AS customer_key, policy_id,
    strftime(next_premium_dt, '%Y%m%d')::INT AS next_premium_date_id,
    strftime(actual_premium_paid_dt, '%Y%m%d')::INT AS actual_premium_paid_date_id,
    premium_amt, days_delay, fee_millionths::DECIMAL(30, 0) * 0.000001 AS late_fee_est, address_id,
    IF(customer_id IS NULL, NULL, first_value(customer_name) OVER customer) AS customer_name,
    IF(customer_id IS NULL, NULL, first_value(address_id) OVER customer) AS customer_address_id,
    IF(policy_id IS NULL, NULL, first_value(policy_type) OVER product) AS policy_type
FROM book
WINDOW customer AS (PARTITION BY customer_id ORDER BY turn, record_id),
    product AS (PARTITION BY policy_id ORDER BY turn, record_id)
