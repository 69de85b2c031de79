-- The size of each warehouse table, and its rows without an address key.
WITH mentioned AS (
    SELECT DISTINCT unnest([
        dob, effective_start_dt, effective_end_dt, policy_start_dt, policy_end_dt,
        next_premium_dt, actual_premium_paid_dt]) AS full_date
    FROM policy_records
), addresses AS (
    SELECT
        row_number() OVER (ORDER BY min(record_id)) AS address_id,
        coalesce(country, '') AS country, coalesce(region, '') AS region,
        coalesce(state_or_province, '') AS state_or_province, coalesce(city, '') AS city,
        coalesce(postal_code, '') AS postal_code
    FROM policy_records
    GROUP BY 2, 3, 4, 5, 6
), customers AS (
    SELECT * FROM policy_records
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY record_id) = 1
)
SELECT 'dim_date' AS table_name, count(full_date) AS row_count, 0::BIGINT AS rows_without_address
FROM mentioned
UNION ALL
SELECT 'dim_address', count(*), 0 FROM addresses
UNION ALL
SELECT 'dim_policy', count(*), 0 FROM (SELECT DISTINCT policy_id FROM policy_records)
UNION ALL
SELECT 'dim_customer', count(*),
    count(*) FILTER (country || region || state_or_province || city || postal_code IS NULL)
FROM customers
UNION ALL
SELECT 'fact_policy_payments', count(*),
    count(*) FILTER (country || region || state_or_province || city || postal_code IS NULL)
FROM policy_records
