-- The rows and the missing keys of each file.
WITH checked AS (
    SELECT source_file, regexp_full_match(
        coalesce(COLUMNS('^(customer_id|cust_id|policy_id)$'), ''),
        '[\t-\r\x{85}\pZ]*(nan|None)?[\t-\r\x{85}\pZ]*') AS 'no_\1'
    FROM combined_feed
)
SELECT source_file, count(*) AS rows_loaded,
    count(*) FILTER (no_customer_id AND no_cust_id) AS missing_customer_id,
    count(*) FILTER (no_policy_id) AS missing_policy_id,
    count(*) FILTER ((no_customer_id AND no_cust_id) OR no_policy_id) AS flagged_rows,
    flagged_rows * 50 > rows_loaded AS alert
FROM checked
GROUP BY source_file
