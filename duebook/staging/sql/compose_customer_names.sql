-- Whole names from the name column and the name parts.
WITH trimmed AS (
    SELECT row_id,
        regexp_replace(COLUMNS('^customer.*name'), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
    FROM combined_feed
), present AS (
    SELECT row_id, nullif(nullif(nullif(COLUMNS('^customer'), ''), 'nan'), 'None') FROM trimmed
), parts AS (
    SELECT *, coalesce(customer_last_name, customer_last_name_1) AS last_name FROM present
)
SELECT row_id,
    coalesce(customer_name, nullif(concat_ws(' ', customer_first_name, last_name), ''))
        AS composed_name,
    coalesce(
        nullif(concat_ws(' ', customer_first_name, customer_middle_name, last_name), ''),
        customer_name) AS full_name
FROM parts
