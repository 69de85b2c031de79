-- The gaps, padding, variety and length of every raw column.
WITH cells AS (
    SELECT column_name, raw_value,
        regexp_replace(raw_value, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS text
    FROM combined_feed UNPIVOT (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
), filled AS (
    SELECT *, count(*) OVER (PARTITION BY column_name, text) AS copies
    FROM cells
    WHERE text NOT IN ('', 'nan', 'None')
), names AS (
    SELECT column_name FROM (DESCRIBE combined_feed) WHERE column_name <> 'row_id'
)
SELECT column_name, (SELECT count(*) FROM combined_feed) - count(text) AS missing_rows,
    count(text) AS filled_rows, count(*) FILTER (text <> raw_value) AS padded_rows,
    count(DISTINCT text) AS distinct_values, max(length(text))::INT AS max_length,
    first(text ORDER BY copies DESC, text) AS top_value, coalesce(max(copies), 0) AS top_rows
FROM names LEFT JOIN filled USING (column_name)
GROUP BY column_name
