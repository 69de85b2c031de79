-- How the country fix treats each spelling.
WITH keyed AS (
    SELECT country, source_file,
        regexp_replace(lower(coalesce(country, '')), '[.\t-\r\x{85}\pZ]', '', 'g') AS country_key
    FROM combined_feed
)
SELECT country_key,
    CASE WHEN country_key IN ('', 'nan', 'none') THEN 'missing'
        WHEN country_key IN ('us', 'usa', 'unitedstates', 'unitedstatesofamerica') THEN 'known'
        WHEN country_key LIKE '%united%' THEN 'contains_united'
        ELSE 'default' END AS rule,
    count(*) AS row_count, count(DISTINCT country) AS spellings,
    count(DISTINCT source_file) AS files
FROM keyed
GROUP BY country_key
