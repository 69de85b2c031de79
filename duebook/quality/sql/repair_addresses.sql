-- The incomplete addresses that agree with the majority place of their postal code.
WITH parts AS (
    SELECT record_id, postal_code,
        CASE WHEN trim(region, ' ') != '' THEN region END AS region,
        CASE WHEN trim(state_or_province, ' ') != '' THEN state_or_province END AS state,
        CASE WHEN trim(city, ' ') != '' THEN city END AS city
    FROM policy_records
    WHERE trim(postal_code, ' ') != ''
), places AS (
    SELECT postal_code, region, state, city
    FROM parts
    WHERE region || state || city IS NOT NULL
    GROUP BY postal_code, region, state, city
    QUALIFY count(*) >= 3 AND 2 * count(*) > sum(count(*)) OVER (PARTITION BY postal_code)
)
SELECT record_id, postal_code, places.region, places.state AS state_or_province, places.city,
    list_where(
        ['region', 'state_or_province', 'city'],
        [parts.region IS NULL, parts.state IS NULL, parts.city IS NULL]) AS filled_columns
FROM parts JOIN places USING (postal_code)
WHERE parts.region || parts.state || parts.city IS NULL
    AND coalesce(parts.region, places.region) = places.region
    AND coalesce(parts.state, places.state) = places.state
    AND coalesce(parts.city, places.city) = places.city
