-- The master's addresses, and after them those that only the incoming batch has.
WITH delivered AS (
    SELECT false AS is_incoming, * FROM policy_records
    UNION ALL
    SELECT true, * FROM incoming_records
)
SELECT row_number() OVER (ORDER BY min((is_incoming, record_id))) AS address_id,
    coalesce(country, '') AS country, coalesce(region, '') AS region,
    coalesce(state_or_province, '') AS state_or_province, coalesce(city, '') AS city,
    coalesce(postal_code, '') AS postal_code, bool_and(is_incoming) AS is_new
FROM delivered
GROUP BY 2, 3, 4, 5, 6
