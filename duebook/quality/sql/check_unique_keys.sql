-- The customer and policy ids that have more than one combination of attributes.
SELECT 'customer' AS dimension, customer_id AS key_value,
    count(DISTINCT (
        customer_name, customer_segment, marital_status, gender, dob, country, region,
        state_or_province, city, postal_code)) AS versions,
    count(*) AS row_count,
    list_filter([
        if(count(DISTINCT [customer_name]) > 1, 'customer_name', NULL),
        if(count(DISTINCT [customer_segment]) > 1, 'customer_segment', NULL),
        if(count(DISTINCT [marital_status]) > 1, 'marital_status', NULL),
        if(count(DISTINCT [gender]) > 1, 'gender', NULL),
        if(count(DISTINCT [dob]) > 1, 'dob', NULL),
        if(count(DISTINCT [country]) > 1, 'country', NULL),
        if(count(DISTINCT [region]) > 1, 'region', NULL),
        if(count(DISTINCT [state_or_province]) > 1, 'state_or_province', NULL),
        if(count(DISTINCT [city]) > 1, 'city', NULL),
        if(count(DISTINCT [postal_code]) > 1, 'postal_code', NULL)
    ], lambda name: name IS NOT NULL) AS differing_columns
FROM policy_records
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING versions > 1
UNION ALL
SELECT 'policy' AS dimension, policy_id AS key_value,
    count(DISTINCT (
        policy_name, policy_type_id, policy_type, policy_type_desc, policy_term)) AS versions,
    count(*) AS row_count,
    list_filter([
        if(count(DISTINCT [policy_name]) > 1, 'policy_name', NULL),
        if(count(DISTINCT [policy_type_id]) > 1, 'policy_type_id', NULL),
        if(count(DISTINCT [policy_type]) > 1, 'policy_type', NULL),
        if(count(DISTINCT [policy_type_desc]) > 1, 'policy_type_desc', NULL),
        if(count(DISTINCT [policy_term]) > 1, 'policy_term', NULL)
    ], lambda name: name IS NOT NULL) AS differing_columns
FROM policy_records
WHERE policy_id IS NOT NULL
GROUP BY policy_id
HAVING versions > 1
