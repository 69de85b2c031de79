-- The products of each real policy type.
WITH products AS (
    SELECT * FROM policy_records
    QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY record_id) = 1
)
SELECT policy_type, count(*) AS policy_count
FROM products
WHERE trim(policy_type, ' ') <> '' AND policy_type NOT LIKE '%1900%'
GROUP BY policy_type
ORDER BY policy_count DESC, policy_type
