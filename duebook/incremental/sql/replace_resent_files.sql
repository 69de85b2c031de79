-- Each file's rows before and after the incoming files replace their earlier versions.
WITH stored AS (
    SELECT source_file, count(*) AS n, sum(premium_amt) AS premium FROM policy_records GROUP BY 1
), sent AS (
    SELECT source_file, count(*) AS n, sum(premium_amt) AS premium
    FROM (SELECT DISTINCT * FROM incoming_records)
    GROUP BY 1
)
SELECT source_file,
    CASE WHEN sent.n IS NULL THEN 'kept' WHEN stored.n IS NULL THEN 'added'
        ELSE 'replaced' END AS action,
    coalesce(stored.n, 0) AS rows_before, coalesce(sent.n, stored.n) AS rows_after,
    if(sent.n IS NULL, stored.premium, sent.premium) AS premium_after
FROM stored FULL JOIN sent USING (source_file)
