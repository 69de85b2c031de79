-- Totals by region, policy type and due year, with subtotals and a grand total.
WITH labelled AS (
    SELECT customer_id, premium_amt, total_policy_amt, year(next_premium_dt)::INT AS due_year,
        if(trim(region, ' ') <> '', region, NULL) AS region,
        if(trim(policy_type, ' ') <> '' AND policy_type NOT LIKE '%1900%', policy_type, NULL)
            AS policy_type
    FROM policy_records
)
SELECT (3 - grouping(region) - grouping(policy_type) - grouping(due_year))::INT AS level,
    region, policy_type, due_year, count(*) AS row_count, count(DISTINCT customer_id) AS customers,
    sum(premium_amt) AS total_premium, sum(total_policy_amt) AS total_policy_amount
FROM labelled
GROUP BY ROLLUP (region, policy_type, due_year)
