-- Each holding's due dates in the year from 2025-01-01.
WITH holdings AS (
    SELECT * FROM policy_records
    WHERE customer_id IS NOT NULL AND policy_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, policy_id ORDER BY feed_day DESC NULLS LAST, record_id DESC) = 1
), terms (term, months) AS (
    VALUES ('monthly', 1), ('quarterly', 3), ('semiannual', 6), ('half yearly', 6), ('annual', 12)
), stepped AS (
    SELECT *, unnest(range(months, 12 * (2026 - year(next_premium_dt)), months)) AS months_on
    FROM holdings JOIN terms ON term = lower(trim(policy_term, ' '))
)
SELECT customer_id, policy_id, (next_premium_dt + to_months(months_on::INT))::DATE AS due_date,
    premium_amt
FROM stepped
WHERE year(due_date) = 2025
  AND coalesce(due_date <= policy_end_dt, true) AND coalesce(due_date <= effective_end_dt, true)
