-- The expected holdings in each delay state after up to twelve more installments.
WITH RECURSIVE installments AS (
    SELECT *, actual_premium_paid_dt - next_premium_dt AS delay FROM policy_records
    WHERE customer_id IS NOT NULL AND policy_id IS NOT NULL AND next_premium_dt IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, policy_id, next_premium_dt
        ORDER BY actual_premium_paid_dt IS NULL, record_id DESC) = 1
), states AS (
    SELECT *, CASE WHEN delay IS NULL THEN 'unpaid' WHEN delay > 30 THEN 'very_late'
        WHEN delay > 0 THEN 'late' ELSE 'on_time' END AS state
    FROM installments
), moves AS (
    SELECT feed_region, state,
        lead(state) OVER (PARTITION BY customer_id, policy_id ORDER BY next_premium_dt) AS target
    FROM states
), chances AS (
    SELECT state, target, count(*) / sum(count(*)) OVER (PARTITION BY state) AS chance
    FROM moves
    WHERE target IS NOT NULL
    GROUP BY state, target
), projected AS (
    SELECT feed_region, 0 AS step, state, count(*)::DOUBLE AS holdings
    FROM moves
    WHERE target IS NULL
    GROUP BY feed_region, state
    UNION ALL
    SELECT feed_region, step + 1, coalesce(target, state), sum(holdings * coalesce(chance, 1))
    FROM projected LEFT JOIN chances USING (state)
    WHERE step < 12
    GROUP BY 1, 2, 3
), listed AS (
    SELECT DISTINCT feed_region, step, unnest(['on_time', 'late', 'very_late', 'unpaid']) AS state
    FROM projected
)
SELECT feed_region, step, state, coalesce(holdings, 0) AS expected_holdings
FROM listed LEFT JOIN projected USING (feed_region, step, state)
