-- The dues collected within each horizon that a month had passed in full by 2025-01-01.
WITH installments AS (
    SELECT * FROM policy_records
    WHERE customer_id IS NOT NULL AND policy_id IS NOT NULL AND next_premium_dt IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, policy_id, next_premium_dt
        ORDER BY actual_premium_paid_dt IS NULL, record_id DESC) = 1
), horizons AS (
    SELECT *, unnest([0, 30, 60, 90, 180]) AS days_after_due FROM installments WHERE premium_amt > 0
)
SELECT feed_region, date_trunc('month', next_premium_dt)::DATE AS due_month, days_after_due,
    sum(premium_amt) AS amount_due,
    coalesce(
        sum(premium_amt) FILTER (actual_premium_paid_dt <= next_premium_dt + days_after_due),
        0) AS amount_collected,
    amount_collected / amount_due AS collected_share
FROM horizons
WHERE last_day(next_premium_dt) + days_after_due <= DATE '2025-01-01'
GROUP BY feed_region, due_month, days_after_due
