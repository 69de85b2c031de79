-- Premiums due and collected per region and month, with the running balance.
WITH installments AS (
    SELECT *, actual_premium_paid_dt - next_premium_dt AS delay FROM policy_records
    WHERE customer_id IS NOT NULL AND policy_id IS NOT NULL AND next_premium_dt IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, policy_id, next_premium_dt
        ORDER BY actual_premium_paid_dt IS NULL, record_id DESC) = 1
), entries AS (
    SELECT feed_region, next_premium_dt AS booked, premium_amt AS due, 0 AS collected
    FROM installments
    UNION ALL
    SELECT feed_region, actual_premium_paid_dt, 0, premium_amt FROM installments
), months AS (
    SELECT feed_region, date_trunc('month', booked)::DATE AS month_start,
        sum(due) AS amount_due, sum(collected) AS amount_collected
    FROM entries
    WHERE booked IS NOT NULL AND due IS NOT NULL AND collected IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(amount_due - amount_collected) OVER (PARTITION BY feed_region ORDER BY month_start)
    AS open_balance
FROM months
