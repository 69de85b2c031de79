-- The incoming premiums per region and business week, without rows over 14 days late.
WITH once AS (
    SELECT DISTINCT *,
        coalesce(make_timestamp(epoch_us(received_at))::DATE - batch_date > 14, false) AS too_late
    FROM incoming_records
)
SELECT feed_region, date_trunc('week', batch_date)::DATE AS week_start,
    count(*) FILTER (NOT too_late) AS accepted_rows, count(*) FILTER (too_late) AS too_late_rows,
    sum(premium_amt) FILTER (NOT too_late) AS premium
FROM once
GROUP BY ALL
