-- The late records that each rule matches and wins, and those that no rule covers.
WITH payments AS (
    SELECT *, actual_premium_paid_dt - next_premium_dt AS late_days FROM policy_records
    WHERE actual_premium_paid_dt > next_premium_dt
), matches AS (
    SELECT r.rule_id,
        row_number() OVER (PARTITION BY record_id ORDER BY priority NULLS LAST, rule_id) AS place
    FROM payments p LEFT JOIN late_fee_rules r
        ON (r.region IS NULL OR r.region = p.region)
        AND (r.due_month IS NULL OR r.due_month = month(p.next_premium_dt))
        AND (r.min_days IS NULL OR p.late_days >= r.min_days)
        AND (r.max_days IS NULL OR p.late_days <= r.max_days)
)
SELECT rule_id,
    CASE WHEN count(place) = 0 THEN 'unused' WHEN min(place) > 1 THEN 'shadowed'
        ELSE 'active' END AS status,
    count(place) AS matched_rows, count(*) FILTER (place = 1) AS won_rows
FROM late_fee_rules LEFT JOIN matches USING (rule_id)
GROUP BY rule_id
UNION ALL
SELECT NULL, 'uncovered', count(*), count(*) FROM matches WHERE rule_id IS NULL
