-- Premiums more than twenty times above or below their product's lower median.
WITH priced AS (
    SELECT record_id, policy_id, premium_amt FROM policy_records WHERE premium_amt > 0
), medians AS (
    SELECT policy_id, list(premium_amt ORDER BY premium_amt)[(count(*) + 1) // 2] AS median_premium
    FROM priced
    GROUP BY policy_id
    HAVING count(*) >= 20
)
SELECT record_id, policy_id, premium_amt, median_premium,
    if(premium_amt > median_premium, 'high', 'low') AS side
FROM priced JOIN medians USING (policy_id)
WHERE premium_amt > 20 * median_premium::DECIMAL(28,2)
   OR 20 * premium_amt::DECIMAL(28,2) < median_premium
