-- Each record once per rule that it breaks.
WITH checked AS (
    SELECT record_id, source_file,
        dob > policy_start_dt AS born_after_start,
        policy_end_dt < policy_start_dt AS ends_before_start,
        next_premium_dt < policy_start_dt OR next_premium_dt > policy_end_dt AS due_outside_cover,
        premium_amt <= 0 AS premium_not_positive,
        premium_amt > total_policy_amt AS premium_above_cover,
        policy_type LIKE '%1900%' OR trim(policy_type, ' ') = '' AS junk_policy_type
    FROM policy_records
)
SELECT record_id, rule, source_file
FROM checked UNPIVOT (is_broken FOR rule IN (COLUMNS(* EXCLUDE (record_id, source_file))))
WHERE is_broken
