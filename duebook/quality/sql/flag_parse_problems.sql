-- The date and amount cells that have a value but cannot be read.
WITH cells AS (
    SELECT row_id, column_name, source_file, raw_value,
        regexp_replace(raw_value, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS text,
        regexp_replace(
            translate(text, ',$', ''), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS bare,
        column_name IN ('dob', 'date_of_birth') OR ends_with(column_name, '_dt') AS is_date
    FROM combined_feed UNPIVOT (raw_value FOR column_name IN (
        dob, date_of_birth, effective_start_dt, effective_end_dt, policy_start_dt, policy_end_dt,
        next_premium_dt, actual_premium_paid_dt,
        premium_amt, premium_amount, total_policy_amt, premium_amt_paid_tilldate))
)
SELECT row_id, column_name, source_file, raw_value, if(is_date, 'bad_date', 'bad_amount') AS issue
FROM cells
WHERE text NOT IN ('', 'nan', 'None') AND CASE
    WHEN is_date AND regexp_full_match(text, '\d{1,2}/\d{1,2}/\d{4}|\d{4}-\d\d-\d\d')
        THEN coalesce(year(try_strptime(text, ['%m/%d/%Y', '%Y-%m-%d'])), 0) = 0
    WHEN NOT is_date AND regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN try_cast(bare AS DECIMAL(18,2)) IS NULL AND abs(try_cast(bare AS DOUBLE)) > 1
    ELSE true END
