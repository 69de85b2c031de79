-- Each record's fee at 0.5% of the premium per completed month late.
WITH counted AS (
    SELECT record_id, premium_amt::DECIMAL(24,2) AS premium,
        date_diff('month', next_premium_dt, actual_premium_paid_dt)
            - (day(actual_premium_paid_dt) < day(next_premium_dt))::INT AS months,
        if(months < 0, 0, months)::INT AS months_late,
        (months_late * 0.005)::DECIMAL(9,4) AS fee_rate
    FROM policy_records
)
SELECT record_id, months_late, fee_rate,
    round(premium * fee_rate, 2)::DECIMAL(38,2) AS late_fee, premium + late_fee AS amount_payable
FROM counted
