-- The day that each valid date number in the tables names.
SELECT number, try_strptime(number::VARCHAR, '%Y%m%d')::DATE AS day
FROM (
    SELECT transaction_date AS number FROM billing_events
    UNION SELECT membership_expire_date FROM billing_events
    UNION SELECT date FROM user_logs
    UNION SELECT registration_init_time FROM members
)
WHERE number BETWEEN 10000000 AND 99999999 AND try_strptime(number::VARCHAR, '%Y%m%d') IS NOT NULL
