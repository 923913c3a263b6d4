-- The subscribers who expire in each month, as known on the day before it begins.
-- uses: dated_billing
SELECT month_start, msno, day AS decided_on, expiry AS expiry_date, cancels AS cancelled
FROM (SELECT DISTINCT msno, date_trunc('month', expiry)::DATE AS month_start FROM dated_billing)
JOIN dated_billing USING (msno)
WHERE day < month_start
QUALIFY row_number() OVER (PARTITION BY msno, month_start ORDER BY day DESC, cancels DESC, expiry DESC) = 1
    AND expiry BETWEEN month_start AND last_day(month_start)
