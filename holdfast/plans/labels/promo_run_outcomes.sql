-- uses: dated_billing
WITH purchases AS (
    SELECT msno, day, bool_and(actual_amount_paid IS NOT DISTINCT FROM 0) AS is_free
    FROM dated_billing WHERE NOT cancels GROUP BY msno, day
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY msno ORDER BY day)
        - row_number() OVER (PARTITION BY msno, is_free ORDER BY day) AS run
    FROM purchases
),
runs AS (
    SELECT msno, min(day) AS first_date, max(day) AS last_date, count(*) AS free_dates
    FROM numbered WHERE is_free GROUP BY msno, run
),
renewed AS (
    SELECT
        *,
        (
            SELECT expiry FROM dated_billing AS known WHERE known.msno = runs.msno AND day <= last_date
            ORDER BY day DESC, cancels DESC, expiry DESC LIMIT 1
        ) AS expiry_date,
        (SELECT min(day) FROM purchases WHERE purchases.msno = runs.msno AND day > last_date) AS renewal_date
    FROM runs
),
shortened AS (
    SELECT *, least(expiry_date, (
        SELECT min(expiry) FROM dated_billing AS later
        WHERE later.msno = renewed.msno AND day > last_date AND cancels
            AND (renewal_date IS NULL OR day < renewal_date)
    )) AS effective_expiry
    FROM renewed
)
SELECT
    msno, first_date, last_date, free_dates, expiry_date, effective_expiry, renewal_date,
    CASE
        WHEN renewal_date - effective_expiry <= 30 THEN 'converted'
        WHEN renewal_date IS NULL AND effective_expiry + 30 > (SELECT max(day) FROM dated_billing) THEN 'open'
        ELSE 'churned'
    END AS outcome
FROM shortened
