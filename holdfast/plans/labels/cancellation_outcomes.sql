-- uses: dated_billing
WITH cancelled AS (
    SELECT msno, day AS cancel_date, count(*) AS cancellations, min(expiry) AS expiry_date
    FROM dated_billing
    WHERE cancels
    GROUP BY msno, day
),
bought AS (
    SELECT msno, day AS next_purchase_date, max(payment_plan_days) AS next_plan_days
    FROM dated_billing
    WHERE NOT cancels
    GROUP BY msno, day
)
SELECT
    cancelled.*,
    next_purchase_date,
    next_plan_days,
    CASE
        WHEN next_purchase_date IS NULL THEN 'none'
        WHEN next_purchase_date = cancel_date THEN 'same_day'
        WHEN next_purchase_date - expiry_date <= 30 THEN 'in_time'
        ELSE 'late'
    END AS outcome
FROM cancelled
ASOF LEFT JOIN bought ON cancelled.msno = bought.msno AND cancel_date <= next_purchase_date
