-- Each monthly cohort with its renewals and labels.
-- uses: dated_billing, monthly_cohorts
WITH renewed AS (
    SELECT *, (
        SELECT min(day) FROM dated_billing AS later
        WHERE later.msno = monthly_cohorts.msno AND day >= month_start AND NOT cancels
    ) AS renewal_date
    FROM monthly_cohorts
),
shortened AS (
    SELECT *, least(expiry_date, (
        SELECT min(expiry) FROM dated_billing AS later
        WHERE later.msno = renewed.msno AND day >= month_start AND cancels
            AND (renewal_date IS NULL OR day < renewal_date)
    )) AS effective_expiry
    FROM renewed
)
SELECT
    month_start, msno, expiry_date, effective_expiry, renewal_date,
    (renewal_date - effective_expiry)::INT AS gap_days,
    CASE WHEN gap_days <= 30 THEN 0 ELSE 1 END::BIGINT AS is_churn
FROM shortened
