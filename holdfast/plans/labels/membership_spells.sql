-- uses: dated_billing
WITH purchases AS (
    SELECT
        msno,
        day,
        coalesce(max(expiry) FILTER (cancels), max(expiry)) AS expiry,
        count(*) FILTER (NOT cancels AND is_auto_renew = 1) > 0 AS auto_renews,
        lead(day) OVER (PARTITION BY msno ORDER BY day) AS renewal
    FROM dated_billing
    GROUP BY msno, day
    HAVING NOT bool_and(cancels)
),
terms AS (
    SELECT
        bought.msno,
        bought.day,
        auto_renews,
        greatest(bought.day, least(bought.expiry, min(later.expiry))) AS ends
    FROM purchases AS bought
    LEFT JOIN (SELECT * FROM dated_billing WHERE cancels) AS later
        ON later.msno = bought.msno AND later.day > bought.day AND later.day < coalesce(renewal, DATE 'infinity')
    GROUP BY bought.msno, bought.day, bought.expiry, auto_renews
),
marked AS (
    SELECT *, coalesce(day - lag(ends) OVER (PARTITION BY msno ORDER BY day) > 30, true) AS opens FROM terms
),
spells AS (
    SELECT
        msno,
        start_date,
        arg_max(ends, day) AS end_date,
        count(*) AS purchase_dates,
        arg_min(auto_renews, day) AS began_with_auto_renew,
        (SELECT max(day) - 30 FROM dated_billing) AS settled
    FROM (SELECT *, max(day) FILTER (opens) OVER (PARTITION BY msno ORDER BY day) AS start_date FROM marked)
    GROUP BY msno, start_date
)
SELECT
    * EXCLUDE (settled),
    end_date <= settled AS has_churned,
    CASE WHEN start_date <= settled THEN least(end_date, settled) - start_date END AS observed_days
FROM spells
