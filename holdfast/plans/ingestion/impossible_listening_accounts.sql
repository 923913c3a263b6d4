-- uses: calendar
SELECT
    msno,
    count(*) AS log_rows,
    count(DISTINCT day) AS listening_days,
    count(DISTINCT day) FILTER (day_secs > 86400) AS impossible_days,
    min(day) FILTER (day_secs > 86400) AS first_impossible_date,
    count(*) FILTER (total_secs > 86400) AS clamped_rows,
    max(day_secs) AS max_day_secs
FROM (
    SELECT msno, day, total_secs, sum(total_secs) OVER (PARTITION BY msno, day) AS day_secs
    FROM user_logs
    JOIN calendar ON number = date
    WHERE msno IS NOT NULL AND total_secs > 0 AND NOT isnan(total_secs)
)
GROUP BY msno
HAVING max_day_secs > 86400
