-- The logged predictions that have a timestamp, with its day and hour in UTC.
-- uses: flatten_prediction_log
SELECT
    *,
    timezone('UTC', logged_at)::DATE AS log_date,
    timezone('UTC', date_trunc('hour', timezone('UTC', logged_at))) AS window_start
FROM flatten_prediction_log
WHERE logged_at IS NOT NULL
