-- uses: request_errors
SELECT
    to_timestamp(3600 * floor(epoch(received_at) / 3600)) AS window_start,
    count(*) AS request_count,
    count(*) FILTER (is_unreadable IS NULL) AS accepted,
    count(*) FILTER (is_unreadable) AS unreadable,
    count(*) FILTER (NOT is_unreadable) AS invalid,
    (unreadable + invalid) / request_count AS error_rate
FROM score_requests
LEFT JOIN (SELECT DISTINCT request_id, field_name = 'body' AS is_unreadable FROM request_errors) USING (request_id)
GROUP BY window_start
