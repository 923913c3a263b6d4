SELECT
    to_timestamp(60 * (floor(epoch(received_at) / 60) - minutes_back)) AS window_start,
    window_start + INTERVAL 5 MINUTES AS window_end,
    count(*) AS request_count,
    count(*) / 300 AS requests_per_second
FROM (SELECT received_at, unnest(range(5)) AS minutes_back FROM score_requests)
GROUP BY window_start
