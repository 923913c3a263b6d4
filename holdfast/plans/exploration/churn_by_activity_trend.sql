-- uses: build_master_features
SELECT
    CASE
        WHEN recent = 0 AND previous = 0 THEN 'dormant'
        WHEN recent = 0 THEN 'stopped'
        WHEN previous = 0 THEN 'started'
        WHEN recent < previous THEN 'falling'
        WHEN recent > previous THEN 'rising'
        ELSE 'steady'
    END AS trend,
    count(*) AS user_count,
    avg(is_churn) FILTER (is_churn IN (0, 1)) AS churn_rate,
    avg(recent - previous) AS avg_change
FROM (SELECT is_churn, recent_30_active_days AS recent, previous_30_active_days AS previous FROM build_master_features)
GROUP BY trend
