-- uses: hourly_bin_distances, dated_predictions
SELECT
    window_start + INTERVAL 1 HOUR AS checked_at,
    line_count,
    count(drifted)::INT AS scored_columns,
    (count(*) FILTER (drifted))::INT AS drifted_count,
    avg(drifted::INT) AS drift_share,
    max(score) AS max_score,
    drift_share >= 0.5 AS dataset_drift
FROM (SELECT DISTINCT window_start, count(*) OVER (ORDER BY window_start) AS line_count FROM dated_predictions)
LEFT JOIN (FROM hourly_bin_distances WHERE is_cumulative) USING (window_start)
GROUP BY window_start, line_count
