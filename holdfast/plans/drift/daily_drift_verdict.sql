-- uses: sample_tests, dated_predictions
SELECT
    log_date,
    line_count,
    count(drifted)::INT AS scored_columns,
    coalesce(list(column_name ORDER BY column_name) FILTER (drifted), []) AS drifted_columns,
    avg(drifted::INT) AS drift_share,
    drift_share >= 0.5 AS dataset_drift
FROM (SELECT log_date, count(*) AS line_count FROM dated_predictions GROUP BY log_date)
LEFT JOIN (FROM sample_tests WHERE comparison = 'day') USING (log_date)
GROUP BY log_date, line_count
