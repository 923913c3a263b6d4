-- uses: log_tests, flatten_prediction_log
SELECT
    column_name, baseline_count, current_count, method, score, threshold, drifted,
    avg(drifted::INT) OVER () AS drift_share,
    drift_share >= 0.5 AS dataset_drift
FROM log_tests
WHERE EXISTS (FROM flatten_prediction_log)
