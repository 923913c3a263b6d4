-- uses: log_tests
SELECT
    column_name, baseline_count, current_count, distance, baseline_deviation,
    wasserstein_score AS score, wasserstein_score >= 0.1 AS drifted
FROM log_tests
WHERE column_name != 'gender'
