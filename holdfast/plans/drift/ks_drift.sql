-- uses: log_tests
SELECT
    column_name, baseline_count, current_count,
    ks_statistic AS statistic, ks_p_value AS p_value, ks_p_value < 0.05 AS drifted
FROM log_tests
WHERE column_name != 'gender'
