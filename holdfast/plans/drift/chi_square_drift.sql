-- uses: log_tests
SELECT
    column_name, baseline_count, current_count,
    chi_square AS statistic,
    CASE WHEN chi_square IS NOT NULL THEN degrees_of_freedom END AS degrees_of_freedom,
    CASE WHEN chi_square IS NOT NULL THEN unseen_categories END AS unseen_categories,
    chi_square_p_value AS p_value,
    chi_square_p_value < 0.05 AS drifted
FROM log_tests
WHERE column_name IN ('city', 'gender', 'registered_via')
