-- The tests of the whole log, with a row for every monitored column.
-- uses: monitored_columns, sample_tests
SELECT * REPLACE (
    coalesce(baseline_count, 0) AS baseline_count,
    coalesce(current_count, 0) AS current_count,
    coalesce(categories, 0) AS categories,
    coalesce(method, 'z_test') AS method,
    coalesce(threshold, 0.05) AS threshold
)
FROM monitored_columns
LEFT JOIN (FROM sample_tests WHERE comparison = 'log') USING (column_name)
