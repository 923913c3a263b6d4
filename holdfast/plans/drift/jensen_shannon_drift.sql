-- uses: log_tests
SELECT column_name, baseline_count, current_count, categories, jensen_shannon AS score, jensen_shannon >= 0.1 AS drifted
FROM log_tests
WHERE column_name IN ('city', 'gender', 'registered_via')
