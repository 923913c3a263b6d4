-- uses: feature_rules, feature_failure_cases
SELECT
    column_name,
    rule,
    true AS type_ok,
    (SELECT count(*) FROM cohort) AS checked_rows,
    count(msno) AS failures,
    NOT EXISTS (FROM feature_failure_cases) AS table_passed
FROM feature_rules
LEFT JOIN feature_failure_cases USING (column_name, rule)
GROUP BY column_name, rule
