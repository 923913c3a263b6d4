-- uses: feature_numbers, feature_rules
SELECT msno, column_name, rule, value AS failing_value
FROM feature_numbers
JOIN feature_rules USING (column_name)
WHERE NOT CASE rule
    WHEN 'at_least_0' THEN value >= 0
    WHEN 'from_0_to_450' THEN value BETWEEN 0 AND 450
    WHEN 'is_0_or_1' THEN value IN (0, 1)
END
