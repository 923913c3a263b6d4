-- uses: numeric_inputs
WITH cells AS (
    SELECT msno, feature, value FROM numeric_inputs
    UNION ALL
    SELECT msno, 'is_churn', CASE WHEN is_churn IN (0, 1) THEN is_churn END FROM cohort
)
SELECT
    a.feature AS feature_a,
    b.feature AS feature_b,
    count(a.value + b.value) AS pair_count,
    nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS correlation
FROM cells AS a
JOIN cells AS b USING (msno)
GROUP BY feature_a, feature_b
