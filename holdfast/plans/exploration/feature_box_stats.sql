-- uses: numeric_inputs
WITH boxes AS (
    SELECT
        feature,
        is_churn,
        count(*) AS value_count,
        quantile_cont(value, 0.25) AS q1,
        quantile_cont(value, 0.5) AS q2,
        quantile_cont(value, 0.75) AS q3
    FROM numeric_inputs
    GROUP BY feature, is_churn
),
fenced AS (
    SELECT boxes.*, value, value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS is_inside
    FROM boxes
    JOIN numeric_inputs USING (feature, is_churn)
)
SELECT
    feature, is_churn, value_count, q1, q2, q3,
    min(value) FILTER (is_inside) AS lower_whisker,
    max(value) FILTER (is_inside) AS upper_whisker,
    count(*) FILTER (NOT is_inside) AS outlier_count
FROM fenced
GROUP BY ALL
