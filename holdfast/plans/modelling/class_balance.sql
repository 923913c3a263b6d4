WITH labels AS (
    SELECT coalesce(is_churn, -1) AS is_churn, count(*) AS user_count FROM cohort GROUP BY 1
),
classes AS (
    SELECT
        *,
        sum(CASE WHEN is_churn = 0 THEN user_count ELSE 0 END) OVER () AS negatives,
        sum(CASE WHEN is_churn = 1 THEN user_count ELSE 0 END) OVER () AS positives
    FROM labels
)
SELECT
    is_churn,
    user_count,
    user_count / sum(user_count) OVER () AS share,
    (row_number() OVER (ORDER BY user_count DESC, is_churn))::INT AS size_rank,
    CASE is_churn WHEN 0 THEN 1 WHEN 1 THEN negatives / greatest(positives, 1) END AS class_weight,
    positives / nullif(positives + negatives, 0) AS positive_rate
FROM classes
