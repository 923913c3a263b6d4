-- The area follows from the positives' ranks, where equal values share their mean rank.
-- uses: numeric_inputs
WITH ranked AS (
    SELECT
        feature,
        is_churn,
        rank() OVER (PARTITION BY feature ORDER BY value) + (count(*) OVER (PARTITION BY feature, value) - 1) / 2
            AS mean_rank
    FROM numeric_inputs
    WHERE is_churn IN (0, 1)
)
SELECT
    feature,
    count(*) FILTER (is_churn = 1) AS positives,
    count(*) FILTER (is_churn = 0) AS negatives,
    (sum(mean_rank * is_churn) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM ranked
GROUP BY feature
