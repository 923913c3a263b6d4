-- uses: dated_predictions
WITH judged AS (
    SELECT
        log_date, is_churn, prediction_class,
        prediction_prob > 0.5 AS warned,
        rank() OVER (PARTITION BY log_date ORDER BY prediction_prob)
            + (count(*) OVER (PARTITION BY log_date, prediction_prob) - 1) / 2 AS mean_rank
    FROM dated_predictions
    JOIN cohort USING (msno)
    WHERE is_churn IN (0, 1)
)
SELECT
    log_date,
    count(*) FILTER (warned AND is_churn = 1) AS true_positives,
    count(*) FILTER (warned AND is_churn = 0) AS false_positives,
    count(*) FILTER (NOT warned AND is_churn = 0) AS true_negatives,
    count(*) FILTER (NOT warned AND is_churn = 1) AS false_negatives,
    count(*) FILTER (prediction_class != warned::INT) AS class_conflicts,
    (sum(mean_rank * is_churn) - sum(is_churn) * (sum(is_churn) + 1) / 2)
        / nullif(sum(is_churn) * sum(1 - is_churn), 0) AS auc
FROM judged
GROUP BY log_date
