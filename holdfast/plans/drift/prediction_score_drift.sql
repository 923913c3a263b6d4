-- uses: sample_distances, dated_predictions
SELECT days.*, distance, wasserstein_score AS score, wasserstein_score >= 0.1 AS drifted
FROM (
    SELECT
        log_date,
        count(*) AS line_count,
        avg(prediction_prob) AS mean_probability,
        avg((prediction_prob > 0.5)::INT) AS churn_share
    FROM dated_predictions
    GROUP BY log_date
) AS days
JOIN sample_distances USING (log_date)
WHERE comparison = 'scores'
