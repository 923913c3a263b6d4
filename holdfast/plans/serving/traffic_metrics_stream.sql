-- uses: dated_predictions
SELECT
    window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS request_count,
    count(*) / 3600 AS requests_per_second,
    count(*) FILTER (prediction_prob > 0.5) AS churn_predictions,
    avg(prediction_prob) AS mean_probability
FROM dated_predictions
GROUP BY window_start
