-- uses: build_master_features
WITH recent AS (
    SELECT is_churn, days_since_last_transaction AS recency FROM build_master_features WHERE recency >= 0
),
edges AS (
    SELECT DISTINCT round(unnest(quantile_cont(recency, [0, 0.2, 0.4, 0.6, 0.8, 1])), 6) AS edge FROM recent
),
bins AS (
    SELECT
        (row_number() OVER (ORDER BY edge) - 1)::INT AS bin_no,
        edge AS lower_edge,
        lead(edge, 1, edge) OVER (ORDER BY edge) AS upper_edge
    FROM edges
    QUALIFY bin_no = 0 OR lower_edge < upper_edge
)
SELECT bins.*, count(recency) AS user_count, avg(is_churn) FILTER (is_churn IN (0, 1)) AS churn_rate
FROM bins
LEFT JOIN recent ON (recency > lower_edge OR bin_no = 0) AND recency <= upper_edge
GROUP BY ALL
