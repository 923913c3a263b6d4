-- uses: build_master_features, rfm_segments
WITH groups AS (
    SELECT 'overall' AS section, 'All' AS group_name, NULL::DOUBLE AS threshold, is_churn FROM build_master_features
    UNION ALL
    SELECT 'high_promo_txn', (promo_transaction_count > middle)::VARCHAR, middle, is_churn
    FROM (SELECT *, median(promo_transaction_count) OVER () AS middle FROM build_master_features)
    UNION ALL
    SELECT 'high_promo_ratio', (promo_ratio > 0.5)::VARCHAR, 0.5, is_churn FROM build_master_features
    UNION ALL
    SELECT 'high_cancel_rate', (cancel_rate > 0)::VARCHAR, 0, is_churn FROM build_master_features
    UNION ALL
    SELECT 'rfm_segment', rfm_segment, NULL, is_churn FROM rfm_segments
)
SELECT section, group_name, threshold, count(*) AS user_count, avg(is_churn) FILTER (is_churn IN (0, 1)) AS churn_rate
FROM groups
GROUP BY section, group_name, threshold
