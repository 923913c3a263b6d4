-- uses: rfm_segments
SELECT
    rfm_segment,
    count(*) AS user_count,
    avg(is_churn) FILTER (is_churn IN (0, 1)) AS churn_rate,
    avg(days_since_last_transaction) AS avg_recency_days,
    avg(total_transactions) AS avg_transactions,
    avg(total_payment) AS avg_payment,
    (row_number() OVER (ORDER BY churn_rate DESC NULLS LAST, user_count DESC, rfm_segment))::INT AS risk_rank
FROM rfm_segments
GROUP BY rfm_segment
