-- uses: build_master_features
WITH binned AS (
    SELECT
        is_churn,
        days_since_last_transaction AS x,
        min(x) OVER () AS low,
        max(x) OVER () AS high,
        CASE WHEN low = high THEN 29 ELSE greatest(0, ceil(60 * (x - low) / (high - low)) - 1) END::INT AS bin_no
    FROM build_master_features
)
SELECT
    bin_no,
    is_churn,
    low + bin_no * (high - low) / 60 AS lower_edge,
    low + (bin_no + 1) * (high - low) / 60 AS upper_edge,
    count(*) AS user_count
FROM binned
GROUP BY ALL
