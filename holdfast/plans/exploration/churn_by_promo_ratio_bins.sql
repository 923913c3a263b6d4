-- uses: build_master_features
WITH extremes AS (
    SELECT
        coalesce(min(promo_ratio), 0) AS smallest,
        coalesce(max(promo_ratio), 0) AS largest,
        CASE WHEN smallest < largest THEN 0 WHEN smallest = 0 THEN 0.001 ELSE 0.001 * smallest END AS widening,
        smallest - widening AS low,
        largest + widening AS high
    FROM build_master_features
),
bins AS (
    SELECT
        bin_no::INT AS bin_no,
        low + bin_no * ((high - low) / 5) - CASE WHEN bin_no = 0 THEN 0.001 * (largest - smallest) ELSE 0 END
            AS lower_edge,
        CASE WHEN bin_no = 4 THEN high ELSE low + (bin_no + 1) * ((high - low) / 5) END AS upper_edge
    FROM (SELECT *, unnest(range(5)) AS bin_no FROM extremes)
)
SELECT bins.*, count(msno) AS user_count, avg(is_churn) FILTER (is_churn IN (0, 1)) AS churn_rate
FROM bins
LEFT JOIN build_master_features ON promo_ratio > lower_edge AND promo_ratio <= upper_edge
GROUP BY ALL
