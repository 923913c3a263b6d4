-- uses: build_master_features
SELECT band_no, band, count(msno) AS user_count, avg(is_churn) FILTER (is_churn IN (0, 1)) AS churn_rate
FROM (VALUES
    (1, 'Low (<10%)', -1, 0.1),
    (2, 'Medium (10%-50%)', 0.1, 0.5),
    (3, 'High (>50%)', 0.5, 1)
) AS bands(band_no, band, low, high)
LEFT JOIN build_master_features ON promo_ratio > low AND promo_ratio <= high
GROUP BY band_no, band
