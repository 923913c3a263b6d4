-- uses: build_master_features
SELECT 'bd' AS feature, count(*) AS valid_count, coalesce(median(bd), 28) AS median_value
FROM build_master_features
WHERE bd > 0 AND bd <= 100
UNION ALL
SELECT 'registration_age_days', count(*), coalesce(median(registration_age_days), 365)
FROM build_master_features
