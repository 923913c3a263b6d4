-- uses: build_master_features, fit_imputation_medians
SELECT
    * EXCLUDE (registration_init_time, last_transaction_date, last_membership_expire_date, age) REPLACE (
        city::VARCHAR AS city,
        age AS bd,
        lower(coalesce(gender, 'unknown')) AS gender,
        registered_via::VARCHAR AS registered_via
    ),
    CASE
        WHEN age < 18 THEN '0-18'
        WHEN age < 25 THEN '19-25'
        WHEN age < 35 THEN '26-35'
        WHEN age < 50 THEN '36-50'
        ELSE '51-100'
    END AS age_group,
    recent_30_active_days - previous_30_active_days AS activity_trend_abs
FROM (
    SELECT *, CASE
        WHEN bd > 0 AND bd <= 100 THEN bd
        ELSE (SELECT median_value FROM fit_imputation_medians WHERE feature = 'bd')
    END AS age
    FROM build_master_features
)
