-- uses: conform_requests, fit_imputation_medians
SELECT
    * EXCLUDE (received_at, age) REPLACE (
        city::VARCHAR AS city, age AS bd, lower(gender) AS gender, registered_via::VARCHAR AS registered_via
    ),
    CASE
        WHEN age < 18 THEN '0-18'
        WHEN age < 25 THEN '19-25'
        WHEN age < 35 THEN '26-35'
        WHEN age < 50 THEN '36-50'
        ELSE '51-100'
    END AS age_group,
    total_payment / (total_transactions + 1e-6) AS avg_payment_value,
    least(greatest(total_cancel_count / (total_transactions + 1e-6), 0), 1) AS cancel_rate,
    least(greatest(promo_transaction_count / (total_transactions + 1e-6), 0), 1) AS promo_ratio,
    total_secs_played / (active_days + 1e-6) AS avg_secs_played_daily,
    total_unique_songs / (active_days + 1e-6) AS avg_unique_songs_daily,
    least(greatest(total_songs_100_percent / (total_songs_played + 1e-6), 0), 1) AS completion_rate,
    least(greatest(total_unique_songs / (total_songs_played + 1e-6), 0), 1) AS uniqueness_rate
FROM (
    SELECT *, CASE
        WHEN bd > 0 AND bd <= 100 THEN bd
        ELSE (SELECT median_value FROM fit_imputation_medians WHERE feature = 'bd')
    END AS age
    FROM conform_requests
)
