-- The four prepared categories of every member, in the cohort or not.
-- uses: fit_imputation_medians
SELECT
    msno,
    coalesce(city, -1)::VARCHAR AS city,
    lower(coalesce(gender, 'unknown')) AS gender,
    coalesce(registered_via, -1)::VARCHAR AS registered_via,
    CASE
        WHEN age < 18 THEN '0-18'
        WHEN age < 25 THEN '19-25'
        WHEN age < 35 THEN '26-35'
        WHEN age < 50 THEN '36-50'
        ELSE '51-100'
    END AS age_group
FROM (
    SELECT *, CASE
        WHEN bd > 0 AND bd <= 100 THEN bd
        ELSE (SELECT median_value FROM fit_imputation_medians WHERE feature = 'bd')
    END AS age
    FROM members
)
