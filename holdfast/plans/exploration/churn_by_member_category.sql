-- uses: cohort_categories
SELECT feature, category, count(*) AS user_count, avg(is_churn) FILTER (is_churn IN (0, 1)) AS churn_rate
FROM cohort_categories
GROUP BY feature, category
