-- uses: label_churn
SELECT
    CASE
        WHEN cohort.msno IS NULL THEN 'absent'
        WHEN cohort.is_churn = 1 THEN 'churn'
        WHEN cohort.is_churn = 0 THEN 'stay'
        ELSE 'unlabelled'
    END AS supplied_label,
    CASE label_churn.is_churn WHEN 1 THEN 'churn' WHEN 0 THEN 'stay' ELSE 'absent' END AS derived_label,
    count(*) AS user_count,
    count(*) / sum(count(*)) OVER () AS share
FROM cohort
FULL JOIN label_churn ON cohort.msno = label_churn.msno
GROUP BY supplied_label, derived_label
