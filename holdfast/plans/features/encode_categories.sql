-- uses: cohort_categories, member_categories
WITH vocabularies AS (
    SELECT feature, list(DISTINCT category ORDER BY category) AS known FROM cohort_categories GROUP BY feature
),
codes AS (
    SELECT msno, feature, coalesce(list_position(known, category) - 1, len(known), 0)::INT AS code
    FROM (UNPIVOT member_categories ON COLUMNS(* EXCLUDE (msno)) INTO NAME feature VALUE category)
    LEFT JOIN vocabularies USING (feature)
)
SELECT
    msno,
    max(code) FILTER (feature = 'city') AS city_code,
    max(code) FILTER (feature = 'gender') AS gender_code,
    max(code) FILTER (feature = 'registered_via') AS registered_via_code,
    max(code) FILTER (feature = 'age_group') AS age_group_code
FROM codes
GROUP BY msno
