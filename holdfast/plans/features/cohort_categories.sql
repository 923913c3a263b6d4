-- The four prepared categories of each cohort subscriber, one per row.
-- uses: prepare_model_input
UNPIVOT (SELECT is_churn, city, gender, registered_via, age_group FROM prepare_model_input)
ON city, gender, registered_via, age_group INTO NAME feature VALUE category
