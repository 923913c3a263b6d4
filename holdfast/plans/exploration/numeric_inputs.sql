-- The 32 numeric model inputs of each subscriber, one per row.
-- uses: prepare_model_input
UNPIVOT (
    SELECT msno, is_churn, COLUMNS(* EXCLUDE (msno, is_churn, city, gender, registered_via, age_group))::DOUBLE
    FROM prepare_model_input
) ON COLUMNS(* EXCLUDE (msno, is_churn)) INTO NAME feature VALUE value
