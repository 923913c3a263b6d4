-- uses: prepare_model_input
SELECT
    column_name,
    row_count,
    distinct_count,
    distinct_count / nullif(row_count, 0) AS distinct_ratio,
    column_name != 'msno' AS is_model_input,
    column_name = 'msno' OR (row_count >= 2 AND distinct_count = row_count) AS is_identifier
FROM (
    UNPIVOT (SELECT count(*) AS row_count, count(DISTINCT COLUMNS(* EXCLUDE (is_churn))) FROM prepare_model_input)
    ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE distinct_count
)
