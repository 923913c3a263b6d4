-- The non-null monitored values of the prediction log: a number as value, text as category.
-- uses: flatten_prediction_log, monitored_columns
SELECT line_id, msno, column_name, value, NULL AS category
FROM (
    UNPIVOT (
        SELECT line_id, msno, COLUMNS(* EXCLUDE (line_id, logged_at, msno, gender))::DOUBLE FROM flatten_prediction_log
    ) ON COLUMNS(* EXCLUDE (line_id, msno)) INTO NAME column_name VALUE value
)
SEMI JOIN monitored_columns USING (column_name)
UNION ALL
SELECT line_id, msno, 'gender', NULL, gender FROM flatten_prediction_log WHERE gender IS NOT NULL
