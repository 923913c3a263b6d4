-- uses: csv_fields
SELECT
    line_id, source_name, file_name, line_no,
    CASE WHEN has_all_fields THEN 'bad_value' ELSE 'field_count' END AS reason,
    CASE WHEN has_all_fields THEN arg_min(column_name, field_no) END AS column_name
FROM csv_fields
WHERE NOT (has_all_fields AND fits)
GROUP BY line_id, source_name, file_name, line_no, has_all_fields
