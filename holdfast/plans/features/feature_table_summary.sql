-- uses: build_master_features
WITH filled AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM build_master_features)
    ON COLUMNS(*) INTO NAME column_name VALUE non_null_count
),
types AS (SELECT lower(typeof(first(COLUMNS(*)))) FROM build_master_features)
SELECT
    column_name,
    list_position((SELECT json_keys(to_json(types)) FROM types), column_name)::INT AS ordinal,
    replace(data_type, 'varchar', 'string') AS data_type,
    non_null_count,
    (SELECT count(*) FROM cohort) AS row_count,
    (count(*) OVER ())::INT AS column_count
FROM (UNPIVOT types ON COLUMNS(*) INTO NAME column_name VALUE data_type)
JOIN filled USING (column_name)
