-- uses: accepted_csv_fields
SELECT
    source_name, column_name, data_type,
    count(*) AS row_count,
    count(text) AS non_null_count,
    count(DISTINCT CASE data_type
        WHEN 'string' THEN text
        WHEN 'double' THEN (try_cast(text AS DOUBLE) + 0)::VARCHAR
        ELSE try_cast(text AS BIGINT)::VARCHAR
    END) AS distinct_count,
    coalesce(sum(CASE data_type WHEN 'string' THEN length(text) ELSE try_cast(text AS DOUBLE) END), 0) AS value_sum
FROM accepted_csv_fields
GROUP BY source_name, column_name, data_type
