-- Each field of each delivered data line, with its column, its type and whether it fits that type.
WITH split AS (
    SELECT *, [
        CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
    FROM csv_lines
    WHERE source_name IN ('cohort', 'members', 'billing_events', 'user_logs') AND line != ''
),
fields AS (
    SELECT
        data.line_id, source_name, file_name, data.line_no,
        len(data.fields) = len(header.fields) AS has_all_fields,
        generate_subscripts(header.fields, 1) AS field_no,
        lower(trim(unnest(header.fields))) AS column_name,
        nullif(unnest(list_resize(data.fields, len(header.fields))), '') AS text
    FROM split AS data
    JOIN split AS header USING (source_name, file_name)
    WHERE header.line_no = 1 AND data.line_no != 1
)
SELECT
    *,
    CASE
        WHEN column_name IN ('msno', 'gender') THEN 'string'
        WHEN column_name = 'total_secs' THEN 'double'
        ELSE 'bigint'
    END AS data_type,
    text IS NULL OR CASE data_type
        WHEN 'string' THEN true
        WHEN 'double' THEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        ELSE regexp_full_match(text, ' *[+-]?\d+ *') AND try_cast(text AS BIGINT) IS NOT NULL
    END AS fits
FROM fields
