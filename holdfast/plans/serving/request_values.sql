-- Each field of each request that is a JSON object: its value as text, or the error that it has.
-- uses: request_fields
WITH objects AS (
    SELECT request_id, received_at, body, unnest((SELECT list(field_name) FROM request_fields)) AS field_name
    FROM score_requests
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
),
sent AS (
    SELECT
        request_id, received_at, request_fields.*,
        json_type(body, '$.' || field_name) AS sent_type,
        json_extract_string(body, '$.' || field_name) AS text,
        regexp_full_match(text, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?') AND isfinite(try_cast(text AS DOUBLE)) AS is_number
    FROM objects
    JOIN request_fields USING (field_name)
)
SELECT
    request_id, received_at, field_name,
    CASE
        WHEN sent_type IS NULL THEN fallback
        WHEN kind = 'text' AND sent_type = 'VARCHAR' THEN text
        WHEN kind = 'double' AND is_number THEN text
        WHEN kind = 'integer' AND is_number AND try_cast(text AS DOUBLE) % 1 = 0 THEN try_cast(text AS BIGINT)::VARCHAR
    END AS value,
    CASE WHEN value IS NOT NULL THEN NULL WHEN sent_type IS NULL THEN 'missing' ELSE 'wrong_type' END AS error
FROM sent
