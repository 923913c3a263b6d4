-- uses: request_fields
WITH usable AS (
    SELECT line_id, line
    FROM prediction_log
    WHERE CASE WHEN json_valid(line) THEN
        json_type(line, '$.input') = 'OBJECT'
        AND json_type(line, '$.prediction_prob') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
    END
),
wanted AS (
    SELECT field_name, kind, '$.input.' || field_name AS path FROM request_fields
    UNION ALL
    VALUES
        ('timestamp', 'text', '$.timestamp'),
        ('prediction_prob', 'double', '$.prediction_prob'),
        ('prediction_class', 'integer', '$.prediction_class')
),
logged AS (
    SELECT
        line_id, field_name,
        json_extract_string(line, path) AS text,
        json_type(line, path) IN ('DOUBLE', 'BIGINT', 'UBIGINT') AS is_number,
        CASE
            WHEN kind = 'text' AND json_type(line, path) = 'VARCHAR' THEN text
            WHEN kind = 'double' AND is_number THEN text
            WHEN kind = 'integer' AND is_number AND try_cast(text AS DOUBLE) % 1 = 0
                THEN try_cast(text AS BIGINT)::VARCHAR
        END AS value
    FROM (SELECT *, unnest((SELECT list(field_name) FROM wanted)) AS field_name FROM usable)
    JOIN wanted USING (field_name)
)
SELECT
    line_id,
    CASE
        WHEN regexp_matches(field['timestamp'], ':.*[Z+-]') THEN try_cast(field['timestamp'] AS TIMESTAMPTZ)
        ELSE timezone('UTC', try_cast(field['timestamp'] AS TIMESTAMP))
    END AS logged_at,
    field['msno'] AS msno,
    field['city']::BIGINT AS city,
    field['bd']::BIGINT AS bd,
    field['gender'] AS gender,
    field['registered_via']::BIGINT AS registered_via,
    field['total_transactions']::BIGINT AS total_transactions,
    field['total_payment']::DOUBLE AS total_payment,
    field['total_cancel_count']::BIGINT AS total_cancel_count,
    field['promo_transaction_count']::BIGINT AS promo_transaction_count,
    field['avg_plan_days']::DOUBLE AS avg_plan_days,
    field['days_since_last_transaction']::BIGINT AS days_since_last_transaction,
    field['total_secs_played']::DOUBLE AS total_secs_played,
    field['total_unique_songs']::BIGINT AS total_unique_songs,
    field['total_songs_played']::BIGINT AS total_songs_played,
    field['total_songs_100_percent']::BIGINT AS total_songs_100_percent,
    field['active_days']::BIGINT AS active_days,
    field['active_days_first_half']::BIGINT AS active_days_first_half,
    field['active_days_second_half']::BIGINT AS active_days_second_half,
    field['total_secs_first_half']::DOUBLE AS total_secs_first_half,
    field['total_secs_second_half']::DOUBLE AS total_secs_second_half,
    field['prediction_prob']::DOUBLE AS prediction_prob,
    try_cast(field['prediction_class'] AS INT) AS prediction_class
FROM (SELECT line_id, map(list(field_name), list(value)) AS field FROM logged GROUP BY line_id)
