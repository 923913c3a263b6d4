-- uses: request_values
SELECT
    request_id,
    received_at,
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
    field['total_secs_second_half']::DOUBLE AS total_secs_second_half
FROM (
    SELECT request_id, received_at, map(list(field_name), list(value)) AS field
    FROM request_values
    GROUP BY request_id, received_at
    HAVING count(error) = 0
)
