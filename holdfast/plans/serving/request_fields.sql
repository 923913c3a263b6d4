-- The fields of a request, each with its kind and its default. One without a default is required.
SELECT * FROM (VALUES
    ('msno', 'text', 'unknown_user'),
    ('city', 'integer', '1'),
    ('bd', 'integer', '28'),
    ('gender', 'text', 'unknown'),
    ('registered_via', 'integer', '7'),
    ('total_transactions', 'integer', NULL),
    ('total_payment', 'double', NULL),
    ('total_cancel_count', 'integer', NULL),
    ('promo_transaction_count', 'integer', NULL),
    ('avg_plan_days', 'double', NULL),
    ('days_since_last_transaction', 'integer', '-1'),
    ('total_secs_played', 'double', NULL),
    ('total_unique_songs', 'integer', NULL),
    ('total_songs_played', 'integer', NULL),
    ('total_songs_100_percent', 'integer', NULL),
    ('active_days', 'integer', NULL),
    ('active_days_first_half', 'integer', '0'),
    ('active_days_second_half', 'integer', '0'),
    ('total_secs_first_half', 'double', '0.0'),
    ('total_secs_second_half', 'double', '0.0')
) AS fields(field_name, kind, fallback)
