-- The rule that each validated column must meet.
SELECT * FROM (VALUES
    ('msno', 'not_null'),
    ('total_payment', 'at_least_0'),
    ('total_transactions', 'at_least_0'),
    ('avg_plan_days', 'from_0_to_450'),
    ('total_secs_played', 'at_least_0'),
    ('active_days', 'at_least_0'),
    ('recent_30_active_days', 'at_least_0'),
    ('previous_30_active_days', 'at_least_0'),
    ('is_churn', 'is_0_or_1')
) AS rules(column_name, rule)
