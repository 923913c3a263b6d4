-- uses: build_master_features
SELECT section, group_name, count(msno) AS user_count, avg(is_churn) FILTER (is_churn IN (0, 1)) AS churn_rate
FROM (VALUES
    ('overall', 'All'),
    ('history', 'Ghost'),
    ('history', 'Active'),
    ('promotions', '0 Promos'),
    ('promotions', '1-2 Promos'),
    ('promotions', '> 2 Promos'),
    ('auto_renew', 'Majority Auto-Renew'),
    ('auto_renew', 'Manual Renewal')
) AS groups(section, group_name)
LEFT JOIN (
    SELECT msno, is_churn, unnest([
        'All',
        CASE WHEN total_transactions = 0 THEN 'Ghost' ELSE 'Active' END,
        CASE
            WHEN promo_transaction_count = 0 THEN '0 Promos'
            WHEN promo_transaction_count <= 2 THEN '1-2 Promos'
            ELSE '> 2 Promos'
        END,
        CASE WHEN auto_renew_ratio > 0.5 THEN 'Majority Auto-Renew' ELSE 'Manual Renewal' END
    ]) AS group_name
    FROM build_master_features
) USING (group_name)
GROUP BY section, group_name
