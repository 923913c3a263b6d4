-- uses: calendar, snapshots, billing_by_snapshot, listening_by_snapshot
SELECT
    snapshot_date,
    msno,
    coalesce(city, -1) AS city,
    bd::DOUBLE AS bd,
    gender,
    coalesce(registered_via, -1) AS registered_via,
    day AS registration_init_time,
    greatest(snapshot_date - day, 0)::DOUBLE AS registration_age_days,
    coalesce(total_transactions, 0) AS total_transactions,
    coalesce(total_payment, 0) AS total_payment,
    coalesce(avg_plan_days, 0) AS avg_plan_days,
    coalesce(total_cancel_count, 0) AS total_cancel_count,
    coalesce(promo_transaction_count, 0) AS promo_transaction_count,
    coalesce(auto_renew_count, 0) AS auto_renew_count,
    last_transaction_date,
    last_membership_expire_date,
    coalesce(days_since_last_transaction, -1) AS days_since_last_transaction,
    coalesce(days_until_membership_expire, 0) AS days_until_membership_expire,
    coalesce(avg_payment_value, 0) AS avg_payment_value,
    coalesce(cancel_rate, 0) AS cancel_rate,
    coalesce(promo_ratio, 0) AS promo_ratio,
    coalesce(auto_renew_ratio, 0) AS auto_renew_ratio,
    coalesce(total_secs_played, 0) AS total_secs_played,
    coalesce(total_unique_songs, 0) AS total_unique_songs,
    coalesce(total_songs_played, 0) AS total_songs_played,
    coalesce(total_songs_100_percent, 0) AS total_songs_100_percent,
    coalesce(active_days, 0) AS active_days,
    coalesce(avg_secs_played_daily, 0) AS avg_secs_played_daily,
    coalesce(avg_unique_songs_daily, 0) AS avg_unique_songs_daily,
    coalesce(completion_rate, 0) AS completion_rate,
    coalesce(uniqueness_rate, 0) AS uniqueness_rate,
    coalesce(recent_30_secs, 0) AS recent_30_secs,
    coalesce(recent_30_active_days, 0) AS recent_30_active_days,
    coalesce(previous_30_secs, 0) AS previous_30_secs,
    coalesce(previous_30_active_days, 0) AS previous_30_active_days,
    coalesce(total_transactions > 0, false)::BIGINT AS has_transaction_history,
    coalesce(active_days > 0, false)::BIGINT AS has_log_history,
    coalesce(recent_activity_ratio, 0) AS recent_activity_ratio,
    coalesce(recent_listening_ratio, 0) AS recent_listening_ratio
FROM (SELECT msno, unnest((SELECT list(snapshot_date) FROM snapshots)) AS snapshot_date FROM cohort)
LEFT JOIN members USING (msno)
LEFT JOIN calendar ON number = registration_init_time
LEFT JOIN billing_by_snapshot USING (snapshot_date, msno)
LEFT JOIN listening_by_snapshot USING (snapshot_date, msno)
