-- The 21 clustering features of each cohort subscriber at every snapshot.
-- uses: backfill_feature_snapshots
SELECT
    snapshot_date, msno,
    days_since_last_transaction, days_until_membership_expire, total_transactions, total_payment,
    avg_payment_value, avg_plan_days, cancel_rate, promo_ratio, auto_renew_ratio, total_secs_played,
    avg_secs_played_daily, total_unique_songs, avg_unique_songs_daily, completion_rate, uniqueness_rate,
    active_days, recent_30_secs, recent_30_active_days, recent_listening_ratio, recent_activity_ratio,
    registration_age_days
FROM backfill_feature_snapshots
