-- uses: listening_by_snapshot
SELECT
    msno, recent_30_secs, recent_30_active_days, previous_30_secs, previous_30_active_days,
    recent_activity_ratio, recent_listening_ratio,
    recent_30_active_days - previous_30_active_days AS activity_trend_abs
FROM listening_by_snapshot
WHERE snapshot_date = DATE '2017-02-28' AND recent_30_active_days + previous_30_active_days > 0
