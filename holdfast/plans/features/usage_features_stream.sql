-- uses: listening_by_snapshot
SELECT
    msno, total_secs_played, total_unique_songs, total_songs_played, total_songs_100_percent,
    active_days, recent_30_secs, recent_30_active_days, previous_30_secs, previous_30_active_days
FROM listening_by_snapshot
WHERE snapshot_date = DATE '2017-02-28'
