-- uses: listening_by_snapshot
SELECT
    msno, total_secs_played, total_unique_songs, total_songs_played, total_songs_100_percent,
    active_days, avg_secs_played_daily, avg_unique_songs_daily, completion_rate, uniqueness_rate
FROM listening_by_snapshot
WHERE snapshot_date = DATE '2017-02-28'
