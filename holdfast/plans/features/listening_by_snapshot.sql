-- Each subscriber's listening features at every snapshot.
-- uses: calendar, snapshots
SELECT
    snapshot_date,
    msno,
    coalesce(sum(seconds), 0) AS total_secs_played,
    coalesce(sum(num_unq), 0)::BIGINT AS total_unique_songs,
    coalesce(sum(num_25 + num_50 + num_75 + num_985 + num_100), 0)::BIGINT AS total_songs_played,
    coalesce(sum(num_100), 0)::BIGINT AS total_songs_100_percent,
    count(day) AS active_days,
    total_secs_played / (active_days + 1e-6) AS avg_secs_played_daily,
    total_unique_songs / (active_days + 1e-6) AS avg_unique_songs_daily,
    least(greatest(total_songs_100_percent / (total_songs_played + 1e-6), 0), 1) AS completion_rate,
    least(greatest(total_unique_songs / (total_songs_played + 1e-6), 0), 1) AS uniqueness_rate,
    coalesce(sum(seconds) FILTER (snapshot_date - day BETWEEN 0 AND 29), 0) AS recent_30_secs,
    count(*) FILTER (snapshot_date - day BETWEEN 0 AND 29) AS recent_30_active_days,
    coalesce(sum(seconds) FILTER (snapshot_date - day BETWEEN 30 AND 59), 0) AS previous_30_secs,
    count(*) FILTER (snapshot_date - day BETWEEN 30 AND 59) AS previous_30_active_days,
    least(recent_30_active_days / (previous_30_active_days + 1e-6), 30) AS recent_activity_ratio,
    least(recent_30_secs / (previous_30_secs + 1e-6), 30) AS recent_listening_ratio
FROM (
    SELECT *, CASE WHEN NOT isnan(total_secs) THEN least(greatest(total_secs, 0), 86400) END AS seconds
    FROM user_logs
)
JOIN snapshots ON date <= cutoff
LEFT JOIN calendar ON number = date
WHERE msno IS NOT NULL
GROUP BY snapshot_date, msno
