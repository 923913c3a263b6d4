-- uses: accepted_csv_fields
WITH lines AS (
    SELECT map(list(column_name), list(text)) AS field
    FROM accepted_csv_fields
    WHERE source_name = 'user_logs'
    GROUP BY line_id
),
reports AS (
    SELECT *, false AS is_late FROM user_logs
    UNION ALL
    SELECT
        field['msno'], field['date']::BIGINT, field['num_25']::BIGINT, field['num_50']::BIGINT,
        field['num_75']::BIGINT, field['num_985']::BIGINT, field['num_100']::BIGINT,
        field['num_unq']::BIGINT, field['total_secs']::DOUBLE, true
    FROM lines
)
SELECT
    msno,
    coalesce(sum(least(greatest(total_secs, 0), 86400)) FILTER (NOT isnan(total_secs)), 0) AS total_secs_played,
    coalesce(sum(num_unq), 0)::BIGINT AS total_unique_songs,
    coalesce(sum(num_25 + num_50 + num_75 + num_985 + num_100), 0)::BIGINT AS total_songs_played,
    coalesce(sum(num_100), 0)::BIGINT AS total_songs_100_percent,
    count(try_strptime(date::VARCHAR, '%Y%m%d')) FILTER (date >= 10000000) AS active_days,
    total_secs_played / (active_days + 1e-6) AS avg_secs_played_daily,
    total_unique_songs / (active_days + 1e-6) AS avg_unique_songs_daily,
    least(greatest(total_songs_100_percent / (total_songs_played + 1e-6), 0), 1) AS completion_rate,
    least(greatest(total_unique_songs / (total_songs_played + 1e-6), 0), 1) AS uniqueness_rate,
    count(*) FILTER (is_late) AS late_rows
FROM reports
WHERE msno IS NOT NULL AND date <= 20170228
GROUP BY msno
