-- uses: calendar
WITH events AS (
    SELECT 'billing_events' AS table_name, msno, transaction_date AS number FROM billing_events
    UNION ALL
    SELECT 'user_logs', msno, date FROM user_logs
),
counts AS (
    SELECT
        table_name,
        count(events.table_name) AS table_rows,
        count(events.table_name) FILTER (msno IS NULL) AS null_key,
        count(msno) FILTER (msno NOT IN (SELECT msno FROM cohort)) AS outside_cohort,
        count(events.table_name) FILTER (number IS NULL) AS null_date,
        count(number) FILTER (number NOT IN (SELECT number FROM calendar)) AS invalid_date,
        count(*) FILTER (number > 20170228) AS after_snapshot
    FROM (VALUES ('billing_events'), ('user_logs')) AS event_tables(table_name)
    LEFT JOIN events USING (table_name)
    GROUP BY table_name
    UNION ALL BY NAME
    SELECT
        'user_logs' AS table_name,
        count(*) AS table_rows,
        count(*) FILTER (total_secs < 0) AS negative_secs,
        count(*) FILTER (total_secs > 86400 AND NOT isnan(total_secs)) AS excess_secs,
        count(*) FILTER (total_secs IS NULL OR isnan(total_secs)) AS missing_secs
    FROM user_logs
    UNION ALL BY NAME
    SELECT
        'members' AS table_name,
        count(*) AS table_rows,
        count(*) FILTER (bd IS NULL OR bd <= 0 OR bd > 100) AS invalid_age,
        count(registration_init_time) - count(day) AS invalid_date
    FROM members
    LEFT JOIN calendar ON number = registration_init_time
    UNION ALL BY NAME
    SELECT
        'cohort' AS table_name,
        count(*) AS table_rows,
        count(*) FILTER (msno NOT IN (SELECT msno FROM members)) AS no_member_row,
        count(*) FILTER (is_churn IS NULL OR is_churn NOT IN (0, 1)) AS bad_label
    FROM cohort
)
SELECT table_name, finding, affected_rows, table_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, table_rows)) INTO NAME finding VALUE affected_rows)
