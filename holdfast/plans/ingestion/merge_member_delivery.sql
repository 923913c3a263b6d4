-- uses: accepted_csv_fields
WITH lines AS (
    SELECT line_id, map(list(column_name), list(text)) AS field
    FROM accepted_csv_fields
    WHERE source_name = 'members'
    GROUP BY line_id
),
winners AS (
    SELECT
        field['msno'] AS msno,
        field['city']::BIGINT AS city,
        field['bd']::BIGINT AS bd,
        field['gender'] AS gender,
        field['registered_via']::BIGINT AS registered_via,
        field['registration_init_time']::BIGINT AS registration_init_time
    FROM lines
    WHERE msno IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY msno)
),
changes AS (FROM winners EXCEPT FROM members)
SELECT *, CASE WHEN msno IN (SELECT msno FROM members) THEN 'updated' ELSE 'inserted' END AS outcome FROM changes
UNION ALL
SELECT *, 'unchanged' FROM members ANTI JOIN changes USING (msno)
