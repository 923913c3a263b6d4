-- uses: monitored_columns, baseline_values, logged_values
WITH pairs AS (
    SELECT
        column_name,
        abs(sent.value - own.value) AS difference,
        coalesce(difference > 1e-6, sent.category != own.category) AS differs
    FROM logged_values AS sent
    JOIN baseline_values AS own USING (msno, column_name)
)
SELECT
    column_name,
    count(differs) AS compared,
    count(*) FILTER (differs) AS mismatches,
    mismatches / nullif(compared, 0) AS mismatch_share,
    avg(difference) AS mean_abs_difference
FROM monitored_columns
LEFT JOIN pairs USING (column_name)
GROUP BY column_name
