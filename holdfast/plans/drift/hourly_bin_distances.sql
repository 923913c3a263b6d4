-- Per hour and column, the distance from the baseline's decile shares: of that hour, and of all so far.
-- uses: baseline_values, logged_values, dated_predictions
WITH sorted AS (SELECT column_name, list(value ORDER BY value) AS ascending FROM baseline_values GROUP BY column_name),
deciles AS (SELECT column_name, [ascending[(k * len(ascending) + 9) // 10] FOR k IN range(1, 10)] AS edges FROM sorted),
counts AS (
    SELECT
        window_start,
        column_name,
        coalesce(category, len([edge FOR edge IN edges IF edge < value])::VARCHAR, '0') AS bin,
        count(*) AS in_bin
    FROM (
        SELECT NULL AS window_start, column_name, value, category FROM baseline_values
        UNION ALL
        SELECT window_start, column_name, value, category FROM logged_values JOIN dated_predictions USING (line_id)
    )
    LEFT JOIN deciles USING (column_name)
    GROUP BY ALL
),
checks AS (SELECT DISTINCT window_start, unnest([false, true]) AS is_cumulative FROM dated_predictions),
sides AS (
    SELECT
        checks.*, column_name, bin,
        coalesce(sum(in_bin) FILTER (counts.window_start IS NULL), 0) AS b,
        coalesce(sum(in_bin) FILTER (counts.window_start IS NOT NULL), 0) AS c
    FROM checks
    JOIN counts ON counts.window_start IS NULL
        OR counts.window_start = checks.window_start
        OR (is_cumulative AND counts.window_start < checks.window_start)
    GROUP BY ALL
),
shares AS (
    SELECT *, b / nullif(sum(b) OVER whole, 0) AS p, c / nullif(sum(c) OVER whole, 0) AS q
    FROM sides
    WINDOW whole AS (PARTITION BY window_start, is_cumulative, column_name)
)
SELECT
    window_start, is_cumulative, column_name,
    sum(c)::BIGINT AS current_count,
    sqrt(abs(sum(
        p * ln(CASE WHEN p > 0 THEN 2 * p / (p + q) ELSE 1 END)
        + q * ln(CASE WHEN q > 0 THEN 2 * q / (p + q) ELSE 1 END)
    )) / 2) AS score,
    score >= 0.1 AS drifted
FROM shares
GROUP BY window_start, is_cumulative, column_name
