-- The two sides of every comparison: the whole log, each of its days, its scores, and two snapshots.
-- uses: baseline_values, logged_values, dated_predictions, behaviour_by_snapshot
WITH days AS (SELECT list(DISTINCT log_date) AS all_days, min(log_date) AS first_day FROM dated_predictions)
SELECT 'log' AS comparison, NULL::DATE AS log_date, true AS is_baseline, column_name, value, category
FROM baseline_values
UNION ALL
SELECT 'log', NULL, false, column_name, value, category FROM logged_values
UNION ALL
SELECT 'day', unnest((SELECT all_days FROM days)), true, column_name, value, category FROM baseline_values
UNION ALL
SELECT 'day', log_date, false, column_name, value, category FROM logged_values JOIN dated_predictions USING (line_id)
UNION ALL
SELECT 'scores', unnest((SELECT all_days FROM days)), true, 'prediction_prob', prediction_prob, NULL
FROM dated_predictions
WHERE log_date = (SELECT first_day FROM days)
UNION ALL
SELECT 'scores', log_date, false, 'prediction_prob', prediction_prob, NULL FROM dated_predictions
UNION ALL
SELECT 'snapshots', NULL, snapshot_date = DATE '2017-02-28', column_name, value, NULL
FROM (
    UNPIVOT (SELECT snapshot_date, COLUMNS(* EXCLUDE (snapshot_date, msno))::DOUBLE FROM behaviour_by_snapshot)
    ON COLUMNS(* EXCLUDE (snapshot_date)) INTO NAME column_name VALUE value
)
WHERE snapshot_date >= DATE '2017-02-28'
