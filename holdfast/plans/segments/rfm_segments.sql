-- Scores, segment and label of each cohort subscriber at the snapshot.
-- uses: rfm_by_snapshot
SELECT rfm_by_snapshot.* EXCLUDE (snapshot_date), coalesce(is_churn, -1) AS is_churn
FROM rfm_by_snapshot
JOIN cohort USING (msno)
WHERE snapshot_date = DATE '2017-02-28'
