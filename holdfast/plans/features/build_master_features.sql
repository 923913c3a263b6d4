-- uses: backfill_feature_snapshots
SELECT msno, coalesce(is_churn, -1) AS is_churn, features.* EXCLUDE (snapshot_date, msno)
FROM cohort
JOIN backfill_feature_snapshots AS features USING (msno)
WHERE snapshot_date = DATE '2017-02-28'
