-- uses: billing_by_snapshot
SELECT * EXCLUDE (snapshot_date) FROM billing_by_snapshot WHERE snapshot_date = DATE '2017-02-28'
