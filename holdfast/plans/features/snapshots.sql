-- The month ends at which features are built, each with its date number.
SELECT * FROM (VALUES
    (DATE '2016-12-31', 20161231),
    (DATE '2017-01-31', 20170131),
    (DATE '2017-02-28', 20170228),
    (DATE '2017-03-31', 20170331)
) AS month_ends(snapshot_date, cutoff)
