-- uses: monthly_labels
SELECT * EXCLUDE (month_start) FROM monthly_labels WHERE month_start = DATE '2017-03-01'
