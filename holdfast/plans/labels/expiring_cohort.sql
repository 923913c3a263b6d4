-- uses: monthly_cohorts
SELECT * EXCLUDE (month_start) FROM monthly_cohorts WHERE month_start = DATE '2017-03-01'
