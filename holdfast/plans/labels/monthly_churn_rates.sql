-- uses: calendar, monthly_labels
SELECT
    month_start,
    count(*) AS cohort_size,
    count(*) FILTER (is_churn = 1) AS churned,
    churned / cohort_size AS churn_rate,
    count(renewal_date) FILTER (is_churn = 1) AS returned_later
FROM monthly_labels
WHERE last_day(month_start) + 30 <= (SELECT max(day) FROM billing_events JOIN calendar ON number = transaction_date)
GROUP BY month_start
