-- uses: transaction_rollup
SELECT
    transaction_rollup.*,
    new_rows,
    CASE WHEN old_rows = 0 THEN 'inserted' WHEN new_rows > 0 THEN 'updated' ELSE 'carried' END AS outcome
FROM transaction_rollup
JOIN (
    SELECT
        msno,
        count(*) FILTER (transaction_date <= 20170131) AS old_rows,
        count(*) FILTER (transaction_date > 20170131 AND transaction_date <= 20170228) AS new_rows
    FROM billing_events
    GROUP BY msno
) USING (msno)
