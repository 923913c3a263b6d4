-- uses: transaction_rollup
SELECT msno, total_payment, row_number() OVER (ORDER BY total_payment, msno) AS payment_rank FROM transaction_rollup
