-- uses: rfm_segments
SELECT
    rfm_segment,
    (row_number() OVER (PARTITION BY rfm_segment ORDER BY msno))::INT AS member_no,
    count(*) OVER (PARTITION BY rfm_segment) AS segment_size,
    msno, is_churn, days_since_last_transaction, total_transactions, total_payment
FROM rfm_segments
QUALIFY member_no <= 50
