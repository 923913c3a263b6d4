-- Each cohort subscriber's RFM scores and segment at every snapshot.
-- uses: backfill_feature_snapshots
WITH ranked AS (
    SELECT
        snapshot_date, msno, days_since_last_transaction, total_transactions, total_payment,
        count(*) OVER peers AS n,
        [
            row_number() OVER (peers ORDER BY days_since_last_transaction, msno),
            row_number() OVER (peers ORDER BY total_transactions, msno),
            row_number() OVER (peers ORDER BY total_payment, msno)
        ] AS ranks
    FROM backfill_feature_snapshots
    WINDOW peers AS (PARTITION BY snapshot_date, total_transactions = 0)
),
binned AS (
    SELECT *, [CASE WHEN n = 1 THEN 3 ELSE greatest(1, ceil(5 * (r - 1) / (n - 1))) END::INT FOR r IN ranks] AS bins
    FROM ranked
)
SELECT
    * EXCLUDE (n, ranks, bins),
    CASE WHEN total_transactions = 0 THEN 0 ELSE 6 - bins[1] END AS r_score,
    CASE WHEN total_transactions = 0 THEN 0 ELSE bins[2] END AS f_score,
    CASE WHEN total_transactions = 0 THEN 0 ELSE bins[3] END AS m_score,
    concat(r_score, f_score, m_score) AS rfm_vector,
    CASE
        WHEN rfm_vector = '000' THEN 'No History'
        WHEN r_score = 5 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
        WHEN (r_score = 5 AND f_score >= 3) OR (r_score = 4 AND f_score >= 4) THEN 'Loyal / Engaged'
        WHEN r_score >= 4 THEN 'Promising'
        WHEN r_score = 3 AND f_score >= 4 THEN 'Potential Loyalists'
        WHEN r_score = 3 THEN 'Needs Attention'
        WHEN f_score >= 4 AND m_score >= 4 THEN 'High-Value Churn Risk'
        WHEN f_score >= 4 THEN 'Discount Sensitive'
        WHEN m_score >= 4 THEN 'High-Value Sleepers'
        ELSE 'Lost / Hibernating'
    END AS rfm_segment
FROM binned
