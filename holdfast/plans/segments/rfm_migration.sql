-- uses: rfm_by_snapshot, rfm_segments
SELECT
    january.rfm_segment AS from_segment,
    rfm_segments.rfm_segment AS to_segment,
    count(*) AS user_count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_segment) AS share_of_from,
    avg(is_churn) FILTER (is_churn IN (0, 1)) AS churn_rate
FROM rfm_by_snapshot AS january
JOIN rfm_segments USING (msno)
WHERE january.snapshot_date = DATE '2017-01-31'
GROUP BY from_segment, to_segment
