-- uses: rfm_segments
SELECT * EXCLUDE (rfm_segment, is_churn) FROM rfm_segments
