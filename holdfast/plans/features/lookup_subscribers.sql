-- uses: build_master_features, flatten_prediction_log
WITH requested AS (
    SELECT DISTINCT msno AS requested_msno, msno IN (SELECT msno FROM cohort) AS is_known
    FROM flatten_prediction_log
    WHERE msno IS NOT NULL
)
SELECT *
FROM requested
LEFT JOIN build_master_features
    ON msno = CASE WHEN is_known THEN requested_msno ELSE (SELECT min(msno) FROM cohort) END
