-- uses: sample_distances
SELECT
    column_name, baseline_mean, current_mean, distance,
    wasserstein_score AS score, wasserstein_score >= 0.1 AS drifted
FROM sample_distances
WHERE comparison = 'snapshots'
