-- The p-values of each comparison, and the method that suits it with its score and verdict.
-- Chi-square and normal tails are one minus the power series of the lower incomplete gamma function.
-- uses: sample_distances
WITH arguments AS (
    SELECT
        *,
        ks_statistic * sqrt(baseline_count * current_count / (baseline_count + current_count)) AS z,
        categories - unseen_categories - 1 AS degrees_of_freedom,
        [{'a': degrees_of_freedom / 2, 'x': chi_square / 2}, {'a': 0.5, 'x': z_score * z_score / 2}] AS gammas
    FROM sample_distances
),
tails AS (
    SELECT
        *,
        CASE WHEN z < 0.05 THEN 1
            ELSE 2 * list_sum([pow(-1, k - 1) * exp(-2 * k * k * z * z) FOR k IN range(1, 500)])
        END AS ks_tail,
        [
            CASE WHEN g.x = 0 OR (g.x > 0 AND g.a = 0) THEN 1 WHEN g.x > 2 * g.a + 200 THEN 0
                ELSE 1 - list_sum([exp((g.a + k) * ln(g.x) - g.x - lgamma(g.a + k + 1)) FOR k IN range(2000)])
            END
            FOR g IN gammas
        ] AS gamma_tails
    FROM arguments
)
SELECT
    * EXCLUDE (z, gammas, ks_tail, gamma_tails),
    CASE WHEN ks_tail < 1e-9 THEN 0 ELSE ks_tail END AS ks_p_value,
    CASE
        WHEN chi_square IS NULL THEN NULL
        WHEN unseen_categories > 0 OR gamma_tails[1] < 1e-9 THEN 0
        ELSE gamma_tails[1]
    END AS chi_square_p_value,
    CASE
        WHEN column_name != 'gender' AND categories > 5 AND baseline_count <= 1000 THEN 'ks'
        WHEN column_name != 'gender' AND categories > 5 THEN 'wasserstein'
        WHEN baseline_count > 1000 THEN 'jensen_shannon'
        WHEN categories > 2 THEN 'chi_square'
        ELSE 'z_test'
    END AS method,
    CASE method
        WHEN 'ks' THEN ks_p_value
        WHEN 'chi_square' THEN chi_square_p_value
        WHEN 'z_test' THEN CASE WHEN gamma_tails[2] < 1e-9 THEN 0 ELSE gamma_tails[2] END
        WHEN 'wasserstein' THEN wasserstein_score
        ELSE jensen_shannon
    END AS score,
    CASE WHEN baseline_count <= 1000 THEN 0.05 ELSE 0.1 END::DOUBLE AS threshold,
    CASE WHEN baseline_count <= 1000 THEN score < threshold ELSE score >= threshold END AS drifted
FROM tails
