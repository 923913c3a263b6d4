-- The normal tail is one minus the power series of the lower incomplete gamma function.
-- uses: compared_samples
WITH shares AS (
    SELECT
        column_name,
        count(*) FILTER (is_baseline) AS baseline_count,
        count(*) FILTER (NOT is_baseline) AS current_count,
        avg((value > 0)::INT) FILTER (is_baseline) AS baseline_share,
        avg((value > 0)::INT) FILTER (NOT is_baseline) AS current_share,
        avg((value > 0)::INT) AS p,
        (current_share - baseline_share)
            / CASE WHEN p IN (0, 1) THEN 1 ELSE sqrt(p * (1 - p) * (1 / baseline_count + 1 / current_count)) END
            AS z_score,
        z_score * z_score / 2 AS x
    FROM (VALUES
        ('total_transactions'), ('active_days'), ('total_cancel_count'), ('promo_transaction_count')
    ) AS tested(column_name)
    LEFT JOIN (FROM compared_samples WHERE comparison = 'log') USING (column_name)
    GROUP BY column_name
),
tails AS (
    SELECT *, CASE WHEN x = 0 THEN 1 WHEN x > 200 THEN 0
        ELSE 1 - list_sum([exp((k + 0.5) * ln(x) - x - lgamma(k + 1.5)) FOR k IN range(2000)])
    END AS tail
    FROM shares
)
SELECT * EXCLUDE (p, x, tail), CASE WHEN tail < 1e-9 THEN 0 ELSE tail END AS p_value, p_value < 0.05 AS drifted
FROM tails
