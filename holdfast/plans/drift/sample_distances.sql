-- Every distance between the two sides of each comparison. All are null if a side is empty.
-- uses: compared_samples
WITH counts AS (
    SELECT
        comparison, log_date, column_name, value, category,
        count(*) FILTER (is_baseline) AS b,
        count(*) FILTER (NOT is_baseline) AS c
    FROM compared_samples
    GROUP BY ALL
),
shares AS (
    SELECT
        *,
        nullif(sum(b) OVER sides, 0) AS n,
        nullif(sum(c) OVER sides, 0) AS m,
        b / n AS p,
        c / m AS q,
        abs(sum(b) OVER ascending / n - sum(c) OVER ascending / m) AS gap,
        lead(value, 1, value) OVER ascending - value AS width
    FROM counts
    WINDOW sides AS (PARTITION BY comparison, log_date, column_name), ascending AS (sides ORDER BY value, category)
),
distances AS (
    SELECT
        comparison, log_date, column_name,
        sum(b)::BIGINT AS baseline_count,
        sum(c)::BIGINT AS current_count,
        count(*) AS categories,
        count(*) FILTER (b = 0) AS unseen_categories,
        max(gap) AS ks_statistic,
        sum(gap * width) AS distance,
        sqrt(abs(sum(
            p * ln(CASE WHEN p > 0 THEN 2 * p / (p + q) ELSE 1 END)
            + q * ln(CASE WHEN q > 0 THEN 2 * q / (p + q) ELSE 1 END)
        )) / 2) AS jensen_shannon,
        sum(pow(c - p * m, 2) / (p * m)) FILTER (b > 0) AS chi_square,
        max(CASE
            WHEN b + c = n + m THEN 0
            ELSE (q - p) / sqrt((b + c) / (n + m) * (1 - (b + c) / (n + m)) * (1 / n + 1 / m))
        END) AS z_score
    FROM shares
    GROUP BY comparison, log_date, column_name
),
moments AS (
    SELECT
        comparison, log_date, column_name,
        avg(value) FILTER (is_baseline) AS baseline_mean,
        avg(value) FILTER (NOT is_baseline) AS current_mean,
        stddev_pop(value) FILTER (is_baseline) AS baseline_deviation
    FROM compared_samples
    GROUP BY ALL
)
SELECT
    distances.*, baseline_mean, current_mean, baseline_deviation,
    distance / greatest(baseline_deviation, 0.001) AS wasserstein_score
FROM distances
JOIN moments USING (comparison, column_name)
WHERE distances.log_date IS NOT DISTINCT FROM moments.log_date
