-- uses: hourly_bin_distances
SELECT * EXCLUDE (is_cumulative) FROM hourly_bin_distances WHERE NOT is_cumulative AND current_count > 0
