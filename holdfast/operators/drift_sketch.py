"""Drift checks against a quantile sketch of the baseline, whose size is independent of the cohort size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.functions.sql import literal
from holdfast.operators.frames import (
    column_name_expr,
    project,
    unpivot_numeric,
    summarize,
    with_placeholder_rows,
)

# Each sketch's CDF has an error of at most 1 / (2 * 250) + 1 / 1,000, so the difference
# between two CDFs has an error of at most 0.006, regardless of ties.
NUM_QUANTILES = 250
SKETCH_ACCURACY = 1_000


def build_quantile_sketch(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact ``value_count`` and evenly spaced approximate ``quantiles`` per ``column_name``."""
    probabilities = literal((i + 0.5) / NUM_QUANTILES for i in range(NUM_QUANTILES))
    summary = summarize(
        with_placeholder_rows(unpivot_numeric(df, columns), columns),
        ["column_no"],
        value_count="count(value)",
        quantiles=f"percentile_approx(value, {probabilities}, {SKETCH_ACCURACY})",
    )
    return summary.selectExpr(
        f"{column_name_expr(columns)} AS column_name", "value_count", "quantiles"
    )


def estimate_ks_from_sketches(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Estimate each column's Kolmogorov-Smirnov statistic from two :func:`build_quantile_sketch` results."""
    joined = project(
        baseline, "column_name", baseline_count="value_count", earlier="quantiles"
    ).join(
        project(current, "column_name", current_count="value_count", later="quantiles"),
        "column_name",
    )
    rank_diff = "abs(array_size(filter(earlier, q -> q <= x)) - array_size(filter(later, q -> q <= x)))"
    statistic = f"array_max(transform(array_union(earlier, later), x -> {rank_diff})) / {NUM_QUANTILES}"
    return project(
        joined, "column_name", "baseline_count", "current_count", statistic=statistic
    )
