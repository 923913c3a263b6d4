"""Exact distribution distances between two DataFrames, computed for many columns in one query plan.

Both inputs are first aggregated to counts per column and distinct value, so even a heavily skewed
value takes only one row. All statistics are then sums or maxima over those counts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.functions.sql import quote, struct
from holdfast.operators.frames import (
    union_by_name,
    derive,
    explode_records,
    column_name_expr,
    project,
    unpivot_values,
    summarize,
    with_placeholder_rows,
)
from holdfast.operators.ordering import (
    group_sum,
    last_non_null,
    running_sum,
    scan,
    successor,
)
from holdfast.scratch import checkpoint

# Columns that identify a distinct value: ``value`` for numeric columns, ``category`` for string columns.
_VALUE_COLUMNS = ["value", "category"]

# The expressions below expect one row per distinct value, with these columns:
#   in_baseline, in_current            count of the value in each dataset
#   baseline_through, current_through  cumulative count up to and including the value
#   baseline_count, current_count      total count of values in each dataset
_P = "try_divide(in_baseline, baseline_count)"
_Q = "try_divide(in_current, current_count)"
_CDF_DIFF = "try_divide(baseline_through, baseline_count) - try_divide(current_through, current_count)"
_PREVIOUS_CDF_DIFF = (
    "try_divide(baseline_through - in_baseline, baseline_count) "
    "- try_divide(current_through - in_current, current_count)"
)
_N = "max(baseline_count)"
_M = "max(current_count)"

# Probability mass of the values that occur only in the baseline. Their terms sum in closed form,
# so the aggregates give the same result whether or not those values have rows.
_BASELINE_ONLY_SHARE = (
    f"try_divide({_N} - sum(IF(in_current > 0, in_baseline, 0)), {_N})"
)


def _null_if_either_empty(statistic: str) -> str:
    return f"IF({_N} > 0 AND {_M} > 0, {statistic}, NULL)"


def _relative_entropy(probability: str) -> str:
    return f"IF({probability} > 0 AND in_current > 0, {probability} * ln(2 * {probability} / ({_P} + {_Q})), 0)"


JENSEN_SHANNON = _null_if_either_empty(
    f"sqrt(greatest(sum({_relative_entropy(_P)} + {_relative_entropy(_Q)}) + ln(2) * {_BASELINE_ONLY_SHARE}, 0) / 2)"
)

_SHARED_STATISTICS = {
    "baseline_count": f"coalesce({_N}, 0)",
    "current_count": f"coalesce({_M}, 0)",
    "baseline_categories": "coalesce(max(baseline_categories), 0)",
    "unseen_categories": "count_if(in_baseline = 0)",
    "current_mean": f"try_divide(sum(in_current * value), {_M})",
    "jensen_shannon": JENSEN_SHANNON,
    "chi_square": _null_if_either_empty(
        f"{_M} * (sum(IF(in_baseline > 0 AND in_current > 0, pow({_Q} - {_P}, 2) / {_P}, 0)) + {_BASELINE_ONLY_SHARE})"
    ),
    "ks_statistic": f"max(greatest(abs({_CDF_DIFF}), abs({_PREVIOUS_CDF_DIFF})))",
    "mode_in_baseline": "max_by(in_baseline, in_current)",
    "mode_in_current": "max(in_current)",
}

_BASELINE_SCANS = {
    "baseline_through": running_sum("in_baseline"),
    "baseline_count": group_sum("in_baseline"),
    "baseline_categories": group_sum("int(in_baseline > 0)"),
    "baseline_sum": group_sum("in_baseline * value"),
}
_CURRENT_SCANS = {
    "current_through": running_sum("in_current"),
    "current_count": group_sum("in_current"),
}

_BASELINE_MEAN = "try_divide(baseline_sum, baseline_count)"
_BASELINE_MOMENTS = {
    "baseline_mean": f"max({_BASELINE_MEAN})",
    "baseline_deviation": f"sqrt(sum(IF(baseline_categories = 1, 0, {_P}) * pow(value - {_BASELINE_MEAN}, 2)))",
}


def _unpivot_non_null(
    df: DataFrame, numbers: Sequence[str], texts: Sequence[str], *id_cols: str
) -> DataFrame:
    return unpivot_values(df, numbers, texts, *id_cols).filter(
        "value IS NOT NULL OR category IS NOT NULL"
    )


def _with_column_metadata(
    stats_df: DataFrame, numbers: Sequence[str], texts: Sequence[str]
) -> DataFrame:
    name_expr = column_name_expr([*numbers, *texts])
    return derive(
        stats_df, column_name=name_expr, is_numeric=f"column_no < {len(numbers)}"
    ).drop("column_no")


def compare_distributions(
    baseline: DataFrame,
    current: DataFrame,
    numbers: Sequence[str] = (),
    texts: Sequence[str] = (),
) -> DataFrame:
    """Return one row of statistics per ``column_name``, computed over the non-null values of both inputs.

    ``ks_statistic`` is the maximum distance between the empirical CDFs, and ``wasserstein`` is the
    area between them. ``jensen_shannon`` and ``chi_square`` treat each value as a category.
    All four are null if either input is empty. Catalyst prunes unused statistics from the plan.
    """
    combined_df = union_by_name(
        derive(_unpivot_non_null(df, numbers, texts), is_baseline=is_baseline)
        for df, is_baseline in ((baseline, "true"), (current, "false"))
    )
    counts = summarize(
        combined_df,
        ["column_no", *_VALUE_COLUMNS],
        in_baseline="count_if(is_baseline)",
        in_current="count_if(NOT is_baseline)",
    )
    cdf_steps = scan(
        counts,
        ["column_no"],
        _VALUE_COLUMNS,
        **_BASELINE_SCANS,
        **_CURRENT_SCANS,
        next_value=successor("value"),
    )
    stats_df = summarize(
        with_placeholder_rows(cdf_steps, [*numbers, *texts]),
        ["column_no"],
        **_SHARED_STATISTICS,
        **_BASELINE_MOMENTS,
        wasserstein=f"sum(abs({_CDF_DIFF}) * (coalesce(next_value, value) - value))",
    )
    return _with_column_metadata(stats_df, numbers, texts)


def compare_distributions_by_period(
    baseline: DataFrame,
    current: DataFrame,
    period_col: str,
    numbers: Sequence[str] = (),
    texts: Sequence[str] = (),
) -> DataFrame:
    """Compare each period of ``current`` with the full baseline, as in :func:`compare_distributions`.

    The baseline is not replicated per period, so the cost depends on the input sizes and not on the
    number of periods: baseline statistics are computed once per distinct value, then exploded to the
    periods containing it. A period only has rows for the columns in which it has non-null values.
    """
    baseline_counts = summarize(
        _unpivot_non_null(baseline, numbers, texts),
        ["column_no", *_VALUE_COLUMNS],
        in_baseline="count(*)",
    )
    period_counts = summarize(
        _unpivot_non_null(current, numbers, texts, period_col),
        [period_col, "column_no", *_VALUE_COLUMNS],
        use=struct(**{period_col: quote(period_col), "in_current": "count(*)"}),
    )
    value_counts = summarize(
        union_by_name([baseline_counts, period_counts]),
        ["column_no", *_VALUE_COLUMNS],
        in_baseline="coalesce(sum(in_baseline), 0)",
        one_use_per_period="collect_list(use)",
    )
    baseline_cdf = checkpoint(
        scan(
            value_counts,
            ["column_no"],
            _VALUE_COLUMNS,
            **_BASELINE_SCANS,
            sum_through=running_sum("in_baseline * value"),
        )
    )
    period_values = baseline_cdf.selectExpr(
        "* EXCEPT (one_use_per_period)", "inline(one_use_per_period)"
    )
    group_cols = [period_col, "column_no"]
    cdf_steps = scan(period_values, group_cols, _VALUE_COLUMNS, **_CURRENT_SCANS)

    stats_df = summarize(
        cdf_steps, group_cols, **_SHARED_STATISTICS, area=f"sum({_CURRENT_AREA_TERM})"
    )
    stats_df = stats_df.join(
        _area_at_crossings(cdf_steps, baseline_cdf, period_col), group_cols, "left"
    )
    stats_df = stats_df.join(
        summarize(baseline_cdf, ["column_no"], **_BASELINE_MOMENTS), "column_no"
    )
    area_expr = "abs(area + coalesce(area_at_crossings, 0))"
    stats_df = derive(
        stats_df, wasserstein=f"IF(ks_statistic > 0, {area_expr}, ks_statistic)"
    )
    return _with_column_metadata(
        stats_df.drop("area", "area_at_crossings"), numbers, texts
    )


# The Wasserstein distance is also the area between the two quantile functions. The current one equals
# ``value`` on the interval from lo = _CURRENT_CDF_BEFORE to hi = _CURRENT_CDF, and the baseline one crosses
# it at _BASELINE_CDF. With S(u) the integral of the baseline quantile function up to u, the interval's area is
#     value * (2 * u - lo - hi) + S(lo) + S(hi) - 2 * S(u)
# where u is _BASELINE_CDF clamped to the interval. S(_BASELINE_CDF) is derived from ``sum_through``. The other
# S terms cancel between adjacent intervals, except where the two functions cross.
_CURRENT_CDF_BEFORE = "((current_through - in_current) / current_count)"
_CURRENT_CDF = "(current_through / current_count)"
_BASELINE_CDF = "try_divide(baseline_through, baseline_count)"
_CURRENT_AREA_TERM = (
    f"CASE WHEN {_BASELINE_CDF} <= {_CURRENT_CDF_BEFORE} THEN -value * {_Q} WHEN {_BASELINE_CDF} >= {_CURRENT_CDF} THEN value * {_Q} "
    f"ELSE value * (2 * {_BASELINE_CDF} - {_CURRENT_CDF_BEFORE} - {_CURRENT_CDF}) - 2 * try_divide(sum_through, baseline_count) END"
)


def _area_at_crossings(
    cdf_steps: DataFrame, baseline_cdf: DataFrame, period_col: str
) -> DataFrame:
    """Sum the S terms that do not cancel, evaluating each on the baseline segment that contains its quantile level."""
    endpoints = [
        struct(
            share=_CURRENT_CDF_BEFORE,
            sign=f"IF({_BASELINE_CDF} <= {_CURRENT_CDF_BEFORE}, -1, 1)",
        ),
        struct(
            share=_CURRENT_CDF, sign=f"IF({_BASELINE_CDF} >= {_CURRENT_CDF}, -1, 1)"
        ),
    ]
    terms = explode_records(
        cdf_steps.filter("value IS NOT NULL AND baseline_count > 0"),
        endpoints,
        period_col,
        "column_no",
    )
    crossings = summarize(
        terms, [period_col, "column_no", "share"], factor="sum(sign)"
    ).filter("factor != 0")
    segments = project(
        baseline_cdf.filter("value IS NOT NULL AND in_baseline > 0"),
        "column_no",
        share="(baseline_through - in_baseline) / baseline_count",
        slope="value",
        intercept="(sum_through - value * baseline_through) / baseline_count",
    )
    # Segments have a null ``factor``, so they sort before crossings with the same ``share``.
    forward_filled_df = scan(
        union_by_name([segments, crossings]),
        ["column_no"],
        ["share", "factor"],
        own_slope=last_non_null("slope", "share"),
        own_intercept=last_non_null("intercept", "share"),
    )
    return summarize(
        forward_filled_df.filter("factor IS NOT NULL"),
        [period_col, "column_no"],
        area_at_crossings="sum(factor * (own_intercept + own_slope * share))",
    )
