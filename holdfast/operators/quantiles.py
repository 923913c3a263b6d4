"""Exact quantiles of many columns at once.

Spark's ``percentile`` keeps every distinct value of a group in one task's memory. That works for ages
and day counts, but not for high-cardinality columns such as seconds or ratios.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from holdfast.operators.frames import unpivot_numeric, summarize
from holdfast.operators.ordering import group_sum, running_sum, scan


def empirical_distributions(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the empirical distribution of each column per group, excluding nulls.

    Returns one row per group, ``column_no`` and distinct ``value``, with its frequency (``weight``),
    its inclusive cumulative frequency (``through``) and the number of values in the group (``total``).
    """
    values = unpivot_numeric(df, columns, *by).filter("value IS NOT NULL")
    value_counts = summarize(values, [*by, "column_no", "value"], weight="count(*)")
    return scan(
        value_counts,
        [*by, "column_no"],
        ["value"],
        through=running_sum("weight"),
        total=group_sum("weight"),
    )


def value_at_rank(rank: str) -> str:
    """Build an aggregate expression for the value at a 1-based rank in a distribution."""
    return f"min(IF(through >= {rank}, value, NULL))"


def nearest_rank_quantile(share: Fraction) -> str:
    """Build an aggregate expression for a distribution's smallest value whose CDF is at least ``share``."""
    numerator, denominator = share.as_integer_ratio()
    return value_at_rank(f"({numerator} * total + {denominator - 1}) div {denominator}")


def interpolated_quantile(share: Fraction) -> str:
    """Build an aggregate expression for a distribution's linearly interpolated quantile.

    The zero-based position ``share * (n - 1)`` is computed with integer arithmetic, so a quantile
    that falls on an observed value is exactly that value.
    """
    numerator, denominator = share.as_integer_ratio()
    scaled_position = f"{numerator} * (total - 1)"
    lower = value_at_rank(f"{scaled_position} div {denominator} + 1")
    upper = value_at_rank(
        f"({scaled_position} + {denominator - 1}) div {denominator} + 1"
    )
    return f"({lower} + ({upper} - {lower}) * (max({scaled_position} % {denominator}) / {denominator}))"
