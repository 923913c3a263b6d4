"""Joins that handle skewed join keys on the left side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.frames import derive, summarize

MAX_BROADCAST_ROWS = 500_000
ROWS_PER_SALT = 100_000

# Any key outside the 10,000 most frequent accounts for less than 0.01% of the rows.
MAX_SALTED_KEYS = 10_000

_BYTES_PER_ROW = 64


def text_row_equivalents(text: str) -> str:
    """Return a SQL aggregate that estimates table size in narrow-row equivalents from the byte length of ``text``."""
    return f"coalesce(sum(1 + octet_length({text}) div {_BYTES_PER_ROW}), 0)"


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of ``rows`` to spread them across tasks.

    Only lookup rows for hot keys are replicated. ``rows`` is scanned twice, so it should be persisted.
    The salt is derived from the partition ID, which also spreads exact duplicates and
    is stable across task retries.
    """
    salt_counts = summarize(
        rows, on, _salts=f"int(ceil(count(*) / {rows_per_salt}))"
    ).filter("_salts > 1")
    hot_keys = F.broadcast(
        salt_counts.orderBy(F.desc("_salts"), *on).limit(MAX_SALTED_KEYS)
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return derive(df.join(hot_keys, list(on), "left"), _salt=salt_expr).drop(
            "_salts"
        )

    left = add_salt(
        derive(rows, _salt="spark_partition_id()"), "_salt % coalesce(_salts, 1)"
    )
    right = add_salt(lookup, "explode(sequence(0, coalesce(_salts, 1) - 1))")
    return left.join(right, [*on, "_salt"], how).drop("_salt")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    max_lookup_rows: int,
    how: str = "inner",
) -> DataFrame:
    """Join a narrow table of at most ``max_lookup_rows`` rows: broadcast it if small, otherwise use a salted join."""
    if max_lookup_rows <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), list(on), how)
    return join_salted(rows, lookup, on, how)
