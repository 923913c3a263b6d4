"""Deterministic sampling and splitting by key and seed, independent of row order and partitioning."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.churn import IS_LABELLED
from holdfast.functions.sql import literal, quote
from holdfast.operators.frames import derive, project
from holdfast.operators.ordering import global_rank
from holdfast.schemas import DEFAULT_SEED, KEY, LABEL


def uniform_hash(key: str, seed: int, salt: str) -> str:
    """Return SQL that hashes ``key`` uniformly into [0, 1), independently for each seed and salt."""
    hash_expr = f"xxhash64({literal(salt)}, {seed}L, {quote(key)})"
    return f"(shiftrightunsigned({hash_expr}, 11) / {2**53})"


def sample_fixed_size(
    df: DataFrame, size: int, seed: int = DEFAULT_SEED, key: str = KEY
) -> DataFrame:
    """Return a uniform sample of ``size`` rows, or all rows if there are fewer. Keys must be unique.

    Selects the rows with the smallest hashes. Rows are pre-filtered by a threshold with a safety margin
    of twelve standard deviations, so only slightly more than ``size`` rows reach the sort.
    """
    row_count = df.count()
    if row_count <= size:
        return df
    hash_expr = uniform_hash(key, seed, "sample")
    threshold = (math.sqrt(size) + 12) ** 2 / row_count
    return (
        df.filter(f"{hash_expr} < {literal(threshold)}")
        .orderBy(F.expr(hash_expr), key)
        .limit(size)
    )


def stratified_folds(
    df: DataFrame, num_folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the labelled rows with a 1-based ``fold``. Per label, fold sizes differ by at most one."""
    if num_folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {num_folds}")
    hashed_df = derive(df.filter(IS_LABELLED), _draw=uniform_hash(KEY, seed, "fold"))
    ranked_df = global_rank(hashed_df, [LABEL, "_draw", KEY])
    return project(ranked_df, *df.columns, fold=f"int((rank - 1) % {num_folds} + 1)")
