"""Single-pass means, variances and covariances for all column pairs.

With SQL aggregates, 33 columns would require thousands of accumulator updates per row. Instead, each
task multiplies its Arrow batches as matrices, and Spark merges the small partial aggregates.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from holdfast.functions.numbers import clamp, to_number
from holdfast.functions.sql import array, to_ddl, literal, quote
from holdfast.operators.frames import (
    union_by_name,
    derive,
    break_codegen_stage,
    project,
    summarize,
)

# Pickle this module by value, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PER_COLUMN_MOMENTS = [
    f"{stat}_{side}" for stat in ("mean", "squares", "low", "high") for side in "ab"
]
_PARTIAL_MOMENTS_SCHEMA = {
    "a": "bigint",
    "b": "bigint",
    "n": "double",
    "products": "double",
    **dict.fromkeys(_PER_COLUMN_MOMENTS, "double"),
}


class _MomentAccumulator:
    """Accumulates sums for one partition. Entry [a, b] covers column a over rows where b is also non-null."""

    def __init__(self, first_rows: np.ndarray):
        num_columns = first_rows.shape[1]
        # Shift by a typical value to avoid catastrophic cancellation in the sums of squares.
        self.origin = np.median(np.nan_to_num(first_rows), axis=0)
        self.count, self.offsets, self.squares, self.products = np.zeros(
            (4, num_columns, num_columns)
        )
        self.low, self.high = np.full((2, num_columns, num_columns), np.nan)

    def add(self, rows: np.ndarray) -> None:
        is_present = ~np.isnan(rows)
        offsets = np.where(is_present, rows - self.origin, 0)
        weights = is_present.astype(float)
        self.count += weights.T @ weights
        self.offsets += offsets.T @ weights
        self.squares += (offsets**2).T @ weights
        self.products += offsets.T @ offsets

        is_complete = is_present.all(axis=0)
        self._widen(np.flatnonzero(is_complete), rows)
        for b in np.flatnonzero(~is_complete):
            self._widen([b], rows[is_present[:, b]])

    def _widen(self, column_indices: Sequence[int], rows: np.ndarray) -> None:
        self.low[:, column_indices] = np.fmin(
            self.low[:, column_indices], np.fmin.reduce(rows, initial=np.nan)[:, None]
        )
        self.high[:, column_indices] = np.fmax(
            self.high[:, column_indices], np.fmax.reduce(rows, initial=np.nan)[:, None]
        )

    def per_pair(self) -> pa.RecordBatch:
        a, b = np.nonzero(self.count)
        n = self.count[a, b]
        products = self.products[a, b] - self.offsets[a, b] * self.offsets[b, a] / n
        stats = {"a": a, "b": b, "n": n, "products": products}
        for side, i, j in (("a", a, b), ("b", b, a)):
            stats[f"mean_{side}"] = self.origin[i] + self.offsets[i, j] / n
            stats[f"squares_{side}"] = self.squares[i, j] - self.offsets[i, j] ** 2 / n
            stats[f"low_{side}"] = self.low[i, j]
            stats[f"high_{side}"] = self.high[i, j]
        return pa.RecordBatch.from_pydict(
            {name: stats[name] for name in _PARTIAL_MOMENTS_SCHEMA}
        )


def _partition_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    accumulator = None
    for batch in batches:
        rows = (
            batch.column(0)
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(batch.num_rows, -1)
        )
        accumulator = accumulator or _MomentAccumulator(rows)
        accumulator.add(rows)
    if accumulator:
        yield accumulator.per_pair()


def pairwise_moments(df: DataFrame, expressions: Sequence[str]) -> DataFrame:
    """Compute moments for each ordered pair of double expressions, over rows where both are present.

    ``a`` and ``b`` are indices into ``expressions``. ``squares_a``, ``squares_b`` and ``products``
    are mean-centred sums of squares and cross products; a constant column's sum of squares is
    exactly 0. Pairs with no rows in common are omitted.
    """
    vectors = project(break_codegen_stage(df), values=array(expressions))
    partials = vectors.mapInArrow(_partition_moments, to_ddl(_PARTIAL_MOMENTS_SCHEMA))
    over_pair = "OVER (PARTITION BY a, b)"
    mean_deltas = {
        f"gap_{s}": f"mean_{s} - sum(n * mean_{s}) {over_pair} / sum(n) {over_pair}"
        for s in "ab"
    }
    sums_of_squares = {
        f"squares_{s}": f"IF(min(low_{s}) < max(high_{s}), sum(squares_{s} + n * (gap_{s} * gap_{s})), 0)"
        for s in "ab"
    }
    return summarize(
        derive(partials, **mean_deltas),
        ["a", "b"],
        n="bigint(sum(n))",
        mean_a="sum(n * mean_a) / sum(n)",
        products="sum(products + n * (gap_a * gap_b))",
        **sums_of_squares,
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for each ordered column pair, with pairwise deletion of nulls.

    The correlation is null if either column is constant over the remaining rows.
    """
    moments = pairwise_moments(df, [to_number(quote(column)) for column in columns])
    coefficient = clamp("products / (sqrt(squares_a) * sqrt(squares_b))", -1.0, 1.0)
    # Mirror the upper triangle so that the matrix is bit-for-bit symmetric.
    mirrored = moments.filter("a <= b").selectExpr(
        "n",
        f"IF(squares_a > 0 AND squares_b > 0, IF(a = b, 1, {coefficient}), NULL) AS correlation",
        "stack(2, a, b, b, a) AS (row_no, column_no)",
    )
    num_columns = len(columns)
    cells = df.sparkSession.range(num_columns**2, numPartitions=1)
    matrix = summarize(
        union_by_name(
            [
                mirrored,
                project(
                    cells,
                    row_no=f"id div {num_columns}",
                    column_no=f"id % {num_columns}",
                ),
            ]
        ),
        ["row_no", "column_no"],
        pair_count="coalesce(max(n), 0)",
        correlation="max(correlation)",
    )
    names = literal(columns)
    named_matrix = derive(
        matrix, feature_a=f"{names}[int(row_no)]", feature_b=f"{names}[int(column_no)]"
    )
    return project(named_matrix, "feature_a", "feature_b", "pair_count", "correlation")
