"""Exact top-k search by inner product, using distributed histogram selection.

The full set of scores is never stored or sorted. Each task scores its own candidates and builds a
histogram per query. The merged histograms identify the bin containing each query's kth score, and each
later pass subdivides that bin until its width is 1. A final pass keeps the candidates at or above that score.

Candidates are never shuffled. Queries are broadcast sequentially in blocks of bounded size.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.functions.sql import literal, quote
from holdfast.llm.frames import materialize
from holdfast.operators.frames import project, summarize
from holdfast.operators.ordering import global_rank, top_per_group
from holdfast.scratch import scratch_folder

BLOCK_BYTES = 32 * 2**20
MAX_SCORE = 2**62 - 1

_BIN_BITS = 9
_BINS = 2**_BIN_BITS
# Scores are computed in tiles of this many queries by candidates.
_TILE_QUERIES, _TILE_CANDIDATES = 128, 2048
_HITS_SCHEMA = "slot bigint, query_id bigint, vec_id bigint, score bigint"
_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"


def quantize(
    embeddings: DataFrame, scale: float = 256.0, column: str = "embedding"
) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` of ``floor(scale * x)``, dropping null and non-finite vectors."""
    is_finite = f"forall({quote(column)}, x -> abs(double(x)) < double('inf'))"
    vector_expr = (
        f"transform({quote(column)}, x -> floor({literal(float(scale))} * double(x)))"
    )
    return project(embeddings.filter(is_finite), "vec_id", vector=vector_expr)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return up to ``k`` candidates with the highest inner product per query, as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and an integer ``vector``. A query never matches its own id, and ties are
    broken by the smaller id. Rows with a null id or vector are dropped. Missing and null components are
    treated as 0. Duplicate candidates each get a rank, and duplicate queries each get their own results.
    Scores are exact within +/- ``MAX_SCORE`` and clipped to that range. ``block_bytes`` limits the
    memory used by the vectors and histograms of each query block. Other columns are ignored,
    and the result is empty if either input is empty.
    """
    spark = candidates.sparkSession
    candidates = materialize(_select_vectors(candidates))
    norm_expr = (
        "sqrt(aggregate(vector, 0D, (total, x) -> total + coalesce(double(x) * x, 0)))"
    )
    max_norm = summarize(candidates, norm=f"coalesce(max({norm_expr}), 0)").first().norm
    ranked_df = global_rank(_select_vectors(queries), ["vec_id"])
    num_queries, dim = summarize(
        ranked_df, count="count(*)", width="coalesce(max(size(vector)), 0)"
    ).first()

    folder = scratch_folder(spark)
    block_size = max(block_bytes // (8 * (dim + _BINS)), 1)
    for start in range(0, num_queries, block_size):
        rows = project(
            ranked_df.filter(f"rank > {start} AND rank <= {start + block_size}"),
            "vec_id",
            "vector",
        ).toArrow()
        block = _QueryBlock.of(
            rows["vec_id"].to_numpy(),
            _to_matrix(rows["vector"].combine_chunks(), dim),
            max_norm,
        )
        block = _locate_kth_scores(block, candidates, k)
        hits_df = candidates.mapInArrow(partial(block.select, k), _HITS_SCHEMA)
        top_k_df = top_per_group(hits_df, "slot", "score DESC, vec_id", k, "rank")
        project(top_k_df, "query_id", "rank", "vec_id", "score").write.parquet(
            folder, mode="append"
        )
    return spark.read.schema(_RESULT_SCHEMA).parquet(folder)


def _select_vectors(df: DataFrame) -> DataFrame:
    return project(
        df, vec_id="bigint(vec_id)", vector="CAST(vector AS array<bigint>)"
    ).dropna()


def _locate_kth_scores(
    block: "_QueryBlock", candidates: DataFrame, k: int
) -> "_QueryBlock":
    """Raise each query's ``floor`` to its kth score. With fewer than k candidates, it stays below all their scores."""
    while True:
        partial_df = candidates.mapInArrow(
            partial(block.count, k), "slot bigint, bin bigint, scores bigint"
        )
        totals = summarize(partial_df, ["slot", "bin"], scores="sum(scores)").toArrow()
        histograms = np.zeros((len(block.ids), _BINS), np.int64)
        histograms[totals["slot"].to_numpy(), totals["bin"].to_numpy()] = totals[
            "scores"
        ].to_numpy()
        block = replace(
            block, floor=block.floor + (_find_kth_bins(histograms, k) << block.shift)
        )
        if not block.shift.any():
            return block
        block = replace(block, shift=(block.shift - _BIN_BITS).clip(0))


def _find_kth_bins(histograms: np.ndarray, k: int) -> np.ndarray:
    """Return each histogram's highest bin with at least k scores in or above it, or 0 if there is none."""
    return ((np.cumsum(histograms[:, ::-1], axis=1) >= k).sum(axis=1) - 1).clip(0)


@dataclass(frozen=True)
class _QueryBlock:
    """A block of queries. The bins covering each query's kth score start at ``floor`` and are ``2 ** shift`` wide."""

    ids: np.ndarray
    vectors: np.ndarray
    floor: np.ndarray
    shift: np.ndarray

    @classmethod
    def of(
        cls, ids: np.ndarray, vectors: np.ndarray, max_candidate_norm: float
    ) -> "_QueryBlock":
        # An inner product is bounded by the product of the norms (Cauchy-Schwarz). The margin covers rounding error.
        norm_products = (
            np.linalg.norm(vectors.astype(np.float64), axis=1)
            * max_candidate_norm
            * (1 + 1e-9)
        )
        bounds = [min(int(product) + 1, MAX_SCORE) for product in norm_products]
        shifts = [max((2 * bound).bit_length() - _BIN_BITS, 0) for bound in bounds]
        return cls(
            ids, vectors, -np.array(bounds, np.int64), np.array(shifts, np.int64)
        )

    def count(
        self, k: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        histograms = np.zeros((len(self.ids), _BINS), np.int64)
        for slots, _, scores in self._tiles(batches):
            rows, columns = np.nonzero(scores >= self.floor[slots, None])
            bins = (scores[rows, columns] - self.floor[slots][rows]) >> self.shift[
                slots
            ][rows]
            flat_idx = rows * _BINS + bins.clip(max=_BINS - 1)
            histograms[slots] += np.bincount(
                flat_idx, minlength=len(scores) * _BINS
            ).reshape(-1, _BINS)
        # The global kth score is at least this task's kth score, so lower bins need not be shuffled.
        slot, bin_idx = np.nonzero(
            (histograms > 0)
            & (np.arange(_BINS) >= _find_kth_bins(histograms, k)[:, None])
        )
        yield pa.record_batch(
            [slot, bin_idx, histograms[slot, bin_idx]], ["slot", "bin", "scores"]
        )

    def select(
        self, k: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for slots, ids, scores in self._tiles(batches):
            # Any number of candidates may tie with the kth score, but only the k smallest ids can be in the top k.
            ties = scores == self.floor[slots, None]
            rows, columns = np.nonzero(
                (scores > self.floor[slots, None])
                | ties & (np.cumsum(ties, axis=1) <= k)
            )
            hits = [
                rows + slots.start,
                self.ids[slots][rows],
                ids[columns],
                scores[rows, columns],
            ]
            yield pa.record_batch(hits, ["slot", "query_id", "vec_id", "score"])

    def _tiles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield (query slice, ascending candidate ids, scores) per tile. Self-matches score below every ``floor``."""
        for batch in batches:
            for candidate_start in range(0, batch.num_rows, _TILE_CANDIDATES):
                tile = batch.slice(candidate_start, _TILE_CANDIDATES).sort_by("vec_id")
                ids = tile["vec_id"].to_numpy()
                vectors = _to_matrix(tile["vector"], self.vectors.shape[1])
                for query_start in range(0, len(self.ids), _TILE_QUERIES):
                    slots = slice(query_start, query_start + _TILE_QUERIES)
                    scores = _inner_products(self.vectors[slots], vectors)
                    scores[self.ids[slots, None] == ids] = -MAX_SCORE - 1
                    yield slots, ids, scores


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Zero-pad or truncate vectors to rows of length ``dim``. No query is longer, so scores are unaffected."""
    lengths = vectors.value_lengths().to_numpy()
    rows = np.repeat(np.arange(len(lengths)), lengths)
    columns = np.arange(len(rows)) - (np.cumsum(lengths) - lengths)[rows]
    in_bounds = columns < dim
    matrix = np.zeros((len(lengths), dim), np.int64)
    matrix[rows[in_bounds], columns[in_bounds]] = (
        vectors.flatten().fill_null(0).to_numpy()[in_bounds]
    )
    return matrix


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using float64 for speed if partial sums stay below 2 ** 53, else Python ints."""
    a = left.astype(np.float64)
    b = right.astype(np.float64)
    if np.abs(a).sum(axis=1).max(initial=0) * np.abs(b).max(initial=0) < 2**53:
        return (a @ b.T).astype(np.int64)
    return (
        (left.astype(object) @ right.T.astype(object))
        .clip(-MAX_SCORE, MAX_SCORE)
        .astype(np.int64)
    )
