"""Multi-start k-means that needs about as many passes over the data as a single run.

MLlib has no restarts, and 20 separate fits would scan the points hundreds of times. Here each pass
updates all starts together. To reduce the number of passes, each start is first initialized in its
own task on a small weighted sample (a lightweight coreset: Bachem, Lucic and Krause, KDD 2018).
Final centres and inertia are always computed on the full dataset.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.sql import array, literal, quote
from holdfast.operators.frames import (
    derive,
    derive_without_pushdown,
    break_codegen_stage,
    project,
    summarize,
)
from holdfast.operators.sampling import uniform_hash
from holdfast.schemas import DEFAULT_SEED, KEY

# Pickle this module by value, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CLUSTER = "kmeans_cluster"

CORESET_SIZE = 5_000
MAX_ITERATIONS = 300

# A start has converged when updating its centres would reduce its inertia by less than this fraction.
START_TOLERANCE = 1e-4
FINAL_TOLERANCE = 5e-6

# Centres have shape (start, cluster, dimension). An iteration maps them to totals, which hold the
# vector sum, point count and sum of squared norms for each start and cluster.
IterationFn = Callable[[np.ndarray], np.ndarray]
_SUM = np.s_[..., :-2]
_SIZE = np.s_[..., -2]
_SQUARES = np.s_[..., -1]


@dataclass(frozen=True)
class KMeansModel:
    """Assigns points to their nearest centre. ``means`` holds the mean of each fitted cluster."""

    centres: list[list[float]]
    means: list[list[float]]

    def assign(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add ``kmeans_cluster`` and the ``squared_distance`` to its mean. Ties go to the lowest cluster index."""
        closeness = array(_closeness(columns, centre) for centre in self.centres)
        nearest_cluster = "int(array_position(_closeness, array_max(_closeness)) - 1)"
        assigned = derive(
            derive_without_pushdown(break_codegen_stage(df), _closeness=closeness),
            **{CLUSTER: nearest_cluster},
        ).drop("_closeness")
        cluster_mean = (
            f"get({literal(values)}, {CLUSTER})" for values in zip(*self.means)
        )
        return derive_without_pushdown(
            break_codegen_stage(assigned),
            squared_distance=_squared_distance(columns, cluster_mean),
        )


def fit_kmeans(
    df: DataFrame,
    columns: Sequence[str],
    clusters: int = 5,
    starts: int = 20,
    seed: int = DEFAULT_SEED,
    key: str = KEY,
) -> KMeansModel:
    """Fit k-means on non-null double columns. ``df`` must be materialized and have unique keys."""
    vectors = project(break_codegen_stage(df), point=array(map(quote, columns)))
    blocks = vectors.mapInArrow(_pack_batches, "block binary").persist()
    try:
        compute_totals = partial(_distributed_cluster_totals, blocks)
        origin = np.zeros((1, 1, len(columns)))
        overall = compute_totals(origin)
        if not overall[_SIZE].any():
            return KMeansModel(origin[0].tolist(), origin[0].tolist())

        coreset = _sample_coreset(
            df, columns, overall, uniform_hash(key, seed, "coreset")
        )
        centres, totals = _run_lloyd(
            compute_totals,
            _fit_initial_centres(coreset, clusters, starts, seed),
            START_TOLERANCE,
        )
        best_centres = _cluster_means(centres, totals)[_inertia(totals).argmin()]
        return _refine_best_start(compute_totals, best_centres, df, columns)
    finally:
        blocks.unpersist()


def _squared_distance(columns: Sequence[str], coordinates: Iterable[str]) -> str:
    return f"({' + '.join(f'pow({quote(name)} - {value}, 2)' for name, value in zip(columns, coordinates))})"


def _closeness(columns: Sequence[str], centre: Sequence[float]) -> str:
    """Build SQL for ``point . centre - |centre|^2 / 2``, which is largest for the nearest centre."""
    dot_product = " + ".join(
        f"{quote(name)} * {literal(value)}" for name, value in zip(columns, centre)
    )
    return f"{dot_product} - {literal(np.dot(centre, centre) / 2)}"


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each batch of points into one binary value that later passes read without conversion."""
    for batch in batches:
        yield pa.RecordBatch.from_pydict(
            {"block": [batch.column(0).flatten().to_numpy().tobytes()]}
        )


def _cluster_totals(
    points: np.ndarray, weights: np.ndarray | float, centres: np.ndarray
) -> np.ndarray:
    starts, clusters, dims = centres.shape
    flat_centres = centres.reshape(-1, dims)
    closeness = (points @ flat_centres.T - (flat_centres**2).sum(axis=1) / 2).reshape(
        -1, starts, clusters
    )
    membership = np.eye(clusters)[closeness.argmax(axis=2)].reshape(len(points), -1)
    point_stats = np.column_stack(
        [points, np.ones(len(points)), (points**2).sum(axis=1)]
    )
    return ((point_stats.T * weights) @ membership).T.reshape(
        starts, clusters, dims + 2
    )


def _distributed_cluster_totals(blocks: DataFrame, centres: np.ndarray) -> np.ndarray:
    starts, clusters, dims = centres.shape

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((starts, clusters, dims + 2))
        for batch in batches:
            for block in batch.column(0):
                totals += _cluster_totals(
                    np.frombuffer(block.as_buffer()).reshape(-1, dims), 1.0, centres
                )
        yield pa.RecordBatch.from_pydict(
            {"slot": np.arange(totals.size), "total": totals.ravel()}
        )

    partials = blocks.mapInArrow(aggregate_partition, "slot bigint, total double")
    merged = sorted(summarize(partials, ["slot"], total="sum(total)").collect())
    return np.array([row.total for row in merged]).reshape(starts, clusters, dims + 2)


def _cluster_means(centres: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return the mean of each cluster, or its current centre if the cluster is empty."""
    sizes = totals[_SIZE][..., None]
    return np.divide(totals[_SUM], sizes, out=centres.copy(), where=sizes > 0)


def _inertia(totals: np.ndarray) -> np.ndarray:
    """Return the within-cluster sum of squares for each start."""
    explained = (totals[_SUM] * _cluster_means(totals[_SUM], totals)).sum(axis=-1)
    return np.maximum(totals[_SQUARES] - explained, 0).sum(axis=-1)


def _run_lloyd(
    compute_totals: IterationFn, centres: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm on all starts at once and return the final centres and their totals."""
    centres, totals = centres.copy(), compute_totals(centres)
    for _ in range(MAX_ITERATIONS):
        means = _cluster_means(centres, totals)
        improvement = (totals[_SIZE] * ((means - centres) ** 2).sum(axis=-1)).sum(
            axis=-1
        )
        rounding_error = np.finfo(float).eps * totals[_SQUARES].sum(axis=-1)
        unconverged = improvement > tolerance * _inertia(totals) + rounding_error
        if not unconverged.any():
            break
        centres[unconverged] = means[unconverged]
        totals[unconverged] = compute_totals(centres[unconverged])
    return centres, totals


def _sample_coreset(
    df: DataFrame, columns: Sequence[str], overall: np.ndarray, luck: str
) -> DataFrame:
    """Draw about ``CORESET_SIZE`` weighted points, using importance sampling to cover outliers."""
    count = overall[_SIZE].item()
    total_inertia = _inertia(overall).item()
    squared_distance = _squared_distance(
        columns, map(literal, overall[_SUM].ravel() / count)
    )
    importance = f"({literal(1 / count)} + {squared_distance} / {literal(total_inertia or 1.0)}) / 2"
    candidates = derive_without_pushdown(
        break_codegen_stage(df),
        _luck=luck,
        _chance=f"least({CORESET_SIZE} * {importance}, 1)",
    )
    sampled = (
        candidates.filter("_luck < _chance").orderBy("_luck").limit(2 * CORESET_SIZE)
    )
    return project(
        sampled, luck="_luck", weight="1 / _chance", point=array(map(quote, columns))
    )


def _fit_initial_centres(
    coreset: DataFrame, clusters: int, starts: int, seed: int
) -> np.ndarray:
    """Fit k-means on the coreset to get the initial centres for each start."""

    def fit_start(table: pa.Table) -> pa.Table:
        table, start = table.sort_by("luck"), table["start"][0].as_py()
        points = np.stack(table["point"].to_numpy())
        weights = table["weight"].to_numpy()
        initial_centres = _kmeans_plus_plus(
            points, weights, clusters, np.random.default_rng([seed, start])
        )
        centres, _ = _run_lloyd(
            partial(_cluster_totals, points, weights),
            initial_centres[None],
            START_TOLERANCE,
        )
        return pa.table({"start": [start], "centres": centres.tolist()})

    replicated = derive(coreset, start=f"explode(sequence(1L, {starts}))").repartition(
        starts, "start"
    )
    fitted = replicated.groupBy("start").applyInArrow(
        fit_start, "start bigint, centres array<array<double>>"
    )
    return np.array([row.centres for row in sorted(fitted.collect())])


def _kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++: sample candidates by squared distance and pick the one that minimizes inertia."""
    centres = [rng.choice(points, p=weights / weights.sum())]
    min_sq_distances = ((points - centres[0]) ** 2).sum(axis=1)
    while len(centres) < clusters:
        sampling_weights = (
            weights * min_sq_distances if min_sq_distances.any() else weights
        )
        candidates = rng.choice(
            points,
            size=2 + int(np.log(clusters)),
            p=sampling_weights / sampling_weights.sum(),
        )
        candidate_sq_distances = np.minimum(
            min_sq_distances, ((points - candidates[:, None]) ** 2).sum(axis=2)
        )
        best_idx = (candidate_sq_distances @ weights).argmin()
        centres.append(candidates[best_idx])
        min_sq_distances = candidate_sq_distances[best_idx]
    return np.array(centres)


def _refine_best_start(
    compute_totals: IterationFn,
    centres: np.ndarray,
    df: DataFrame,
    columns: Sequence[str],
) -> KMeansModel:
    """Refine the best start to ``FINAL_TOLERANCE``.

    An empty cluster is reinitialized with the point farthest from its own cluster's mean.
    """
    for _ in centres:
        sorted_centres = centres[np.lexsort(centres.T[::-1])]
        (centres,), (totals,) = _run_lloyd(
            compute_totals, sorted_centres[None], FINAL_TOLERANCE
        )
        model = KMeansModel(centres.tolist(), _cluster_means(centres, totals).tolist())
        empty_clusters = np.flatnonzero(totals[_SIZE] == 0)
        if not empty_clusters.size:
            break
        farthest_row = (
            model.assign(df, columns)
            .orderBy(F.desc("squared_distance"), *columns)
            .first()
        )
        point = np.array([farthest_row[column] for column in columns])
        if np.allclose(
            point, model.means[farthest_row[CLUSTER]], rtol=1e-9, atol=1e-12
        ):
            break
        centres[empty_clusters[0]] = point
    return model
