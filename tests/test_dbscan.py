"""Test DBSCAN against a brute-force pairwise reference implementation."""

import numpy as np
import pandas as pd
import pytest

from holdfast.operators import joins
from holdfast.operators.components import connected_components
from holdfast.operators.dbscan import dbscan
from holdfast.operators.frames import summarize
from holdfast.plans.segments.queries import dbscan_all_subscribers
from tests.support import make_df


def assert_valid_dbscan_result(
    result: pd.DataFrame, axes=("x", "y"), radius: float = 0.8, min_points: int = 25
) -> None:
    points = result[list(axes)].to_numpy()
    clusters = result.dbscan_cluster.to_numpy()
    within_radius = np.sqrt(((points[:, None] - points) ** 2).sum(axis=2)) <= radius
    is_core = within_radius.sum(axis=1) >= min_points
    is_reachable = (within_radius & is_core).any(axis=1)
    assert list(result.point_kind) == list(
        np.select([is_core, is_reachable], ["core", "border"], "noise")
    )

    labels = np.arange(is_core.sum())
    core_adjacency = within_radius[is_core][:, is_core]
    while (
        labels
        != (
            next_labels := np.where(core_adjacency, labels, len(points)).min(
                axis=1, initial=len(points)
            )
        )
    ).any():
        labels = next_labels
    assert len(set(zip(labels, clusters[is_core]))) == len(set(labels))
    assert set(clusters[is_core]) == set(range(len(set(labels))))
    assert all(
        clusters[i] in clusters[within_radius[i] & is_core]
        for i in np.flatnonzero(is_reachable & ~is_core)
    )
    assert (clusters[~is_reachable] == -1).all()


def run_dbscan(spark, points, **params) -> pd.DataFrame:
    points_df = make_df(
        spark,
        "no int, x double, y double",
        [(i, *point) for i, point in enumerate(points)],
    )
    result = dbscan(points_df.repartition(3), "x", "y", **params).toPandas()
    assert sorted(result.no) == list(range(len(points)))
    assert_valid_dbscan_result(result, **params)
    return result


@pytest.mark.parametrize(("copies", "clusters"), [(25, {0, -1}), (24, {-1})])
def test_duplicate_points_count_towards_density(spark, copies, clusters):
    assert (
        set(run_dbscan(spark, [(1.0, 1.0)] * copies + [(9.0, 9.0)]).dbscan_cluster)
        == clusters
    )


def test_empty_input(spark):
    assert run_dbscan(spark, []).empty


def test_radius_is_inclusive(spark):
    chain = [(0.5 * step, 0.0) for step in range(-40, 40)]
    result = run_dbscan(spark, chain, radius=0.5, min_points=3)
    assert result.point_kind.value_counts().to_dict() == {"core": 78, "border": 2}


@pytest.mark.parametrize("broadcast_rows", [0, joins.MAX_BROADCAST_ROWS])
def test_blobs_with_noise_and_many_duplicates(
    spark, like_a_cluster, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = np.random.default_rng(3)
    blobs = [
        rng.normal(centre, 0.5, (120, 2))
        for centre in [(-4, -4), (0, 0), (2.9, 0), (6, -3)]
    ]
    points = np.vstack([*blobs, rng.uniform(-8, 8, (500, 2)), np.full((500, 2), 5.0)])
    assert set(run_dbscan(spark, points).point_kind) == {"core", "border", "noise"}


def test_dense_cells_merge_only_when_points_are_within_radius(spark):
    """Use pairs of diagonal lines with nearby bounding boxes, where one offset midpoint determines connectivity."""
    tangent = np.array([1, -1]) / np.sqrt(2)
    normal = np.array([1, 1]) / np.sqrt(2)
    line = np.linspace(-0.2, 0.2, 41)[:, None] * tangent + 0.26
    points = []
    for offset, gap in ((0, 0.8 - 1e-7), (16, 0.8 + 1e-7)):
        points += [
            line + offset,
            line + 0.81 * normal + offset,
            [line[20] + gap * normal + offset],
        ]
    assert run_dbscan(spark, np.vstack(points)).dbscan_cluster.nunique() == 3


def test_points_far_from_sparse_cells_are_never_grouped_by_location(spark, monkeypatch):
    grouped_row_counts = []

    def summarize_spy(df, by=(), /, **aggregates):
        if "copies" in aggregates:
            grouped_row_counts.append(df.count())
        return summarize(df, by, **aggregates)

    monkeypatch.setattr("holdfast.operators.dbscan.summarize", summarize_spy)
    run_dbscan(spark, [*((i / 1000, 0.0) for i in range(100)), (9.0, 9.0)])
    assert grouped_row_counts == [1]


def test_dbscan_all_subscribers(spark, medium_tables):
    result = dbscan_all_subscribers(spark, medium_tables).toPandas()
    assert result.msno.nunique() == 2_000
    assert_valid_dbscan_result(result, ("pca_1", "pca_2"))


def test_connected_components_across_partitions(spark, like_a_cluster, monkeypatch):
    chain = [(i, i + 1) for i in range(30)]
    star = [(-5, leaf) for leaf in range(100, 120)]
    edges_df = make_df(spark, "a bigint, b bigint", [*chain, *star, (50, 50), (1, 0)])
    expected = {
        -5: 0,
        **dict.fromkeys(range(100, 120), 0),
        **dict.fromkeys(range(31), 1),
        50: 2,
    }
    collected_columns = []
    original_collect = type(edges_df).collect
    monkeypatch.setattr(
        type(edges_df),
        "collect",
        lambda df: collected_columns.extend(df.columns) or original_collect(df),
    )
    assert dict(original_collect(connected_components(edges_df))) == expected
    assert {"a", "b", "node"}.isdisjoint(collected_columns)
