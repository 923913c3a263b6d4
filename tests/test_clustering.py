"""Test PCA and k-means against NumPy reference implementations."""

import numpy as np
import pandas as pd
import pytest

from holdfast.operators import kmeans
from holdfast.operators.clustering import ClusterModel
from holdfast.operators.feature_space import CLUSTER_FEATURES, FeatureSpace
from holdfast.plans.definitions import load_sql_definition
from holdfast.plans.segments import queries
from tests.support import connect_duckdb, make_df


def to_pandas_sorted_by_key(df) -> pd.DataFrame:
    return df.toPandas().set_index("msno").sort_index()


def load_cluster_features(
    tables_dir: str, snapshot: str = "2017-02-28"
) -> pd.DataFrame:
    with connect_duckdb(tables_dir) as connection:
        features = connection.sql(load_sql_definition("behaviour_by_snapshot")).df()
    return (
        features[features.snapshot_date == snapshot]
        .set_index("msno")
        .sort_index()[list(CLUSTER_FEATURES)]
    )


def z_scores(values: pd.DataFrame, training_values: pd.DataFrame) -> np.ndarray:
    return ((values - training_values.mean()) / training_values.std(ddof=0)).to_numpy()


def compute_principal_components(points: np.ndarray) -> np.ndarray:
    components = np.linalg.svd(points, full_matrices=False).Vh[:2]
    return np.array(
        [
            component * np.sign(component[np.abs(component).argmax()])
            for component in components
        ]
    ).T


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def reference_kmeans_cost(points: np.ndarray, seed: int) -> float:
    rng = np.random.default_rng(seed)
    centroids = rng.choice(points, 1)
    while len(centroids) < 5:
        weights = squared_distances(points, centroids).min(axis=1)
        centroids = np.vstack(
            [centroids, rng.choice(points, p=weights / weights.sum())]
        )
    for _ in range(50):
        centroids = (
            pd.DataFrame(points)
            .groupby(squared_distances(points, centroids).argmin(axis=1))
            .mean()
            .to_numpy()
        )
    return squared_distances(points, centroids).min(axis=1).sum()


def test_pca_projection_matches_svd(spark, like_a_cluster, small_tables):
    features = load_cluster_features(small_tables)
    points = z_scores(features, features)
    expected = points @ compute_principal_components(points)
    actual = to_pandas_sorted_by_key(queries.pca_projection(spark, small_tables))
    np.testing.assert_allclose(actual[["pca_1", "pca_2"]], expected, atol=1e-9)
    np.testing.assert_allclose(
        actual.explained_variance, expected.var(axis=0).sum() / points.var(axis=0).sum()
    )


@pytest.mark.parametrize("coreset_size", [200, kmeans.CORESET_SIZE])
def test_kmeans_cost_is_close_to_best_reference_run(
    spark, like_a_cluster, monkeypatch, medium_tables, coreset_size
):
    monkeypatch.setattr(kmeans, "CORESET_SIZE", coreset_size)
    features = load_cluster_features(medium_tables)
    points = z_scores(features, features)
    actual = to_pandas_sorted_by_key(queries.kmeans_clusters(spark, medium_tables))
    clusters = actual.kmeans_cluster.to_numpy()
    centroid_sq_distances = squared_distances(
        points, pd.DataFrame(points).groupby(clusters).mean().to_numpy()
    )

    assert set(clusters) == set(range(5))
    np.testing.assert_allclose(
        actual.squared_distance,
        centroid_sq_distances[np.arange(len(points)), clusters],
        atol=1e-9,
    )
    assert (centroid_sq_distances.argmin(axis=1) == clusters).mean() >= 0.99
    assert actual.squared_distance.sum() <= 1.05 * min(
        reference_kmeans_cost(points, seed) for seed in range(20)
    )


@pytest.mark.parametrize("places", [1, 3, 5])
def test_empty_clusters_are_filled_while_distinct_points_remain(
    spark, monkeypatch, places
):
    """Use a coreset small enough to miss the rare points next to the dominant value."""
    monkeypatch.setattr(kmeans, "CORESET_SIZE", 30)
    values = [0.1] * 2_000 + [100.0, 0.101, 0.102, 0.103][: places - 1]
    points_df = make_df(
        spark, "msno string, x double", [(str(i), x) for i, x in enumerate(values)]
    )
    assignments = (
        kmeans.fit_kmeans(points_df, ["x"]).assign(points_df, ["x"]).toPandas()
    )
    assert assignments.kmeans_cluster.nunique() == places
    assert assignments.squared_distance.max() == pytest.approx(0)


def test_constant_and_missing_features_score_zero(spark):
    features_df = make_df(
        spark,
        "msno string, total_payment double, active_days bigint",
        [(k, 0.1, None) for k in "abc"],
    )
    model = ClusterModel.fit(features_df)
    assert (model.space.features, model.space.explained_variance) == (
        ["total_payment", "active_days"],
        0,
    )
    assert {row[3:] for row in model.transform(features_df).collect()} == {(0, 0, 0, 0)}
    with pytest.raises(ValueError, match="none of the clustering features"):
        FeatureSpace.fit(features_df.select("msno"))


def test_saved_model_assigns_clusters_to_later_snapshot(spark, small_tables):
    february = load_cluster_features(small_tables)
    march = load_cluster_features(small_tables, "2017-03-31")
    training_points = z_scores(february, february)
    later_points = z_scores(march, february)
    actual = to_pandas_sorted_by_key(queries.assign_saved_clusters(spark, small_tables))
    np.testing.assert_allclose(
        actual[["pca_1", "pca_2"]],
        later_points @ compute_principal_components(training_points),
        atol=1e-9,
    )
    centroids = (
        pd.DataFrame(training_points)
        .groupby(actual.fitted_cluster.to_numpy())
        .mean()
        .to_numpy()
    )
    assert (
        squared_distances(later_points, centroids).argmin(axis=1)
        == actual.later_cluster
    ).all()
