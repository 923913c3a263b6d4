"""Behavioural clustering of subscribers and cluster profiling."""

from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import dbscan, kmeans
from holdfast.operators.churn_rates import churn_by, rank_by_risk
from holdfast.operators.feature_space import COMPONENTS, FeatureSpace
from holdfast.operators.frames import create_literal_df, project
from holdfast.operators.sampling import sample_fixed_size
from holdfast.schemas import DEFAULT_SEED, KEY, LABEL

DEFAULT_CLUSTERS = 5
DENSITY_SAMPLE_SIZE = 15_000

_PROFILE_AGGREGATES = {
    "avg_recency_days": "avg(days_since_last_transaction)",
    "avg_total_payment": "avg(total_payment)",
}
_DESCRIPTION_SCHEMA = {
    "feature": "string",
    "ordinal": "int",
    **dict.fromkeys(["mean_value", "deviation", "loading_1", "loading_2"], "double"),
    "centres": "array<double>",
    "dbscan_radius": "double",
    "dbscan_min_points": "int",
}


@dataclass(frozen=True)
class DensityParams:
    """DBSCAN parameters: a core point has at least ``min_points`` points within ``radius``."""

    radius: float = dbscan.RADIUS
    min_points: int = dbscan.MIN_POINTS


@dataclass(frozen=True)
class ClusterModel:
    """Fitted state for assigning subscribers to clusters: features, scaling, PCA, centroids and DBSCAN parameters."""

    space: FeatureSpace
    clusters: kmeans.KMeansModel
    density: DensityParams = DensityParams()

    @classmethod
    def fit(
        cls,
        features: DataFrame,
        num_clusters: int = DEFAULT_CLUSTERS,
        seed: int = DEFAULT_SEED,
        space: FeatureSpace | None = None,
    ) -> "ClusterModel":
        """Fit k-means on a materialized feature table, using all z-scores rather than the two principal components."""
        space = space or FeatureSpace.fit(features)
        return cls(
            space,
            kmeans.fit_kmeans(
                space.with_z_scores(features), space.axes, num_clusters, seed=seed
            ),
        )

    def transform(self, features: DataFrame) -> DataFrame:
        """Add ``pca_1``, ``pca_2``, ``kmeans_cluster`` and ``squared_distance``."""
        return self.clusters.assign(
            self.space.with_components(features), self.space.axes
        ).drop(*self.space.axes)

    def to_document(self) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def from_document(cls, document: dict[str, Any]) -> "ClusterModel":
        space = FeatureSpace(**document["space"])
        kmeans_model = kmeans.KMeansModel(**document["clusters"])
        return cls(space, kmeans_model, DensityParams(**document.get("density", {})))

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature with its scaling, PCA loadings and centroid coordinates in cluster order."""
        space = self.space
        feature_stats = zip(
            space.means, space.deviations, *space.loadings, zip(*self.clusters.centres)
        )
        rows = (
            (feature, ordinal, *stats, self.density.radius, self.density.min_points)
            for ordinal, (feature, stats) in enumerate(
                zip(space.features, feature_stats), start=1
            )
        )
        return create_literal_df(spark, _DESCRIPTION_SCHEMA, rows)


def find_density_clusters(
    features: DataFrame,
    space: FeatureSpace,
    sample_size: int | None = DENSITY_SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
    density_params: DensityParams = DensityParams(),
) -> DataFrame:
    """Find DBSCAN clusters and outliers in the 2D PCA space. Uses all rows if ``sample_size`` is None."""
    sample_df = (
        features
        if sample_size is None
        else sample_fixed_size(features, sample_size, seed)
    )
    passthrough_cols = [KEY, LABEL, "days_since_last_transaction", "total_payment"]
    points = project(
        space.with_components(sample_df),
        *(c for c in passthrough_cols if c in sample_df.columns),
        *COMPONENTS,
    )
    return dbscan.dbscan(
        points, *COMPONENTS, density_params.radius, density_params.min_points
    )


def kmeans_profile(clustered: DataFrame) -> DataFrame:
    """Summarize size, churn, recency, spend and listening time per k-means cluster, ranked by churn rate."""
    profile = churn_by(
        clustered,
        [kmeans.CLUSTER],
        **_PROFILE_AGGREGATES,
        avg_total_secs="avg(total_secs_played)",
    )
    return rank_by_risk(profile, kmeans.CLUSTER)


def density_profile(clustered: DataFrame) -> DataFrame:
    """Summarize size, churn, recency and spend per DBSCAN cluster (including noise), ranked by churn rate."""
    return rank_by_risk(
        churn_by(clustered, [dbscan.CLUSTER], **_PROFILE_AGGREGATES), dbscan.CLUSTER
    )
