"""Queries that segment subscribers by RFM scores and behavioural clustering."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdfast import files
from holdfast.functions.dates import month_end
from holdfast.functions.sql import literal
from holdfast.jobs import segmentation
from holdfast.operators import clustering, dbscan, kmeans, rfm, rollups
from holdfast.operators.clustering import ClusterModel
from holdfast.operators.feature_space import CLUSTER_FEATURES, COMPONENTS, FeatureSpace
from holdfast.operators.frames import project
from holdfast.operators.ordering import global_rank
from holdfast.plans.inputs import (
    cohort_features,
    materialize_feature_table,
    scratch_path,
    materialize_cohort_features,
)
from holdfast.schemas import DEFAULT_SNAPSHOT, KEY, LABEL, SOURCE_TABLES
from holdfast.scratch import scratch_folder
from holdfast.session import run_concurrently
from holdfast.sources.tables import read_table, table_path, write_table


def _select_density_columns(clustered_df: DataFrame) -> DataFrame:
    return project(clustered_df, KEY, *COMPONENTS, "point_kind", dbscan.CLUSTER)


def rank_by_payment(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each paying account a unique rank by ascending total payment, breaking ties by key."""
    payments_df = project(
        rollups.transaction_rollup(read_table(spark, tables, "billing_events")),
        KEY,
        "total_payment",
    )
    return project(
        global_rank(payments_df, ["total_payment", KEY]),
        KEY,
        "total_payment",
        payment_rank="rank",
    )


def rfm_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each subscriber 1 to 5 on recency, frequency and monetary value."""
    return rfm.with_scores(
        materialize_cohort_features(spark, tables, rfm.MEASURES)
    ).drop(LABEL)


def rfm_scores_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Compute RFM scores from approximate quantiles, for cohorts where exact ranking is too expensive."""
    return rfm.with_approximate_scores(
        materialize_cohort_features(spark, tables, rfm.MEASURES)
    ).drop(LABEL)


def rfm_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Assign RFM segments and profile each by size, churn, recency and spend."""
    segmented_df = rfm.with_segments(
        materialize_cohort_features(spark, tables, rfm.MEASURES)
    )
    return segmentation.RFM_PROFILE.write(segmented_df, scratch_path(spark, "analysis"))


def rfm_segment_members(spark: SparkSession, tables: str, limit: int = 50) -> DataFrame:
    """Return each RFM segment's size and its first ``limit`` members, ordered by key."""
    segmented_df = rfm.with_segments(
        materialize_cohort_features(spark, tables, rfm.MEASURES)
    )
    members_df = rfm.top_per_segment(segmented_df, KEY, limit, "member_no")
    return project(
        members_df, rfm.SEGMENT, "member_no", "segment_size", KEY, LABEL, *rfm.MEASURES
    )


def rfm_migration(spark: SparkSession, tables: str) -> DataFrame:
    """Count month-over-month transitions between RFM segments and report churn for each transition."""

    def build_segments(snapshot: date) -> DataFrame:
        return rfm.with_segments(
            materialize_cohort_features(spark, tables, rfm.MEASURES, snapshot)
        )

    snapshots = (month_end(DEFAULT_SNAPSHOT, -1), DEFAULT_SNAPSHOT)
    return rfm.segment_migration(
        *run_concurrently(
            spark, [partial(build_segments, snapshot) for snapshot in snapshots]
        )
    )


def standardize_features(spark: SparkSession, tables: str) -> DataFrame:
    """Scale the 21 clustering features to z-scores, so that none outweighs the others."""
    features_df = materialize_cohort_features(spark, tables, CLUSTER_FEATURES)
    return FeatureSpace.fit(features_df).standardize(features_df).drop(LABEL)


def pca_projection(spark: SparkSession, tables: str) -> DataFrame:
    """Project every subscriber onto the first two principal components of the standardized features."""
    features_df = materialize_cohort_features(spark, tables, CLUSTER_FEATURES)
    feature_space = FeatureSpace.fit(features_df)
    variance_expr = literal(feature_space.explained_variance)
    return project(
        feature_space.with_components(features_df),
        KEY,
        *COMPONENTS,
        explained_variance=variance_expr
    )


def kmeans_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Assign all subscribers to five behavioural clusters using the best of 20 k-means initializations."""
    features_df = materialize_cohort_features(spark, tables, CLUSTER_FEATURES)
    return project(
        ClusterModel.fit(features_df).transform(features_df),
        KEY,
        kmeans.CLUSTER,
        "squared_distance",
    )


def kmeans_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Write the cluster assignments and profile each cluster by churn, spend and listening activity."""
    features_df = materialize_cohort_features(spark, tables, CLUSTER_FEATURES)
    folder = scratch_path(spark, "analysis")
    profile_columns = [
        "days_since_last_transaction",
        "total_payment",
        "total_secs_played",
    ]
    clustered_df = project(
        ClusterModel.fit(features_df).transform(features_df),
        KEY,
        LABEL,
        *profile_columns,
        kmeans.CLUSTER
    )
    return segmentation.KMEANS_PROFILE.write(
        write_table(clustered_df, files.join(folder, "clusters.parquet")), folder
    )


def dbscan_all_subscribers(spark: SparkSession, tables: str) -> DataFrame:
    """Run DBSCAN on the first two principal components to find clusters and outliers across all subscribers."""
    features_df = materialize_cohort_features(spark, tables, CLUSTER_FEATURES)
    return _select_density_columns(
        clustering.find_density_clusters(
            features_df, FeatureSpace.fit(features_df), sample_size=None
        )
    )


def _write_density_sample(spark: SparkSession, tables: str, folder: str) -> DataFrame:
    features_df = materialize_cohort_features(spark, tables, CLUSTER_FEATURES)
    return segmentation.write_density_sample(
        features_df, FeatureSpace.fit(features_df), folder
    )


def dbscan_sample_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Find DBSCAN clusters and outliers in a sample of 15,000 subscribers, small enough to plot."""
    return _select_density_columns(
        _write_density_sample(spark, tables, scratch_path(spark, "analysis"))
    )


def dbscan_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile the DBSCAN sample's clusters and noise points by size, churn, recency and spend."""
    folder = scratch_path(spark, "analysis")
    return segmentation.DENSITY_PROFILE.write(
        _write_density_sample(spark, tables, folder), folder
    )


def run_segmentation_analysis(spark: SparkSession, tables: str) -> DataFrame:
    """Write the analysis table (segments, principal components and clusters) and all its reports."""
    return segmentation.run_segmentation(
        spark, materialize_feature_table(spark, tables), scratch_path(spark, "analysis")
    ).table()


def _get_or_build_analysis(
    spark: SparkSession, tables: str, folder: str | None, refresh: bool
) -> segmentation.SegmentationResult:
    """Return the stored analysis, building it if it is missing or incomplete, or if ``refresh`` is set.

    Without a ``folder``, it is cached for the application's lifetime, keyed by a fingerprint of the source files.
    """
    source_paths = [table_path(tables, name) for name in SOURCE_TABLES]
    analysis = segmentation.SegmentationResult(
        spark, folder or scratch_folder(spark, files.fingerprint(spark, source_paths))
    )
    if refresh or not analysis.is_complete():
        segmentation.run_segmentation(
            spark, materialize_feature_table(spark, tables), analysis.folder
        )
    return analysis


def analysis_summary(
    spark: SparkSession, tables: str, folder: str | None = None, refresh: bool = False
) -> DataFrame:
    """Return a single-row summary of the stored analysis, building the analysis first if needed."""
    return _get_or_build_analysis(spark, tables, folder, refresh).summary()


def cluster_view_table(
    spark: SparkSession, tables: str, folder: str | None = None, refresh: bool = False
) -> DataFrame:
    """Return the stored analysis formatted for a cluster plot, and write the 30,000 plotted rows to its folder."""
    analysis = _get_or_build_analysis(spark, tables, folder, refresh)
    view_df = analysis.cluster_view()
    write_table(
        view_df.filter("plotted").drop("plotted"),
        files.join(analysis.folder, "cluster_view.parquet"),
    )
    return view_df


def saved_cluster_bundle(
    spark: SparkSession, tables: str, folder: str | None = None, refresh: bool = False
) -> DataFrame:
    """Describe the saved cluster model: features, scaling, PCA loadings, centroids and DBSCAN parameters."""
    analysis = _get_or_build_analysis(spark, tables, folder, refresh)
    return segmentation.load_cluster_model(spark, analysis.folder).describe(spark)


def assign_saved_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Apply the saved PCA projection and cluster model to next month's features without refitting."""
    features_df = materialize_cohort_features(spark, tables, CLUSTER_FEATURES)
    folder = scratch_path(spark, "analysis")
    segmentation.save_cluster_model(spark, ClusterModel.fit(features_df), folder)

    model = segmentation.load_cluster_model(spark, folder)
    next_features_df = cohort_features(
        spark, tables, CLUSTER_FEATURES, month_end(DEFAULT_SNAPSHOT, 1)
    )
    next_clusters_df = project(
        model.transform(next_features_df),
        KEY,
        *COMPONENTS,
        later_cluster=kmeans.CLUSTER
    )
    fitted_clusters_df = project(
        model.transform(features_df), KEY, fitted_cluster=kmeans.CLUSTER
    )
    return project(
        next_clusters_df.join(fitted_clusters_df, KEY),
        KEY,
        *COMPONENTS,
        "fitted_cluster",
        "later_cluster"
    )
