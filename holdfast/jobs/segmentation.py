"""Segment the subscribers in the feature table, and write the results and reports."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from holdfast import files
from holdfast.functions.churn import CHURN_RATE
from holdfast.functions.sql import to_ddl
from holdfast.operators import clustering, dbscan, kmeans, rfm
from holdfast.operators.clustering import (
    DEFAULT_CLUSTERS,
    DENSITY_SAMPLE_SIZE,
    ClusterModel,
    DensityParams,
)
from holdfast.operators.feature_space import COMPONENTS, FeatureSpace
from holdfast.operators.frames import derive, project, summarize
from holdfast.operators.joins import join_lookup
from holdfast.operators.preprocessing import prepare_features
from holdfast.operators.sampling import sample_fixed_size
from holdfast.schemas import DEFAULT_SEED, KEY, LABEL, Schema
from holdfast.session import run_concurrently
from holdfast.sources.tables import (
    read_report,
    read_output_table,
    write_report,
    write_table,
)

ANALYSIS_TABLE = "analysis_dataset.parquet"
DENSITY_SAMPLE = "dbscan_sample.parquet"
CLUSTER_MODEL = "cluster_model.json"
SUMMARY_FILE = "analysis_summary.json"

MAX_PLOT_POINTS = 30_000

SUMMARY_SCHEMA = {
    "row_count": "bigint",
    "churn_rate": "double",
    "rfm_segments": "int",
    "kmeans_clusters": "int",
    "cluster_features": "array<string>",
    "pca_explained_variance": "double",
    "dbscan_sample_size": "bigint",
    "dbscan_noise_points": "bigint",
}


class ProfileSpec(NamedTuple):
    """Defines a CSV profile report: its file name, aggregation function and read schema."""

    file: str
    count: Callable[[DataFrame], DataFrame]
    schema: Schema

    def write(self, df: DataFrame, folder: str) -> DataFrame:
        return write_report(self.count(df), files.join(folder, self.file))

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        return read_report(spark, files.join(folder, self.file), self.schema)


def _profile_schema(group_column: str, group_type: str, *mean_columns: str) -> Schema:
    metric_types = dict.fromkeys(
        ["churn_rate", "avg_recency_days", *mean_columns], "double"
    )
    return {
        group_column: group_type,
        "user_count": "bigint",
        **metric_types,
        "risk_rank": "int",
    }


RFM_PROFILE = ProfileSpec(
    "rfm_profile.csv",
    rfm.segment_profile,
    _profile_schema(rfm.SEGMENT, "string", "avg_transactions", "avg_payment"),
)
KMEANS_PROFILE = ProfileSpec(
    "kmeans_profile.csv",
    clustering.kmeans_profile,
    _profile_schema(kmeans.CLUSTER, "int", "avg_total_payment", "avg_total_secs"),
)
DENSITY_PROFILE = ProfileSpec(
    "dbscan_profile.csv",
    clustering.density_profile,
    _profile_schema(dbscan.CLUSTER, "int", "avg_total_payment"),
)
PROFILES = (RFM_PROFILE, KMEANS_PROFILE, DENSITY_PROFILE)


@dataclass(frozen=True)
class SegmentationResult:
    """The stored outputs of one segmentation run."""

    spark: SparkSession
    folder: str

    def is_complete(self) -> bool:
        """Return whether all outputs exist and the profiles' user counts match the summary.

        A run clears the summary first and writes it last, so an interrupted run never passes this check.
        """
        expected_outputs = {
            ANALYSIS_TABLE,
            DENSITY_SAMPLE,
            CLUSTER_MODEL,
            SUMMARY_FILE,
            *(p.file for p in PROFILES),
        }
        if not expected_outputs <= set(files.list_child_names(self.spark, self.folder)):
            return False
        summary = files.read_json(self.spark, files.join(self.folder, SUMMARY_FILE))
        if not summary:
            return False
        user_counts = [
            summarize(profile_df, rows="sum(user_count)").first().rows or 0
            for profile_df in self.profiles()
        ]
        return user_counts == [
            summary["row_count"],
            summary["row_count"],
            summary["dbscan_sample_size"],
        ]

    def table(self) -> DataFrame:
        return read_output_table(self.spark, files.join(self.folder, ANALYSIS_TABLE))

    def cluster_view(
        self, max_points: int = MAX_PLOT_POINTS, seed: int = DEFAULT_SEED
    ) -> DataFrame:
        """Return each subscriber's label, segment, components and cluster, flagging a uniform sample as ``plotted``."""
        points_df = project(
            self.table(), KEY, LABEL, rfm.SEGMENT, *COMPONENTS, kmeans.CLUSTER
        )
        sampled_keys_df = derive(
            sample_fixed_size(project(points_df, KEY), max_points, seed), plotted="true"
        )
        return join_lookup(
            points_df, sampled_keys_df, [KEY], max_points, "left"
        ).fillna({"plotted": False})

    def density_sample(self) -> DataFrame:
        return read_output_table(self.spark, files.join(self.folder, DENSITY_SAMPLE))

    def profiles(self) -> list[DataFrame]:
        """Read the RFM, k-means and DBSCAN profiles."""
        return [profile.read(self.spark, self.folder) for profile in PROFILES]

    def summary(self) -> DataFrame:
        return self.spark.read.schema(to_ddl(SUMMARY_SCHEMA)).json(
            files.join(self.folder, SUMMARY_FILE)
        )


def save_cluster_model(spark: SparkSession, model: ClusterModel, folder: str) -> None:
    files.write_document(spark, files.join(folder, CLUSTER_MODEL), model.to_document())


def load_cluster_model(spark: SparkSession, folder: str) -> ClusterModel:
    return ClusterModel.from_document(
        files.read_json(spark, files.join(folder, CLUSTER_MODEL))
    )


def write_density_sample(
    features: DataFrame,
    space: FeatureSpace,
    folder: str,
    sample_size: int | None = DENSITY_SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
    density: DensityParams = DensityParams(),
) -> DataFrame:
    """Cluster a sample with DBSCAN and overwrite the stored sample."""
    sample_df = clustering.find_density_clusters(
        features, space, sample_size, seed, density
    )
    return write_table(sample_df, files.join(folder, DENSITY_SAMPLE))


def run_segmentation(
    spark: SparkSession,
    features: str,
    output: str,
    clusters: int = DEFAULT_CLUSTERS,
    sample_size: int | None = DENSITY_SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
    density: DensityParams = DensityParams(),
) -> SegmentationResult:
    """Add RFM segments, PCA components and clusters to the stored features, overwriting previous outputs.

    The profiles and the summary are computed from the rows written by this run.
    """
    features_df = read_output_table(spark, features)
    space = FeatureSpace.fit(features_df)
    files.write_document(spark, files.join(output, SUMMARY_FILE), {})
    segment_summary, density_summary = run_concurrently(
        spark,
        [
            partial(
                _write_segments, features_df, space, output, clusters, seed, density
            ),
            partial(
                _write_density, features_df, space, output, sample_size, seed, density
            ),
        ],
    )
    pca_summary = {
        "cluster_features": space.features,
        "pca_explained_variance": space.explained_variance,
    }
    files.write_document(
        spark,
        files.join(output, SUMMARY_FILE),
        {**segment_summary, **pca_summary, **density_summary},
    )
    return SegmentationResult(spark, output)


def load_analysis(
    spark: SparkSession,
    features: str,
    output: str,
    refresh: bool = False,
    **settings: Any,
) -> SegmentationResult:
    """Load the stored analysis, calling :func:`run_segmentation` first if it is incomplete or ``refresh`` is set."""
    stored_result = SegmentationResult(spark, output)
    return (
        stored_result
        if not refresh and stored_result.is_complete()
        else run_segmentation(spark, features, output, **settings)
    )


def _write_segments(
    features: DataFrame,
    space: FeatureSpace,
    folder: str,
    clusters: int,
    seed: int,
    density: DensityParams,
) -> dict[str, Any]:
    spark = features.sparkSession
    segmented_df, model = run_concurrently(
        spark,
        [
            lambda: rfm.with_segments(prepare_features(features)),
            lambda: ClusterModel.fit(features, clusters, seed, space),
        ],
    )
    save_cluster_model(spark, replace(model, density=density), folder)
    base_columns = segmented_df.drop(
        *(scale.name for scale in rfm.SCORE_SCALES)
    ).columns
    enriched_df = project(
        model.transform(segmented_df), *base_columns, *COMPONENTS, kmeans.CLUSTER
    )
    analysis_df = write_table(enriched_df, files.join(folder, ANALYSIS_TABLE))
    overall_metrics, segment_count, cluster_count = run_concurrently(
        spark,
        [
            summarize(analysis_df, row_count="count(*)", churn_rate=CHURN_RATE).first,
            lambda: RFM_PROFILE.write(analysis_df, folder).count(),
            lambda: KMEANS_PROFILE.write(analysis_df, folder).count(),
        ],
    )
    return {
        **overall_metrics.asDict(),
        "rfm_segments": segment_count,
        "kmeans_clusters": cluster_count,
    }


def _write_density(
    features: DataFrame,
    space: FeatureSpace,
    folder: str,
    sample_size: int | None,
    seed: int,
    density: DensityParams,
) -> dict[str, Any]:
    counts_df = summarize(
        DENSITY_PROFILE.write(
            write_density_sample(features, space, folder, sample_size, seed, density),
            folder,
        ),
        dbscan_sample_size="coalesce(sum(user_count), 0)",
        dbscan_noise_points=f"coalesce(sum(IF({dbscan.CLUSTER} = {dbscan.NOISE}, user_count, 0)), 0)",
    )
    return counts_df.first().asDict()
