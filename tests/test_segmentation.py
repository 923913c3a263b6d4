from pathlib import Path

import numpy as np
import pytest

from holdfast.jobs import segmentation
from holdfast.jobs.features import write_features
from holdfast.operators.clustering import DensityParams
from holdfast.operators.feature_space import CLUSTER_FEATURES
from holdfast.plans.definitions import load_sql_definition
from holdfast.plans.segments import queries
from holdfast.schemas import FEATURE_TABLE
from tests.support import assert_same_rows, connect_duckdb


@pytest.fixture(scope="module")
def features(spark, medium_tables, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("segmentation") / "features")
    write_features(spark, medium_tables, path)
    return path


@pytest.fixture(scope="module")
def analysis(spark, features, tmp_path_factory) -> segmentation.SegmentationResult:
    output_dir = str(tmp_path_factory.mktemp("analysis"))
    return segmentation.load_analysis(
        spark,
        features,
        output_dir,
        clusters=4,
        sample_size=1_500,
        density=DensityParams(0.7, 20),
    )


def assert_profile_matches_rows(profile_df, df, group_column: str) -> None:
    df = df.toPandas()
    profile_df = profile_df.toPandas().set_index(group_column).sort_index()
    groups = df.assign(label=df.is_churn.where(df.is_churn.isin([0, 1]))).groupby(
        group_column
    )
    assert profile_df.user_count.to_dict() == groups.size().to_dict()
    assert list(profile_df.churn_rate) == pytest.approx(list(groups.label.mean()))
    assert list(profile_df.avg_recency_days) == pytest.approx(
        list(groups.days_since_last_transaction.mean())
    )
    assert list(profile_df.avg_total_payment) == pytest.approx(
        list(groups.total_payment.mean())
    )
    assert profile_df.sort_values("risk_rank").churn_rate.is_monotonic_decreasing


def test_output_table_contains_prepared_features_and_segments(analysis, medium_tables):
    output_df = analysis.table()
    added_columns = [
        "age_group",
        "activity_trend_abs",
        "rfm_vector",
        "rfm_segment",
        "pca_1",
        "pca_2",
        "kmeans_cluster",
    ]
    assert output_df.columns == [*FEATURE_TABLE, *added_columns]
    with connect_duckdb(medium_tables) as conn:
        expected = conn.sql(load_sql_definition("prepare_model_input")).to_arrow_table()
        assert_same_rows(output_df.select(expected.column_names), expected)
        assert_same_rows(
            analysis.profiles()[0],
            conn.sql(load_sql_definition("rfm_profile")).to_arrow_table(),
        )


def test_profiles_and_summary_match_aggregates_of_stored_rows(analysis):
    rfm_profile_df, kmeans_profile_df, dbscan_profile_df = analysis.profiles()
    assert_profile_matches_rows(kmeans_profile_df, analysis.table(), "kmeans_cluster")
    assert_profile_matches_rows(
        dbscan_profile_df, analysis.density_sample(), "dbscan_cluster"
    )
    summary = analysis.summary().first()
    assert (summary.row_count, summary.kmeans_clusters, summary.dbscan_sample_size) == (
        2_000,
        4,
        1_500,
    )
    assert (summary.rfm_segments, summary.cluster_features) == (
        rfm_profile_df.count(),
        list(CLUSTER_FEATURES),
    )
    assert (
        summary.dbscan_noise_points
        == analysis.density_sample().where("point_kind = 'noise'").count()
    )


def test_saved_model_reproduces_output_table(spark, analysis, features):
    predictions_df = segmentation.load_cluster_model(spark, analysis.folder).transform(
        spark.read.parquet(features)
    )
    columns = ["msno", "pca_1", "pca_2", "kmeans_cluster"]
    non_null_df = predictions_df.dropna(subset=[*columns, "squared_distance"])
    assert_same_rows(non_null_df.select(columns), analysis.table().select(columns))


def test_saved_bundle_matches_run_parameters_and_output(spark, analysis):
    bundle_pdf = queries.saved_cluster_bundle(
        spark, "no tables are read", analysis.folder
    ).toPandas()
    output_pdf = analysis.table().toPandas()
    assert list(zip(bundle_pdf.ordinal, bundle_pdf.feature)) == list(
        enumerate(CLUSTER_FEATURES, start=1)
    )
    assert set(zip(bundle_pdf.dbscan_radius, bundle_pdf.dbscan_min_points)) == {
        (0.7, 20)
    }
    z_scores = (
        output_pdf[list(bundle_pdf.feature)].to_numpy(float)
        - bundle_pdf.mean_value.to_numpy()
    ) / bundle_pdf.deviation.to_numpy()
    assert z_scores @ bundle_pdf[
        ["loading_1", "loading_2"]
    ].to_numpy() == pytest.approx(output_pdf[["pca_1", "pca_2"]].to_numpy())
    nearest_clusters = (
        ((z_scores[:, :, None] - np.stack(bundle_pdf.centres)) ** 2)
        .sum(axis=1)
        .argmin(axis=1)
    )
    assert list(nearest_clusters) == list(output_pdf.kmeans_cluster)


def test_cluster_view_flags_only_plotted_subscribers(spark, analysis):
    view_df = queries.cluster_view_table(spark, "no tables are read", analysis.folder)
    plotted_df = spark.read.parquet(f"{analysis.folder}/cluster_view.parquet")
    for df in (view_df.where("plotted").drop("plotted"), plotted_df):
        assert_same_rows(df, analysis.table().select(plotted_df.columns))
    assert dict(analysis.cluster_view(700).groupBy("plotted").count().collect()) == {
        True: 700,
        False: 1_300,
    }


def test_completed_analysis_is_not_refitted(spark, analysis):
    summary_df = queries.analysis_summary(spark, "no tables are read", analysis.folder)
    assert_same_rows(summary_df, analysis.summary())
    assert (
        segmentation.load_analysis(spark, "no features are read", analysis.folder)
        == analysis
    )
    with pytest.raises(FileNotFoundError):
        segmentation.load_analysis(
            spark, "no features are read", analysis.folder, refresh=True
        )


def test_interrupted_run_is_not_complete(spark, analysis, tmp_path):
    for output in Path(analysis.folder).glob("[!.]*"):
        (tmp_path / output.name).write_text("{}")
    assert not segmentation.SegmentationResult(spark, str(tmp_path)).is_complete()


def test_profile_queries_cover_entire_cohort(spark, small_tables):
    sample_pdf = queries.dbscan_sample_clusters(spark, small_tables).toPandas()
    dbscan_profile = queries.dbscan_profile(spark, small_tables).collect()
    assert {
        row.dbscan_cluster: row.user_count for row in dbscan_profile
    } == sample_pdf.dbscan_cluster.value_counts().to_dict()
    assert (
        sum(
            row.user_count
            for row in queries.kmeans_profile(spark, small_tables).collect()
        )
        == len(sample_pdf)
        == 200
    )


def test_segmentation_query_assigns_cluster_to_every_subscriber(spark, small_tables):
    output_pdf = queries.run_segmentation_analysis(spark, small_tables).toPandas()
    assert (
        output_pdf.shape == (200, 46)
        and output_pdf.msno.is_unique
        and set(output_pdf.kmeans_cluster) == set(range(5))
    )
