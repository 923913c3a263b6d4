"""Queries that build, validate and preprocess subscriber features."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.dates import month_end
from holdfast.jobs import features as feature_jobs
from holdfast.jobs import incremental, refresh, reports
from holdfast.operators import (
    audits,
    categories,
    preprocessing,
    profiling,
    rollups,
    validation,
)
from holdfast.operators.features import build_features, look_up
from holdfast.operators.frames import project, summarize
from holdfast.operators.preprocessing import CATEGORICAL_COLUMNS
from holdfast.plans import inputs
from holdfast.plans.inputs import (
    cohort_features,
    materialize_feature_table,
    scratch_path,
)
from holdfast.schemas import DEFAULT_SNAPSHOT, KEY, MEMBER_FEATURES
from holdfast.scratch import checkpoint
from holdfast.sources.tables import read_histories, read_table, stream_table
from holdfast.streaming.usage import SUBSCRIBERS_PER_STORE, start_usage_features


def transaction_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate billing events up to the snapshot into per-subscriber totals, recency and ratios."""
    return rollups.transaction_rollup(read_table(spark, tables, "billing_events"))


def usage_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate listening logs up to the snapshot into per-subscriber totals and engagement ratios."""
    return rollups.usage_rollup(read_table(spark, tables, "user_logs"))


def activity_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each subscriber's listening activity in the last 30 days with the previous 30 days."""
    return rollups.activity_windows(read_table(spark, tables, "user_logs"))


def build_master_features(spark: SparkSession, tables: str) -> DataFrame:
    """Write the 39-column feature table as of the snapshot date."""
    return feature_jobs.write_features(
        spark, tables, scratch_path(spark, "features.parquet")
    )


def refresh_master_features(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the delivered files into stored tables and refresh features for the affected subscribers only."""
    store = refresh.FeatureStore(spark, scratch_path(spark, "store"))
    store.create(tables)
    return store.refresh(read_table(spark, tables, "csv_lines"))


def backfill_feature_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill cohort features for four month ends, from two months before the snapshot to one month after."""
    snapshots = [month_end(DEFAULT_SNAPSHOT, offset) for offset in (-2, -1, 0, 1)]
    return feature_jobs.backfill_features(
        spark, tables, scratch_path(spark, "snapshots"), snapshots
    )


def advance_billing_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Store last month's billing features, then incrementally update them to the snapshot using only new rows."""
    billing_df = read_table(spark, tables, "billing_events")
    folder = scratch_path(spark, "billing")
    incremental.store_billing(billing_df, folder, month_end(DEFAULT_SNAPSHOT, -1))
    return incremental.advance_billing(billing_df, folder, DEFAULT_SNAPSHOT)


def usage_features_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the listening logs into a stored table of totals and 30-day window aggregates."""
    (subscriber_count,) = summarize(
        read_table(spark, tables, "user_logs"), keys=f"approx_count_distinct({KEY})"
    ).first()
    num_partitions = subscriber_count // SUBSCRIBERS_PER_STORE + 1
    log_stream = stream_table(spark, tables, "user_logs")
    return start_usage_features(
        log_stream, scratch_path(spark, "usage"), state_partitions=num_partitions
    ).result()


def validate_master_features(spark: SparkSession, tables: str) -> DataFrame:
    """Validate the stored feature table and return the report that gates training."""
    output_path = scratch_path(spark, "validation")
    return feature_jobs.validate_features(
        spark, materialize_feature_table(spark, tables), output_path
    ).report


def feature_failure_cases(spark: SparkSession, tables: str) -> DataFrame:
    """List every feature value that fails a validation rule, with its subscriber key."""
    rule_columns = [rule.column for rule in validation.FEATURE_RULES]
    return validation.failure_cases(cohort_features(spark, tables, rule_columns))


def feature_table_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Profile the stored feature table: its shape, and each column's type and non-null count."""
    return reports.describe_features(
        spark, materialize_feature_table(spark, tables), scratch_path(spark, "summary")
    )["columns"]


def preview_features(spark: SparkSession, tables: str, rows: int = 25) -> DataFrame:
    """Return the first rows of the feature table, ordered by key, to spot-check a new build."""
    cohort_head_df = checkpoint(
        profiling.preview(read_table(spark, tables, "cohort"), rows)
    )
    return profiling.preview(
        build_features(
            cohort_head_df, read_histories(spark, tables).only_of(cohort_head_df, rows)
        ),
        rows,
    )


def lookup_subscribers(spark: SparkSession, tables: str) -> DataFrame:
    """Look up the feature row for each requested key, using a fallback row for unknown keys."""
    return look_up(
        build_master_features(spark, tables),
        inputs.read_logged_predictions(spark, tables, [KEY]),
    )


def fit_imputation_medians(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the two medians used to impute invalid ages and missing registration ages."""
    return preprocessing.imputation_medians(
        cohort_features(spark, tables, MEMBER_FEATURES)
    )


def prepare_model_input(spark: SparkSession, tables: str) -> DataFrame:
    """Preprocess the feature table into the model's 36 non-null inputs."""
    return inputs.build_model_input(spark, tables)


def encode_categories(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a vocabulary for the four categorical inputs on the cohort and use it to encode all members."""
    cohort_df = cohort_features(spark, tables, MEMBER_FEATURES)
    preparer_model = preprocessing.FeaturePreparer().fit(cohort_df)
    vocabulary = categories.build_vocabulary(
        preparer_model.transform(cohort_df), CATEGORICAL_COLUMNS
    )
    members_df = preparer_model.transform(read_table(spark, tables, "members"))
    return project(
        categories.encode(members_df, CATEGORICAL_COLUMNS, vocabulary),
        KEY,
        *(f"{name}_code" for name in CATEGORICAL_COLUMNS),
    )


def identifier_leakage_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Flag columns that identify a subscriber and must therefore be excluded from model inputs."""
    prepared_df = inputs.build_model_input(spark, tables)
    return audits.identifier_audit(
        prepared_df, preprocessing.input_columns(prepared_df.columns)
    )
