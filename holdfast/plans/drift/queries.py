"""Queries that compare logged scoring inputs, or a later snapshot, with the feature table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.dates import month_end
from holdfast.functions.sql import literal
from holdfast.jobs import reports
from holdfast.operators import drift, drift_sketch
from holdfast.operators.feature_space import CLUSTER_FEATURES
from holdfast.operators.features import build_feature_snapshots
from holdfast.operators.frames import project
from holdfast.plans.inputs import (
    materialize_feature_table,
    read_logged_predictions,
    scratch_path,
    materialize_cohort_features,
)
from holdfast.schemas import DEFAULT_SNAPSHOT, FEATURE_TABLE, KEY, REQUEST_FIELDS
from holdfast.scratch import checkpoint
from holdfast.session import run_concurrently
from holdfast.sources.log_files import append_log_lines
from holdfast.sources.tables import (
    read_capture,
    read_histories,
    read_table,
    stream_capture,
    write_table,
)
from holdfast.streaming.drift import start_drift_monitor, start_windowed_drift

MONITORED_COLUMNS = [
    name for name in FEATURE_TABLE if name in REQUEST_FIELDS and name != KEY
]
NUMERIC_COLUMNS = [
    name for name in MONITORED_COLUMNS if FEATURE_TABLE[name] != "string"
]
MEMBER_CATEGORIES = ["city", "gender", "registered_via"]
ACTIVITY_COUNTS = [
    "total_transactions",
    "active_days",
    "total_cancel_count",
    "promo_transaction_count",
]


def _load_baseline_and_current(
    spark: SparkSession, tables: str, columns: Sequence[str]
) -> list[DataFrame]:
    """Load ``columns`` from the feature table and the prediction log, for drift tests that scan the log once."""
    return [
        materialize_cohort_features(spark, tables, columns),
        project(read_logged_predictions(spark, tables, columns), *columns),
    ]


def _materialize_baseline_and_current(
    spark: SparkSession, tables: str, columns: Sequence[str]
) -> list[DataFrame]:
    """Like :func:`_load_baseline_and_current`, but keep ``logged_at`` and checkpoint the log to avoid reparsing it."""
    return run_concurrently(
        spark,
        [
            lambda: materialize_cohort_features(spark, tables, columns),
            lambda: checkpoint(
                project(
                    read_logged_predictions(spark, tables, columns),
                    "logged_at",
                    *columns,
                )
            ),
        ],
    )


def drift_report(spark: SparkSession, tables: str) -> DataFrame:
    """Run the drift job on the JSON Lines prediction log. It alerts when half of the inputs have drifted."""
    log_dir = scratch_path(spark, "prediction_log")
    append_log_lines(read_capture(spark, tables, "prediction_log"), log_dir)
    return reports.check_drift(
        spark,
        materialize_feature_table(spark, tables),
        log_dir,
        scratch_path(spark, "monitoring"),
    )


def daily_drift_verdict(spark: SparkSession, tables: str) -> DataFrame:
    """Report drift status for each day of the log, to show when the population changed."""
    return drift.daily_drift(
        *_materialize_baseline_and_current(spark, tables, MONITORED_COLUMNS)
    )


def ks_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Test each numeric input with the exact two-sample Kolmogorov-Smirnov statistic."""
    return drift.ks_drift(
        *_load_baseline_and_current(spark, tables, NUMERIC_COLUMNS), NUMERIC_COLUMNS
    )


def ks_drift_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate Kolmogorov-Smirnov statistics from a stored quantile sketch instead of the full feature table."""
    baseline, current = _load_baseline_and_current(spark, tables, NUMERIC_COLUMNS)
    baseline_sketch = write_table(
        drift_sketch.build_quantile_sketch(baseline, NUMERIC_COLUMNS),
        scratch_path(spark, "baseline.parquet"),
    )
    return drift_sketch.estimate_ks_from_sketches(
        baseline_sketch, drift_sketch.build_quantile_sketch(current, NUMERIC_COLUMNS)
    )


def wasserstein_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the Wasserstein distance of each numeric input, in baseline standard deviations."""
    return drift.wasserstein_drift(
        *_load_baseline_and_current(spark, tables, NUMERIC_COLUMNS), NUMERIC_COLUMNS
    ).drop("baseline_mean", "current_mean")


def jensen_shannon_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Measure Jensen-Shannon drift in the city, gender and sign-up channel distributions."""
    return drift.jensen_shannon_drift(
        *_load_baseline_and_current(spark, tables, MEMBER_CATEGORIES), MEMBER_CATEGORIES
    )


def chi_square_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Run a chi-square test of logged category counts against the baseline, and flag unseen categories."""
    return drift.chi_square_drift(
        *_load_baseline_and_current(spark, tables, MEMBER_CATEGORIES), MEMBER_CATEGORIES
    )


def proportion_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Test for changes in the proportion of subscribers with billing, listening, cancellations and promotions."""
    return drift.proportion_drift(
        *_load_baseline_and_current(spark, tables, ACTIVITY_COUNTS), ACTIVITY_COUNTS
    )


def snapshot_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Measure drift in each of the cohort's clustering features over the month after the snapshot."""
    snapshots = [DEFAULT_SNAPSHOT, month_end(DEFAULT_SNAPSHOT, 1)]
    snapshots_df = build_feature_snapshots(
        read_table(spark, tables, "cohort"), read_histories(spark, tables), snapshots
    )
    snapshots_df = checkpoint(project(snapshots_df, "snapshot_date", *CLUSTER_FEATURES))
    baseline, current = (
        snapshots_df.filter(f"snapshot_date = {literal(snapshot)}")
        for snapshot in snapshots
    )
    drift_df = drift.wasserstein_drift(baseline, current, CLUSTER_FEATURES)
    return project(
        drift_df,
        "column_name",
        "baseline_mean",
        "current_mean",
        "distance",
        "score",
        "drifted",
    )


def prediction_score_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Track drift in the served probabilities, using the log's first day as the baseline."""
    return drift.score_drift(
        checkpoint(read_logged_predictions(spark, tables, fields=()))
    )


def training_serving_skew(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each subscriber's logged request values with their values in the feature table."""
    return drift.serving_skew(
        *_materialize_baseline_and_current(spark, tables, [KEY, *MONITORED_COLUMNS])
    )


def windowed_drift_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the log and compute hourly drift scores per input, using fixed bins from the baseline."""
    log_stream = stream_capture(spark, tables, "prediction_log")
    baseline = materialize_cohort_features(spark, tables, MONITORED_COLUMNS)
    return start_windowed_drift(
        log_stream, baseline, scratch_path(spark, "drift")
    ).result()


def hourly_drift_monitor(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the log and report cumulative drift status every hour, reading each line once."""
    log_stream = stream_capture(spark, tables, "prediction_log")
    baseline = materialize_cohort_features(spark, tables, MONITORED_COLUMNS)
    return start_drift_monitor(
        log_stream, baseline, scratch_path(spark, "monitor")
    ).result()
