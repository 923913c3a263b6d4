"""Write descriptive and drift reports for the feature table."""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdfast import files
from holdfast.operators import churn_rates, drift, prediction_log, profiling, rfm
from holdfast.operators.frames import create_literal_df, project
from holdfast.schemas import LABEL, REQUEST_FIELDS
from holdfast.session import run_concurrently
from holdfast.sources.log_files import read_log_lines
from holdfast.sources.tables import read_output_table, write_report

log = logging.getLogger(__name__)

# Callback that receives an alert message. The default logs it as a warning.
Alert = Callable[[str], None]

DRIFT_REPORT_SCHEMA = {
    "column_name": "string",
    "baseline_count": "bigint",
    "current_count": "bigint",
    "method": "string",
    "score": "double",
    "threshold": "double",
    "drifted": "boolean",
    "drift_share": "double",
    "dataset_drift": "boolean",
}


def _write_reports(
    spark: SparkSession,
    output_dir: str,
    report_builders: Mapping[str, Callable[[], DataFrame]],
) -> dict[str, DataFrame]:
    def build_and_write(name: str) -> DataFrame:
        return write_report(
            report_builders[name](), files.join(output_dir, f"{name}.csv")
        )

    return dict(
        zip(
            report_builders,
            run_concurrently(
                spark, [partial(build_and_write, name) for name in report_builders]
            ),
        )
    )


def describe_features(
    spark: SparkSession, features_path: str, output_dir: str
) -> dict[str, DataFrame]:
    """Write the ``columns``, ``first_rows`` and ``label_shares`` reports for the stored feature table."""
    features_df = read_output_table(spark, features_path)
    class_balance_df = churn_rates.class_balance(features_df).orderBy("size_rank")
    report_builders = {
        "columns": lambda: profiling.table_summary(features_df),
        "first_rows": lambda: profiling.preview(features_df),
        "label_shares": lambda: project(
            class_balance_df, "size_rank", LABEL, "user_count", "share"
        ),
    }
    return _write_reports(spark, output_dir, report_builders)


def write_eda_reports(features_df: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write the ``risk_flags`` churn report and the chart data for churn by promotion ratio and by segment."""
    segmented_df = rfm.with_segments(features_df)
    report_builders = {
        "risk_flags": lambda: churn_rates.churn_by_risk_flags(segmented_df),
        "churn_by_promo_ratio": lambda: churn_rates.churn_by_equal_width(
            features_df, "promo_ratio"
        ),
        "segment_size_and_churn": lambda: churn_rates.churn_by(
            segmented_df, [rfm.SEGMENT]
        ),
    }
    return _write_reports(features_df.sparkSession, output_dir, report_builders)


def check_drift(
    spark: SparkSession,
    features_path: str,
    log_path: str,
    output_dir: str,
    alert: Alert = log.warning,
) -> DataFrame:
    """Compare the logged inputs with the stored features, overwrite the report, and alert on drift.

    If the log is missing or has no valid lines, return an empty DataFrame and keep the previous report.
    """
    baseline_df = read_output_table(spark, features_path).drop(LABEL)
    fields = [name for name in REQUEST_FIELDS if name in baseline_df.columns]
    current_df = prediction_log.flatten(read_log_lines(spark, log_path), fields)
    if current_df.isEmpty():
        log.info(
            "There are no predictions in %s yet, so drift was not checked", log_path
        )
        return create_literal_df(spark, DRIFT_REPORT_SCHEMA, [])

    report_df = write_report(
        drift.column_drift(baseline_df, current_df),
        files.join(output_dir, "drift_report.csv"),
    )
    first_row = report_df.first()
    if first_row.dataset_drift:
        alert(
            f"Data set drift: {first_row.drift_share:.0%} of the inputs in {log_path} have drifted"
        )
    return report_df
