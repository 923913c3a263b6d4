"""Queries on scoring requests and the prediction log."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.jobs.models import get_request_inputs
from holdfast.operators import evaluation, requests
from holdfast.operators.training import TrainingSettings
from holdfast.plans.inputs import (
    fit_cohort_preparer,
    materialize_feature_table,
    read_logged_predictions,
    publish_model,
    scratch_path,
)
from holdfast.schemas import KEY
from holdfast.scratch import checkpoint
from holdfast.sources.tables import (
    read_capture,
    read_table,
    stream_capture,
    stream_table,
    write_table,
)
from holdfast.streaming import metrics
from holdfast.streaming.scoring import start_scoring


def _load_validated_requests(spark: SparkSession, tables: str) -> DataFrame:
    return requests.validate_requests(read_capture(spark, tables, "score_requests"))


def conform_requests(
    spark: SparkSession, tables: str, rejected: str | None = None
) -> DataFrame:
    """Parse request bodies into typed records with defaults, writing invalid requests to the ``rejected`` path."""
    validated_df = checkpoint(_load_validated_requests(spark, tables))
    write_table(
        requests.rejected_requests(validated_df),
        rejected or scratch_path(spark, "rejected.parquet"),
    )
    return requests.accepted_requests(validated_df)


def request_errors(spark: SparkSession, tables: str) -> DataFrame:
    """List all validation errors for each rejected request so they can be reported to callers."""
    return _load_validated_requests(spark, tables).selectExpr(
        "request_id", "inline(errors)"
    )


def prepare_request_features(spark: SparkSession, tables: str) -> DataFrame:
    """Apply the same preprocessing to accepted requests as to the training cohort."""
    accepted_df = requests.accepted_requests(_load_validated_requests(spark, tables))
    prepared_df = fit_cohort_preparer(spark, tables).transform(accepted_df)
    return prepared_df.drop("received_at")


def score_request_stream(
    spark: SparkSession, tables: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Score the request stream with a model trained on the inputs available in requests, logging each prediction."""
    model_folder = publish_model(
        spark,
        materialize_feature_table(spark, tables),
        settings,
        get_request_inputs(spark),
    )
    request_stream = stream_capture(spark, tables, "score_requests")
    return start_scoring(
        request_stream, model_folder, scratch_path(spark, "scoring")
    ).result()


def flatten_prediction_log(spark: SparkSession, tables: str) -> DataFrame:
    """Read the prediction log as a flat, typed table, skipping invalid lines."""
    return read_logged_predictions(spark, tables)


def served_prediction_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate each day's logged predictions against the delayed ground-truth labels."""
    predictions_df = checkpoint(read_logged_predictions(spark, tables, [KEY]))
    return evaluation.evaluate_served_predictions(
        predictions_df, read_table(spark, tables, "cohort")
    )


def traffic_metrics_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate the prediction log stream into hourly request counts, throughput and predicted churn."""
    log_stream = stream_capture(spark, tables, "prediction_log")
    return metrics.start_traffic_metrics(
        log_stream, scratch_path(spark, "traffic")
    ).result()


def sliding_throughput_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the request stream's rate over a five-minute window that slides every minute, to show bursts."""
    request_stream = stream_table(spark, tables, "score_requests")
    return metrics.start_sliding_throughput(
        request_stream, scratch_path(spark, "throughput")
    ).result()


def request_outcomes_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate the request stream into hourly accepted and rejected counts and the error rate."""
    request_stream = stream_capture(spark, tables, "score_requests")
    return metrics.start_request_outcomes(
        request_stream, scratch_path(spark, "outcomes")
    ).result()
