"""Traffic, throughput and error rates of the scoring service per time window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast import files
from holdfast.functions.churn import predicts_churn
from holdfast.operators import prediction_log
from holdfast.operators.frames import summarize
from holdfast.operators.requests import IS_ACCEPTED, IS_MALFORMED, validate_requests
from holdfast.sources.keyed_table import KeyedTable
from holdfast.streaming.runner import (
    TableStream,
    apply_watermark,
    pin_settings,
    start_update_stream,
)

SECONDS_PER_HOUR = 3_600


def aggregate_by_window(
    events: DataFrame,
    timestamp: str,
    seconds: int,
    slide: int | None = None,
    by: Sequence[str] = (),
    **aggregates: str,
) -> DataFrame:
    """Aggregate events into UTC-aligned windows from ``window_start`` (inclusive) to ``window_end`` (exclusive)."""
    window = F.window(timestamp, f"{seconds} seconds", f"{slide or seconds} seconds")
    aggregated_df = summarize(
        events.withColumn("window", window), ["window", *by], **aggregates
    )
    return aggregated_df.selectExpr(
        "window.start AS window_start", "window.end AS window_end", "* EXCEPT (window)"
    )


def _throughput_aggregates(seconds: int) -> dict[str, str]:
    return {"request_count": "count(*)", "requests_per_second": f"count(*) / {seconds}"}


def _start_window_metrics_stream(
    metrics: DataFrame, folder: str, interval: float | None, **window_settings: int
) -> TableStream:
    pin_settings(metrics.sparkSession, folder, **window_settings)
    table = KeyedTable(
        metrics.sparkSession, files.join(folder, "metrics"), ["window_start"]
    )
    return TableStream(
        start_update_stream(metrics, table.upsert, folder, interval), table
    )


def start_traffic_metrics(
    lines: DataFrame,
    folder: str,
    interval: float | None = None,
    lateness: str | None = None,
    seconds: int = SECONDS_PER_HOUR,
) -> TableStream:
    """Start a stream that aggregates request counts, throughput and predicted churn from prediction log lines."""
    predictions = apply_watermark(
        prediction_log.flatten(lines, fields=()), "logged_at", lateness
    )
    metrics = aggregate_by_window(
        predictions,
        "logged_at",
        seconds,
        **_throughput_aggregates(seconds),
        churn_predictions=f"count_if({predicts_churn('prediction_prob')})",
        mean_probability="avg(prediction_prob)",
    )
    return _start_window_metrics_stream(metrics, folder, interval, seconds=seconds)


def start_sliding_throughput(
    requests: DataFrame,
    folder: str,
    interval: float | None = None,
    lateness: str | None = None,
    seconds: int = 300,
    slide: int = 60,
) -> TableStream:
    """Start a stream that computes the sliding-window rate of all requests, valid or not, to reveal bursts."""
    watermarked_df = apply_watermark(requests, "received_at", lateness)
    rates = aggregate_by_window(
        watermarked_df, "received_at", seconds, slide, **_throughput_aggregates(seconds)
    )
    return _start_window_metrics_stream(
        rates, folder, interval, seconds=seconds, slide=slide
    )


def start_request_outcomes(
    requests: DataFrame,
    folder: str,
    interval: float | None = None,
    lateness: str | None = None,
    seconds: int = SECONDS_PER_HOUR,
) -> TableStream:
    """Start a stream that counts accepted, malformed and otherwise invalid requests and computes the error rate."""
    outcomes = aggregate_by_window(
        apply_watermark(validate_requests(requests), "received_at", lateness),
        "received_at",
        seconds,
        request_count="count(*)",
        accepted=f"count_if({IS_ACCEPTED})",
        unreadable=f"count_if({IS_MALFORMED})",
        invalid=f"count_if(NOT ({IS_ACCEPTED} OR {IS_MALFORMED}))",
        error_rate=f"avg(int(NOT {IS_ACCEPTED}))",
    )
    return _start_window_metrics_stream(
        outcomes.drop("window_end"), folder, interval, seconds=seconds
    )
