"""Streaming drift detection on the prediction log, reading each line once.

Streaming state holds only counts per time window, column and bin. After each micro-batch, scores
for the affected windows are recomputed from the stored counts.
"""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from holdfast import files
from holdfast.jobs.reports import Alert
from holdfast.operators import binned_drift, prediction_log
from holdfast.operators.binned_drift import BIN, Edges
from holdfast.operators.drift import get_shared_columns
from holdfast.operators.frames import derive, summarize
from holdfast.operators.joins import MAX_BROADCAST_ROWS, text_row_equivalents
from holdfast.schemas import REQUEST_FIELDS
from holdfast.sources.keyed_table import KeyedTable
from holdfast.streaming.metrics import SECONDS_PER_HOUR, aggregate_by_window
from holdfast.streaming.runner import (
    TableStream,
    apply_watermark,
    pin_settings,
    start_update_stream,
)

log = logging.getLogger(__name__)

_NUM_SALT_BUCKETS = 32


class FrozenBaseline(NamedTuple):
    edges: Edges
    bins: DataFrame


def freeze_baseline(baseline: DataFrame, folder: str) -> FrozenBaseline:
    """Return the baseline's bin edges and counts, computing and storing them on the job's first run.

    Restarts reuse them even if the feature table has changed, because the job's counts depend on them.
    """
    table = KeyedTable(baseline.sparkSession, files.join(folder, "baseline"), BIN)
    if not table.exists():
        edges = binned_drift.decile_edges(
            baseline, *get_shared_columns(baseline, list(REQUEST_FIELDS))
        )
        table.replace(binned_drift.count_baseline_bins(baseline, edges), edges=edges)
    return FrozenBaseline(table.notes["edges"], table.read())


def _pool_unseen_categories(values: DataFrame, bins: DataFrame) -> DataFrame:
    """Pool unseen categories so that state per window is bounded by the baseline's bins, regardless of the input."""
    if (
        summarize(bins, weight=text_row_equivalents("bin")).first().weight
        <= MAX_BROADCAST_ROWS
    ):
        return binned_drift.merge_unseen_bins(values, F.broadcast(bins))
    # Salt every join key: the bins are skewed, and a stream cannot be counted in advance to find the hot keys.
    salted_values = derive(values, salt=f"spark_partition_id() % {_NUM_SALT_BUCKETS}")
    replicated_bins = derive(
        bins, salt=f"explode(sequence(0, {_NUM_SALT_BUCKETS - 1}))"
    ).hint("merge")
    return binned_drift.merge_unseen_bins(
        salted_values, replicated_bins, [*BIN, "salt"]
    ).drop("salt")


def _start_bin_count_stream(
    lines: DataFrame,
    frozen: FrozenBaseline,
    after_batch: Callable[[DataFrame, DataFrame], None],
    folder: str,
    interval: float | None,
    lateness: str | None,
    seconds: int,
) -> StreamingQuery:
    """Start a stream that upserts bin counts, then calls ``after_batch`` with all counts and the updated ones."""
    pin_settings(lines.sparkSession, folder, seconds=seconds)
    predictions = apply_watermark(
        prediction_log.flatten(lines, frozen.edges), "logged_at", lateness
    )
    values = _pool_unseen_categories(
        binned_drift.assign_bins(predictions, frozen.edges, "logged_at"), frozen.bins
    )
    counts = aggregate_by_window(
        values, "logged_at", seconds, by=BIN, in_current="count(*)"
    )
    table = KeyedTable(
        lines.sparkSession, files.join(folder, "counts"), ["window_start", *BIN]
    )

    def upsert_counts(batch_df: DataFrame) -> None:
        updated_counts = table.upsert(batch_df)
        after_batch(table.read(), updated_counts)

    return start_update_stream(counts, upsert_counts, folder, interval)


def start_windowed_drift(
    lines: DataFrame,
    baseline: DataFrame,
    folder: str,
    interval: float | None = None,
    lateness: str | None = None,
    seconds: int = SECONDS_PER_HOUR,
) -> TableStream:
    """Start a stream that computes a drift score per time window and column. Late data updates its window's scores."""
    frozen = freeze_baseline(baseline, folder)
    scores = KeyedTable(
        lines.sparkSession,
        files.join(folder, "scores"),
        ["window_start", "column_name"],
    )

    def update_scores(counts: DataFrame, updated_counts: DataFrame) -> None:
        affected_counts = counts.join(
            updated_counts.select("window_start").distinct(), "window_start", "semi"
        )
        scores.upsert(binned_drift.compute_window_drift(affected_counts, frozen.bins))

    return TableStream(
        _start_bin_count_stream(
            lines, frozen, update_scores, folder, interval, lateness, seconds
        ),
        scores,
    )


def start_drift_monitor(
    lines: DataFrame,
    baseline: DataFrame,
    folder: str,
    interval: float | None = None,
    lateness: str | None = None,
    seconds: int = SECONDS_PER_HOUR,
    alert: Alert = log.warning,
) -> TableStream:
    """Start a stream that records a cumulative drift verdict every ``seconds`` of event time.

    Late data updates all subsequent verdicts. Each micro-batch alerts if the latest verdict indicates drift.
    """
    frozen = freeze_baseline(baseline, folder)
    verdicts = KeyedTable(
        lines.sparkSession, files.join(folder, "verdicts"), ["checked_at"]
    )

    def update_verdicts(counts: DataFrame, updated_counts: DataFrame) -> None:
        earliest_end = summarize(updated_counts, earliest="min(window_end)").scalar()
        # Verdicts before the earliest updated window are unaffected, so collapse those windows into one starting total.
        collapsed_df = counts.filter(earliest_end.isNotNull()).withColumn(
            "window_end", F.greatest("window_end", earliest_end)
        )
        updated_verdicts = binned_drift.cumulative_verdicts(collapsed_df, frozen.bins)
        latest = verdicts.upsert(updated_verdicts).orderBy(F.desc("checked_at")).first()
        if latest and latest.dataset_drift:
            alert(
                f"Data set drift: {latest.drifted_count} of {latest.scored_columns} inputs have drifted "
                f"over {latest.line_count} predictions"
            )

    return TableStream(
        _start_bin_count_stream(
            lines, frozen, update_verdicts, folder, interval, lateness, seconds
        ),
        verdicts,
    )
