"""Helpers for starting streaming queries and writing their aggregates to tables."""

import uuid
from collections.abc import Callable, Mapping
from contextlib import suppress
from typing import Any, NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from holdfast import files
from holdfast.sources.keyed_table import KeyedTable

STATE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Windowed counts are partially aggregated before the shuffle, and their state grows with time rather
# than traffic. Each state partition writes a file per micro-batch, so keep the partition count low.
WINDOW_STATE_CONF = {STATE_PARTITIONS_KEY: "4"}

# Use RocksDB because per-subscriber state does not fit in the executor heap.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SETTINGS_FILE = "settings.json"


class TableStream(NamedTuple):
    """A started streaming query and its output table."""

    query: StreamingQuery
    table: KeyedTable

    def wait(self) -> None:
        self.query.awaitTermination()

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return the output table's rows."""
        self.wait()
        return self.table.read()


def start(
    writer: DataStreamWriter, checkpoint: str, interval: float | None
) -> StreamingQuery:
    trigger = (
        {"availableNow": True}
        if interval is None
        else {"processingTime": f"{interval} seconds"}
    )
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def start_update_stream(
    aggregated_df: DataFrame,
    write_batch: Callable[[DataFrame], object],
    folder: str,
    interval: float | None,
    state_conf: Mapping[str, str] = WINDOW_STATE_CONF,
) -> StreamingQuery:
    """Start a streaming aggregation in update mode, passing each micro-batch's updated rows to ``write_batch``.

    The rows are totals rather than increments, so writing a replayed batch is idempotent.
    """
    writer = _with_isolated_session(aggregated_df, state_conf).writeStream.outputMode(
        "update"
    )
    return start(
        writer.foreachBatch(lambda batch_df, _: write_batch(batch_df)),
        files.join(folder, "checkpoint"),
        interval,
    )


def read_pinned_settings(spark: SparkSession, folder: str) -> dict[str, Any]:
    """Return the settings saved on the job's first run, or an empty dict if it has never run."""
    path = files.join(folder, _SETTINGS_FILE)
    return files.read_json(spark, path) if files.exists(spark, path) else {}


def pin_settings(spark: SparkSession, folder: str, **settings: object) -> None:
    """Save the settings on the first run and raise if a restart changes them, since the job's state depends on them."""
    if not (pinned := read_pinned_settings(spark, folder)):
        files.write_document(spark, files.join(folder, _SETTINGS_FILE), settings)
    elif pinned != settings:
        raise ValueError(
            f"The job in {folder} was started with {pinned}. Use a new folder for {settings}."
        )


def apply_watermark(
    events: DataFrame, timestamp: str, lateness: str | None
) -> DataFrame:
    """Apply a watermark if ``lateness`` is set, e.g. "7 days". Otherwise all late rows count and state is never evicted."""
    return events if lateness is None else events.withWatermark(timestamp, lateness)


def _with_isolated_session(
    stream_df: DataFrame, settings: Mapping[str, str]
) -> DataFrame:
    """Rebind the stream to a copy of its session, so that ``settings`` do not leak into the caller's session."""
    caller_session = stream_df.sparkSession
    isolated_session = caller_session.newSession()
    for name, value in (
        caller_session.conf.getAll.items() - isolated_session.conf.getAll.items()
    ):
        # A session may list static configs, which are fixed at application startup and have no effect per session.
        with suppress(AnalysisException):
            isolated_session.conf.set(name, value)
    for name, value in settings.items():
        isolated_session.conf.set(name, value)
    view = f"stream_{uuid.uuid4().hex}"
    stream_df.createGlobalTempView(view)
    try:
        return isolated_session.readStream.table(
            f"{isolated_session.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        caller_session.catalog.dropGlobalTempView(view)
