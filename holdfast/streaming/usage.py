"""Incrementally compute listening features from streaming logs."""

from datetime import date

from pyspark.sql import DataFrame

from holdfast import files
from holdfast.operators import rollups
from holdfast.schemas import DEFAULT_SNAPSHOT, KEY
from holdfast.sources.keyed_table import KeyedTable
from holdfast.streaming.runner import (
    LARGE_STATE_CONF,
    STATE_PARTITIONS_KEY,
    TableStream,
    pin_settings,
    start_update_stream,
)

# State size scales with subscriber count, not row count. This many subscribers take about 100 MB.
SUBSCRIBERS_PER_STORE = 1_000_000


def start_usage_features(
    logs: DataFrame,
    folder: str,
    interval: float | None = None,
    snapshot: date = DEFAULT_SNAPSHOT,
    state_partitions: int | None = None,
) -> TableStream:
    """Start a stream that maintains per-subscriber totals and 30-day windows as of ``snapshot``, including all late data.

    The aggregations match the batch job. Each micro-batch upserts only the subscribers that changed.
    ``state_partitions`` defaults to the session's shuffle partitions and cannot change after the first run.
    """
    pin_settings(logs.sparkSession, folder, snapshot=snapshot.isoformat())
    totals = rollups.total(
        rollups.filter_as_of(logs, rollups.LOG_DATE, snapshot),
        rollups.listening_measures(snapshot),
    )
    table = KeyedTable(logs.sparkSession, files.join(folder, "usage"), [KEY])
    state_conf = (
        {**LARGE_STATE_CONF, STATE_PARTITIONS_KEY: str(state_partitions)}
        if state_partitions
        else LARGE_STATE_CONF
    )
    return TableStream(
        start_update_stream(totals, table.upsert, folder, interval, state_conf), table
    )
