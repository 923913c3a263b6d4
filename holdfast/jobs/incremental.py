"""Incrementally update stored tables by processing only new rows.

Each job commits its progress atomically with the data, so reruns and restarts are idempotent
and never double-count rows.
"""

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation

from holdfast import files
from holdfast.functions.dates import to_date_key
from holdfast.functions.sql import case_when, literal, quote_all
from holdfast.operators import rollups
from holdfast.operators.frames import derive, observe, project, summarize
from holdfast.operators.joins import join_lookup, text_row_equivalents
from holdfast.operators.rollups import (
    BILLING_DATE,
    BILLING_MEASURES,
    LOG_DATE,
    USAGE_MEASURES,
    Measure,
)
from holdfast.schemas import (
    BILLING_FEATURES,
    DEFAULT_SNAPSHOT,
    KEY,
    SOURCE_TABLES,
    USAGE_FEATURES,
)
from holdfast.scratch import checkpoint
from holdfast.sources.deliveries import compute_file_digests
from holdfast.sources.keyed_table import KeyedTable
from holdfast.sources.tables import write_table

_BILLING_STATE = (*BILLING_MEASURES, Measure("new_rows", "1"))


def _subscriber_table(df: DataFrame, folder: str) -> KeyedTable:
    return KeyedTable(df.sparkSession, folder, [KEY])


def store_members(members: DataFrame, folder: str) -> None:
    """Initialize the member table that deliveries are merged into."""
    _subscriber_table(members, folder).replace(derive(members, outcome="'unchanged'"))


def merge_members(incoming_df: DataFrame, folder: str) -> DataFrame:
    """Upsert incoming members, keeping the row with the highest ``line_id`` per key, and return the table.

    Only new or changed rows are written. ``outcome`` records the last operation applied to each row.
    """
    table = _subscriber_table(incoming_df, folder)
    member_struct = f"struct({quote_all(SOURCE_TABLES['members'])})"
    latest_df = summarize(
        incoming_df.dropna(subset=KEY), [KEY], new=f"max_by({member_struct}, line_id)"
    )
    joined_df = latest_df.join(
        project(table.read(), KEY, old=member_struct), KEY, "left"
    )
    changes_df = joined_df.filter("NOT new <=> old")
    table.upsert(
        changes_df.selectExpr(
            "new.*", "IF(old IS NULL, 'inserted', 'updated') AS outcome"
        )
    )
    return table.read()


def init_usage_table(
    logs_df: DataFrame, folder: str, snapshot: date = DEFAULT_SNAPSHOT
) -> None:
    """Initialize the usage feature table that late-arriving logs are merged into."""
    usage_df = derive(rollups.usage_rollup(logs_df, snapshot), late_rows="0L")
    _subscriber_table(logs_df, folder).replace(
        usage_df, snapshot=snapshot.isoformat(), receipts=[]
    )


def filter_unmerged_files(
    incoming_df: DataFrame, manifests: Sequence[str], new_manifest: str
) -> DataFrame | None:
    """Return rows from files not listed in any manifest, and record those files in ``new_manifest``.

    Returns None if there are no new files. Files are identified by name and content digest, so a
    file that reuses a name with different content is treated as new.
    """
    new_files_df = compute_file_digests(incoming_df)
    if manifests:
        merged_files_df = incoming_df.sparkSession.read.schema(
            new_files_df.schema
        ).parquet(*manifests)
        new_files_df = new_files_df.join(merged_files_df, new_files_df.columns, "anti")
    observation = Observation()
    new_files_df = checkpoint(
        observe(new_files_df, observation, weight=text_row_equivalents("file_name"))
    )
    if not (estimated_size := observation.get["weight"]):
        return None
    file_names_df = write_table(new_files_df, new_manifest).drop("digest")
    return join_lookup(
        incoming_df, file_names_df, file_names_df.columns, estimated_size, "semi"
    )


def merge_late_logs(logs_df: DataFrame, folder: str) -> DataFrame:
    """Merge late-arriving logs dated on or before the table's snapshot into its totals, and return the table.

    Rows must include ``file_name``. Files already merged with the same content are skipped.
    """
    table = _subscriber_table(logs_df, folder)
    snapshot = table.notes["snapshot"]
    manifests = table.notes["receipts"]
    manifest = f"receipt-{uuid.uuid4().hex}"
    new_df = filter_unmerged_files(
        logs_df,
        [files.join(folder, name) for name in manifests],
        files.join(folder, manifest),
    )
    if new_df is not None:
        late_df = rollups.filter_as_of(new_df, LOG_DATE, date.fromisoformat(snapshot))
        totals_df = rollups.changed_totals(
            table.read(), late_df, [*USAGE_MEASURES, Measure("late_rows", "1")]
        )
        changes_df = project(
            rollups.with_ratios(totals_df), KEY, *USAGE_FEATURES, "late_rows"
        )
        table.upsert(changes_df, snapshot=snapshot, receipts=[*manifests, manifest])
    return table.read()


def _store_billing_state(totals_df: DataFrame, folder: str, snapshot: date) -> None:
    """Persist billing features with the underlying totals needed for the next incremental update."""
    state_df = rollups.with_ratios(
        rollups.with_billing_dates(totals_df, literal(snapshot))
    )
    _subscriber_table(totals_df, folder).replace(
        state_df, snapshot=snapshot.isoformat()
    )


def store_billing(billing: DataFrame, folder: str, snapshot: date) -> None:
    """Initialize the billing feature table that is updated incrementally for later snapshots."""
    totals_df = rollups.total(
        rollups.filter_as_of(billing, BILLING_DATE, snapshot), _BILLING_STATE
    )
    _store_billing_state(derive(totals_df, outcome="'inserted'"), folder, snapshot)


def advance_billing(billing: DataFrame, folder: str, snapshot: date) -> DataFrame:
    """Update billing features to a later snapshot, reading only events since the stored snapshot.

    Returns the table, with each subscriber's ``new_rows`` and ``outcome`` from the latest update.
    Late-arriving rows for dates already processed are ignored, so advance only over complete days.
    """
    table = _subscriber_table(billing, folder)
    watermark = date.fromisoformat(table.notes["snapshot"])
    if snapshot < watermark:
        raise ValueError(
            f"The billing features are already at {watermark}, and cannot go back to {snapshot}"
        )
    if snapshot > watermark:
        measures = [*_BILLING_STATE, Measure("was_stored", "false", "max")]
        new_df = rollups.filter_as_of(billing, BILLING_DATE, snapshot).filter(
            f"{BILLING_DATE} > {to_date_key(watermark)}"
        )
        existing_df = derive(table.read(), new_rows="0L", was_stored="true")
        merged_df = rollups.merge_events_into_totals(existing_df, new_df, measures)
        outcome = case_when(
            [("NOT was_stored", "inserted"), ("new_rows > 0", "updated")], "carried"
        )
        _store_billing_state(
            derive(merged_df, outcome=outcome).drop("was_stored"), folder, snapshot
        )
    return project(table.read(), KEY, *BILLING_FEATURES, "new_rows", "outcome")
