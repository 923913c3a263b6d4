"""Incrementally update the source tables and the feature table from CSV deliveries."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdfast import files
from holdfast.jobs import incremental
from holdfast.operators import rollups
from holdfast.operators.features import Histories, update_features_incrementally
from holdfast.operators.frames import union_by_name, derive, project
from holdfast.operators.rollups import Measure
from holdfast.schemas import DEFAULT_SNAPSHOT, FEATURE_TABLE, KEY, SOURCE_TABLES
from holdfast.session import run_concurrently
from holdfast.sources import csv_files
from holdfast.sources.deliveries import validate_delivery
from holdfast.sources.keyed_table import KeyedTable
from holdfast.sources.tables import read_table, table_path, write_table

# Maps each event table to its date column and the column counting its late-arriving rows (dated up to the snapshot).
_EVENT_TABLES = {
    "billing_events": (rollups.BILLING_DATE, "late_billing_rows"),
    "user_logs": (rollups.LOG_DATE, "late_log_rows"),
}
_LATE_COUNT_COLUMNS = [count_column for _, count_column in _EVENT_TABLES.values()]


class _Delivery(Histories):
    """An incremental batch that exposes the accepted rows of all sources as a single event table.

    The affected subscribers, their aggregates and their late-row counts then need only one scan and one shuffle.
    """

    @classmethod
    def of(cls, validated_df: DataFrame, members_df: DataFrame) -> "_Delivery":
        # Member rows have no date, so they mark their subscriber as affected at any snapshot.
        date_cases = " ".join(
            f"WHEN '{source}' THEN {date_column}"
            for source, (date_column, _) in _EVENT_TABLES.items()
        )
        accepted_df = derive(
            validated_df.filter(f"NOT ({csv_files.IS_REJECTED})"),
            _day=f"CASE source_name {date_cases} ELSE 0 END",
        )
        return cls(members_df, billing_events=accepted_df, user_logs=accepted_df)

    def event_tables(
        self,
    ) -> list[tuple[DataFrame, str, Callable[[date], Sequence[Measure]]]]:
        return [(self.billing_events, "_day", self._measures)]

    @staticmethod
    def _measures(snapshot: date) -> list[Measure]:
        measures_by_source = {
            "billing_events": rollups.BILLING_MEASURES,
            "user_logs": rollups.listening_measures(snapshot),
        }
        return [
            Measure(
                name, f"IF(source_name = '{source}', {row_expr}, NULL)", aggregation
            )
            for source, (_, count_column) in _EVENT_TABLES.items()
            for name, row_expr, aggregation in (
                *measures_by_source[source],
                Measure(count_column, "1"),
            )
        ]


@dataclass(frozen=True)
class FeatureStore:
    """A directory containing the four source tables, the deliveries applied to them, and the feature table.

    Each delivery is written to its own directory, then committed to the event tables atomically with
    the feature update, so an interrupted run never loses or duplicates rows.
    """

    spark: SparkSession
    folder: str
    snapshot: date = DEFAULT_SNAPSHOT

    def exists(self) -> bool:
        return self._table("features").exists()

    def create(self, tables_dir: str) -> None:
        """Copy the source tables from ``tables_dir`` and build the initial feature table."""
        source_dfs = {
            name: read_table(self.spark, tables_dir, name) for name in SOURCE_TABLES
        }
        copy_tasks = [
            partial(
                incremental.store_members,
                source_dfs.pop("members"),
                self._path("members"),
            )
        ]
        copy_tasks += [
            partial(write_table, df, table_path(self.folder, name))
            for name, df in source_dfs.items()
        ]
        run_concurrently(self.spark, copy_tasks)
        histories = Histories(
            self._table("members").read(),
            **{name: self._copied(name) for name in _EVENT_TABLES},
        )
        cohort_df = derive(
            self._copied("cohort"), **dict.fromkeys(_LATE_COUNT_COLUMNS, "0L")
        )
        features_df = update_features_incrementally(cohort_df, histories, self.snapshot)
        self._table("features").replace(
            features_df, snapshot=self.snapshot.isoformat(), deliveries=[]
        )

    def refresh(self, lines_df: DataFrame) -> DataFrame:
        """Upsert the delivered members, append the delivered events, and return the updated features.

        Only the affected subscribers are written, and historical events are not read.
        Labels are ignored, and files already applied with the same name and content are skipped.
        """
        feature_table = self._table("features")
        snapshot = feature_table.notes["snapshot"]
        applied_deliveries = feature_table.notes["deliveries"]
        if snapshot != self.snapshot.isoformat():
            raise ValueError(
                f"The features in {self.folder} are those of {snapshot}, not of {self.snapshot}"
            )
        delivery_dir = f"deliveries/{uuid.uuid4().hex}"
        receipt_paths = [self._path(name, "receipt") for name in applied_deliveries]
        new_lines_df = incremental.filter_unmerged_files(
            lines_df, receipt_paths, self._path(delivery_dir, "receipt")
        )
        if new_lines_df is None:
            return self.features()

        validated_df = write_table(
            validate_delivery(new_lines_df, ["members", *_EVENT_TABLES]),
            self._path(delivery_dir, "lines"),
        )
        members_df = incremental.merge_members(
            _get_accepted_rows(validated_df, "members", "line_id"),
            self._path("members"),
        )
        updates_df = update_features_incrementally(
            feature_table.read(),
            _Delivery.of(validated_df, members_df),
            self.snapshot,
            only_touched=True,
        )
        feature_table.upsert(
            updates_df,
            snapshot=snapshot,
            deliveries=[*applied_deliveries, delivery_dir],
        )
        return self.features()

    def features(self) -> DataFrame:
        """Return the feature table, with counts of the late-arriving billing and log rows included in each row."""
        return project(
            self._table("features").read(), *FEATURE_TABLE, *_LATE_COUNT_COLUMNS
        )

    def histories(self) -> Histories:
        """Return the stored tables with all deliveries applied, including events after the snapshot."""
        delivery_dfs = self._delivered()
        event_dfs = {
            name: union_by_name(
                [
                    self._copied(name),
                    *(_get_accepted_rows(df, name) for df in delivery_dfs),
                ]
            )
            for name in _EVENT_TABLES
        }
        return Histories(self._table("members").read(), **event_dfs)

    def rejected_lines(self) -> list[DataFrame]:
        """Return the rejected lines of each applied delivery."""
        columns = ("source_name", "file_name", "line_no", "line")
        return [csv_files.rejected_lines(df, *columns) for df in self._delivered()]

    def _delivered(self) -> list[DataFrame]:
        applied_deliveries = self._table("features").notes["deliveries"]
        return [
            self.spark.read.parquet(self._path(name, "lines"))
            for name in applied_deliveries
        ]

    def _copied(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def _table(self, name: str) -> KeyedTable:
        return KeyedTable(self.spark, self._path(name), [KEY])

    def _path(self, *parts: str) -> str:
        return files.join(self.folder, *parts)


def _get_accepted_rows(
    validated_df: DataFrame, source: str, *extra_columns: str
) -> DataFrame:
    return csv_files.select_accepted_rows(
        validated_df.filter(f"source_name = '{source}'"),
        SOURCE_TABLES[source],
        *extra_columns,
    )
