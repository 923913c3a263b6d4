"""Convert delivered CSV files into typed, compressed Parquet tables."""

import uuid
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession

from holdfast import files
from holdfast.functions.sql import to_ddl
from holdfast.operators.frames import derive, observe
from holdfast.operators.rollups import BILLING_DATE, LOG_DATE
from holdfast.schemas import SOURCE_TABLES
from holdfast.session import run_concurrently
from holdfast.sources import csv_files
from holdfast.sources.csv_files import IS_REJECTED
from holdfast.sources.tables import (
    COMPRESSION,
    promote_staged_table,
    table_path,
    write_table,
)

REJECTED_FOLDER = "rejected"

_DATE_COLUMNS = {"billing_events": BILLING_DATE, "user_logs": LOG_DATE}
_REJECTED_SCHEMA = dict.fromkeys(
    ["file_name", "line", "reason", "column_name"], "string"
)


class RejectedLineError(ValueError):
    """Raised when a line is rejected during strict ingestion."""


class IngestResult(NamedTuple):
    table: DataFrame
    rejected: DataFrame


def ingest(
    spark: SparkSession,
    sources: Mapping[str, str],
    tables: str,
    strict: bool = False,
    by_day: bool = False,
    written: Mapping[str, Observation] | None = None,
) -> dict[str, IngestResult]:
    """Load each source's CSV files and overwrite its table in the ``tables`` directory.

    Rejected lines are quarantined under ``rejected`` with their file name and reason; with ``strict``,
    the first one raises instead. All sources are validated, in order, before any table is overwritten.
    ``by_day`` partitions the two event tables by date, so downstream jobs can prune partitions.
    If a source has an observation in ``written``, its ``rows`` metric records the accepted row count.
    """
    validated_dfs = {
        name: csv_files.read_csv(spark, path, SOURCE_TABLES[name])
        for name, path in sources.items()
    }
    staging = files.join(tables, f"_ingest-{uuid.uuid4().hex}")
    try:
        staging_tasks = [
            partial(
                _stage_source, name, lines, staging, by_day, (written or {}).get(name)
            )
            for name, lines in validated_dfs.items()
        ]
        rejected_dfs = dict(zip(validated_dfs, run_concurrently(spark, staging_tasks)))
        for lines in rejected_dfs.values() if strict else ():
            if rejected_row := lines.first():
                raise RejectedLineError(
                    f"{rejected_row.reason} in {rejected_row.file_name}: {rejected_row.line}"
                )
        publish_tasks = [
            partial(_publish_staged_table, name, lines, staging, tables)
            for name, lines in rejected_dfs.items()
        ]
        return dict(zip(validated_dfs, run_concurrently(spark, publish_tasks)))
    finally:
        files.remove(spark, staging)


def _stage_source(
    name: str, lines: DataFrame, staging: str, by_day: bool, written: Observation | None
) -> DataFrame:
    """Stage a source into accepted and rejected partitions in a single pass, and return the rejected lines."""
    partition_exprs = {"fate": f"IF({IS_REJECTED}, 'rejected', 'accepted')"}
    if by_day and name in _DATE_COLUMNS:
        partition_exprs[_DATE_COLUMNS[name]] = (
            f"IF({IS_REJECTED}, NULL, {_DATE_COLUMNS[name]})"
        )
    # Null out the rejection metadata on accepted rows so it takes up no storage.
    tagged_df = derive(
        lines,
        **partition_exprs,
        **{column: f"IF({IS_REJECTED}, {column}, NULL)" for column in _REJECTED_SCHEMA},
    )
    output_df = (
        tagged_df.hint("rebalance", *partition_exprs)
        if len(partition_exprs) > 1
        else tagged_df
    )
    if written:
        output_df = observe(output_df, written, rows="count_if(fate = 'accepted')")
    output_df.write.parquet(
        files.join(staging, name),
        partitionBy=list(partition_exprs),
        compression=COMPRESSION,
    )
    rejected_df = lines.sparkSession.read.schema(to_ddl(_REJECTED_SCHEMA)).parquet(
        files.join(staging, name, "fate=rejected")
    )
    return csv_files.drop_header_rows(rejected_df)


def _publish_staged_table(
    name: str, rejected: DataFrame, staging: str, tables: str
) -> IngestResult:
    accepted_path = files.join(staging, name, "fate=accepted")
    return IngestResult(
        promote_staged_table(
            rejected.sparkSession,
            accepted_path,
            SOURCE_TABLES[name],
            table_path(tables, name),
        ),
        write_table(rejected, table_path(files.join(tables, REJECTED_FOLDER), name)),
    )
