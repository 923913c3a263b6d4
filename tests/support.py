"""Shared test helpers."""

import math
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from holdfast import files
from holdfast.schemas import CAPTURE_TABLES, SOURCE_TABLES, Schema

TABLE_SCHEMAS = {**SOURCE_TABLES, **CAPTURE_TABLES}

# Disable partition coalescing and auto-broadcast joins so small inputs are partitioned and shuffled like large ones.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(schema: Schema | str, rows) -> pa.Table:
    """Build an Arrow table from a schema or DDL string. Rows are tuples, or dicts that may omit columns."""
    if isinstance(schema, str):
        schema = dict(field.split() for field in schema.split(","))
    records = [
        row if isinstance(row, dict) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def make_df(spark: SparkSession, schema: Schema | str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(folder: Path, **rows) -> str:
    """Write every input table to ``folder`` as Parquet. Tables missing from ``rows`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(tables_dir) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def index_by_key(rows: DataFrame, key: str = "msno") -> dict:
    collected = rows.collect()
    rows_by_key = {row[key]: row for row in collected}
    assert len(rows_by_key) == len(collected), f"{key} is not unique"
    return rows_by_key


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stopped_before_commit(error: type[Exception] = InterruptedError, after: int = 0):
    """Inject a failure into the wrapped job after it writes rows but before it commits them.

    The first ``after`` commits succeed.
    """
    write_document = files.write_document
    commit_counter = count()

    def write_or_fail(*args) -> None:
        if next(commit_counter) >= after:
            raise InterruptedError("stopped by the test")
        write_document(*args)

    with patch.object(files, "write_document", write_or_fail), pytest.raises(
        error, match="stopped by the test"
    ):
        yield


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float columns first, so that rounding errors cannot reorder them."""

    def sort_key(row: tuple) -> tuple:
        return tuple(
            (row[i] is None, 0 if row[i] is None else row[i]) for i in column_order
        )

    column_order = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.field(i).type),
    )
    columns = (
        [
            value.astimezone(UTC) if isinstance(value, datetime) else value
            for value in column.to_pylist()
        ]
        for column in table.columns
    )
    return sorted(zip(*columns), key=sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order. Doubles are compared with a small tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} instead of {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        differences = {
            name: pair
            for name, *pair in zip(actual.column_names, actual_row, expected_row)
            if not _values_match(*pair)
        }
        assert not differences, f"{differences} in {actual_row[:3]}"
