"""Read and write Parquet tables and CSV reports. Tables are stored as ``<folder>/<name>.parquet``."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from holdfast import files
from holdfast.functions.sql import to_ddl
from holdfast.operators.features import Histories, history_of
from holdfast.operators.frames import derive, create_literal_df
from holdfast.schemas import CAPTURE_TABLES, FEATURE_TABLE, SOURCE_TABLES, Schema

COMPRESSION = "zstd"

STREAM_OPTIONS = {
    # Process a backlog in bounded micro-batches, so an interruption loses at most one batch of work.
    "maxBytesPerTrigger": 2**40,
    # By default, Spark ignores a new file whose modification time is over a week older than the latest file's.
    "maxFileAge": "36500d",
}

_SPARK_OUTPUT_PATTERN = re.compile(r"part-|\w+=")
_SPARK_TEMP_DIR = "_temporary"
_SCHEMAS = {**SOURCE_TABLES, **CAPTURE_TABLES}
_REPORT_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Maximum size of a Parquet row group, which is read by a single task.
_ROW_GROUP_BYTES = 128 * 2**20


def table_path(folder: str, name: str) -> str:
    return files.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(to_ddl(_SCHEMAS[name])).parquet(table_path(folder, name))


def _repartition_for_parsing(raw_df: DataFrame, path: str) -> DataFrame:
    """Repartition a table across all cores if it is too small to split, since parsing costs far more than reading."""
    spark = raw_df.sparkSession
    if files.get_total_size(spark, path) > _ROW_GROUP_BYTES:
        return raw_df
    return raw_df.repartition(spark.sparkContext.defaultParallelism, raw_df.columns[0])


def read_capture(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table of captured raw text, repartitioning it for parsing if needed."""
    return _repartition_for_parsing(
        read_table(spark, folder, name), table_path(folder, name)
    )


def read_histories(
    spark: SparkSession, folder: str, features: Iterable[str] = FEATURE_TABLE
) -> Histories:
    """Read the history tables required by ``features``. Defaults to all three tables."""
    return Histories(
        **{
            name: read_table(spark, folder, name)
            for name in set(map(history_of, features))
            if name
        }
    )


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream the existing and new files of an input table."""
    reader = spark.readStream.schema(to_ddl(_SCHEMAS[name])).options(**STREAM_OPTIONS)
    path = table_path(folder, name)
    # The streaming file source needs a glob to read a single file, but partition discovery only works without one.
    return reader.parquet(
        table_path(folder, f"{{{name}}}") if files.is_file(spark, path) else path
    )


def stream_capture(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Streaming equivalent of :func:`read_capture`, for queries that process the available data and stop."""
    return _repartition_for_parsing(
        stream_table(spark, folder, name), table_path(folder, name)
    )


def read_output_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by another job, using its stored schema."""
    if not files.exists(spark, path):
        raise FileNotFoundError(
            f"There is no table at {path}. Run the job that writes it first."
        )
    if files.exists(spark, files.join(path, _SPARK_TEMP_DIR)):
        raise FileNotFoundError(
            f"The table at {path} is not finished. Its job is still running, or was stopped."
        )
    return spark.read.parquet(path)


def _require_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` contains anything but Spark output, since overwriting a mistyped path would delete it."""
    unexpected_names = [
        name
        for name in files.list_child_names(spark, path)
        if not _SPARK_OUTPUT_PATTERN.match(name)
    ]
    if unexpected_names:
        raise FileExistsError(
            f"{path} holds {unexpected_names[0]}, so it is not an earlier output to replace"
        )


def write_table(
    frame: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the table at ``path`` and return the written rows.

    With ``partition_by``, the output is partitioned by that column. The rebalance hint writes one file
    for a small partition and splits a skewed partition across many tasks.
    """
    _require_safe_to_overwrite(frame.sparkSession, path)
    output_df = frame.hint("rebalance", partition_by) if partition_by else frame
    output_df.write.parquet(
        path, mode="overwrite", partitionBy=partition_by, compression=COMPRESSION
    )
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def promote_staged_table(
    spark: SparkSession, staging_path: str, schema: Schema, path: str
) -> DataFrame:
    """Replace the table at ``path`` by moving, rather than copying, the Parquet files in ``staging_path``."""
    empty_df = create_literal_df(spark, schema, [])
    if not files.exists(spark, staging_path):
        return write_table(empty_df, path)
    # An empty partitioned write clears the old table without creating any data files.
    write_table(derive(empty_df, _part="0"), path, "_part")
    in_progress_marker = files.join(path, _SPARK_TEMP_DIR)
    files.make_dirs(spark, in_progress_marker)
    files.move_children(spark, staging_path, path)
    files.remove(spark, in_progress_marker)
    return spark.read.schema(to_ddl(schema)).parquet(path)


def read_report(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    return (
        spark.read.schema(to_ddl(schema))
        .options(**_REPORT_OPTIONS, multiLine=True)
        .csv(path)
    )


def write_report(report: DataFrame, path: str) -> DataFrame:
    """Overwrite an aggregated report as a single CSV file with a header, and return the written rows."""
    _require_safe_to_overwrite(report.sparkSession, path)
    report.repartition(1).write.options(**_REPORT_OPTIONS).csv(path, mode="overwrite")
    return read_report(report.sparkSession, path, dict(report.dtypes))
