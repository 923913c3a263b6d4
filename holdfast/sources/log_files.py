"""Read and write the prediction log as JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import files
from holdfast.operators.frames import create_literal_df
from holdfast.operators.prediction_log import LINE_COLUMN
from holdfast.sources.tables import STREAM_OPTIONS


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a log file or directory into a ``line`` column. Return an empty DataFrame if it does not exist."""
    if not files.exists(spark, path):
        return create_literal_df(spark, {LINE_COLUMN: "string"}, [])
    return spark.read.text(path).toDF(LINE_COLUMN)


def stream_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream existing and new files in a log directory into a ``line`` column."""
    return spark.readStream.options(**STREAM_OPTIONS).text(folder).toDF(LINE_COLUMN)


def append_log_lines(lines: DataFrame, folder: str) -> None:
    """Append lines to a log directory. Embedded line breaks become tabs, which are equivalent JSON whitespace."""
    lines.select(F.translate(LINE_COLUMN, "\r\n", "\t\t")).write.mode("append").text(
        folder
    )
