"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from holdfast.functions.sql import quote
from holdfast.operators.frames import project
from holdfast.scratch import scratch_folder
from holdfast.sources.tables import write_table

# Yield results in slices, so a worker never holds the output of a full 10,000-row batch in memory.
_ROW_BATCH_SIZE = 256


def nest_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions with intermediate columns."""
    return project(df, row="struct(*)", **expressions)


def unnest_columns(wrapped: DataFrame, /, **expressions: str) -> DataFrame:
    """Reverse :func:`nest_columns` and append ``expressions``, replacing any columns with the same names."""
    passthrough_columns = [
        name
        for name in wrapped.schema["row"].dataType.names
        if name.lower() not in expressions
    ]
    return project(
        wrapped,
        **{name: f"row.{quote(name)}" for name in passthrough_columns},
        **expressions,
    )


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory. Unlike a checkpoint, it is compressed and columnar."""
    return write_table(df, scratch_folder(df.sparkSession))


def sanitize_utf8(column: str) -> Column:
    """Replace invalid UTF-8, which Spark allows but Python cannot decode, with U+FFFD."""
    return F.make_valid_utf8(F.col(quote(column)).cast("string"))


def texts_of(column: pa.Array) -> Iterator[str]:
    """Iterate over an Arrow array as Python strings, treating nulls as empty strings."""
    return (text.as_py() or "" for text in column)


def map_texts(func: Callable[..., Any], data_type: str, *columns: str) -> Column:
    """Apply ``func`` to each row's text columns using an Arrow UDF, treating nulls as empty strings."""
    return map_arrow_batches(
        lambda *arrays: map(func, *map(texts_of, arrays)), data_type, *columns
    )


def map_arrow_batches(
    func: Callable[..., Iterable], data_type: str, *columns: str
) -> Column:
    """Apply ``func`` in batches. It takes one Arrow string array per column and yields one result per row."""
    result_type = DataType.fromDDL(data_type)
    arrow_type = to_arrow_type(result_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _ROW_BATCH_SIZE):
                yield pa.array(
                    list(func(*batch.slice(start, _ROW_BATCH_SIZE).flatten())),
                    arrow_type,
                )

    input_columns = (
        sanitize_utf8(name).alias(f"text_{i}") for i, name in enumerate(columns)
    )
    return F.arrow_udf(process_batches, result_type)(F.struct(*input_columns))
