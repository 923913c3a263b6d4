"""Ordinal encoding of categorical columns, fitted on one table and applied to another."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.functions.sql import array, quote
from holdfast.operators.frames import derive, project, summarize
from holdfast.operators.joins import join_lookup, text_row_equivalents
from holdfast.operators.ordering import global_rank


def count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of each non-null ``category`` per ``column_no``."""
    unpivoted_df = df.selectExpr(
        f"posexplode({array(map(quote, columns))}) AS (column_no, category)"
    )
    return summarize(
        unpivoted_df.dropna(), ["column_no", "category"], occurrences="count(*)"
    )


def build_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign zero-based codes to each text column's distinct values, in code point order.

    The result is not collected, because free-text columns have unbounded cardinality.
    """
    ranked_df = global_rank(
        count_categories(df, columns), ["category"], within="column_no"
    )
    return project(ranked_df, "column_no", "category", code="int(rank - 1)")


def encode(df: DataFrame, columns: Sequence[str], vocabulary: DataFrame) -> DataFrame:
    """Add ``<column>_code`` for each column. Unseen values are encoded as the column's vocabulary size."""
    stats_rows = summarize(
        vocabulary,
        ["column_no"],
        size="count(*)",
        weight=text_row_equivalents("category"),
    ).collect()
    stats_by_column = {row.column_no: (row.size, row.weight) for row in stats_rows}
    for column_no, column in enumerate(columns):
        vocabulary_size, row_equivalents = stats_by_column.get(column_no, (0, 0))
        code_column = f"{column}_code"
        lookup_df = project(
            vocabulary.filter(f"column_no = {column_no}"),
            **{column: "category", code_column: "code"},
        )
        df = join_lookup(df, lookup_df, [column], row_equivalents, "left")
        df = derive(
            df, **{code_column: f"coalesce({quote(code_column)}, {vocabulary_size})"}
        )
    return df
