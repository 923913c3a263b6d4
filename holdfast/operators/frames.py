"""Helpers for applying named SQL expressions to DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from holdfast.functions.numbers import to_number
from holdfast.functions.sql import array, to_ddl, literal, quote, quote_all, struct
from holdfast.schemas import Schema

_NO_PARTITION_LIMIT = 2**31 - 1


def _alias_expressions(expressions: dict[str, str]) -> list[str]:
    return [
        f"{expression} AS {quote(name)}" for name, expression in expressions.items()
    ]


def project(df: DataFrame, /, *keep_cols: str, **expressions: str) -> DataFrame:
    """Select ``keep_cols``, followed by one column per named expression."""
    return df.selectExpr(*map(quote, keep_cols), *_alias_expressions(expressions))


def derive(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add columns, or replace them in place."""
    return df.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def derive_without_pushdown(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Append columns while blocking predicate pushdown, for expressions that are expensive or have many inputs.

    Catalyst pushes a filter below a projection by inlining the projected expressions into it, and
    then infers constraints for every combination of their inputs. It cannot push such a filter below a
    generator, so here each expression is planned once and evaluated once per row.
    """
    replaced_cols = [name for name in df.columns if name in expressions]
    star_expr = f"* EXCEPT ({quote_all(replaced_cols)})" if replaced_cols else "*"
    return df.selectExpr(star_expr, f"inline(array({struct(**expressions)}))")


def break_codegen_stage(df: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without shuffling or changing any rows.

    Spark fuses adjacent operators into one Java method, and the JVM does not JIT-compile methods
    over 8,000 bytes. Consecutive wide projections exceed that limit and run several times slower.
    """
    return df.coalesce(_NO_PARTITION_LIMIT)


def explode_records(
    df: DataFrame, records: Iterable[str], *keep_cols: str
) -> DataFrame:
    """Explode each row into one row per struct expression."""
    return df.selectExpr(*map(quote, keep_cols), f"inline({array(records)})")


def summarize(df: DataFrame, by: Sequence[str] = (), /, **aggregates: str) -> DataFrame:
    """Group by columns and aggregate."""
    return df.groupBy(*map(quote, by)).agg(*map(F.expr, _alias_expressions(aggregates)))


def observe(df: DataFrame, observation: Observation, /, **aggregates: str) -> DataFrame:
    """Attach metrics without changing the rows. ``observation.get`` blocks until the first action computes them.

    Call this after the last shuffle: an earlier stage double-counts if it is recomputed after executor loss.
    """
    return df.observe(observation, *map(F.expr, _alias_expressions(aggregates)))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_literal_df(
    spark: SparkSession, schema: Schema, rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the query plan as literals."""
    records = array(f"struct({', '.join(map(literal, row))})" for row in rows)
    return spark.sql(
        f"SELECT inline(CAST({records} AS array<struct<{to_ddl(schema)}>>))"
    )


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    excluded = set(exclude)
    fields = (field for field in df.schema if isinstance(field.dataType, NumericType))
    return [field.name for field in fields if field.name not in excluded]


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], *keep_cols: str
) -> DataFrame:
    """Unpivot columns to long format, with a zero-based ``column_no`` and ``value`` as a double.

    An index is cheaper to hash, shuffle and sort than a name; :func:`column_name_expr` restores the name.
    """
    values = array(to_number(quote(column)) for column in columns)
    return break_codegen_stage(df).selectExpr(
        *map(quote, keep_cols), f"posexplode({values}) AS (column_no, value)"
    )


def unpivot_values(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    *keep_cols: str,
) -> DataFrame:
    """Unpivot numeric columns like :func:`unpivot_numeric`, followed by categorical columns into ``category``."""
    values = array(
        [
            *(to_number(quote(name)) for name in numeric_cols),
            *["double(NULL)"] * len(categorical_cols),
        ]
    )
    categories = f"CAST({array(f'string({quote(name)})' for name in categorical_cols)} AS array<string>)"
    unpivoted = break_codegen_stage(df).selectExpr(
        *map(quote, keep_cols),
        f"{categories} AS category",
        f"posexplode({values}) AS (column_no, value)",
    )
    return derive(unpivoted, category=f"get(category, column_no - {len(numeric_cols)})")


def column_name_expr(columns: Sequence[str]) -> str:
    """Return SQL that maps ``column_no`` in an unpivoted DataFrame back to the column name."""
    return f"{literal(list(columns))}[column_no]"


def with_placeholder_rows(unpivoted: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a row of nulls per ``column_no``, so that columns without values still form a group."""
    placeholders = create_literal_df(
        unpivoted.sparkSession, {"column_no": "int"}, zip(range(len(columns)))
    )
    return union_by_name([unpivoted, placeholders])
