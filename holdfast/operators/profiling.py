"""Descriptive statistics for table profiling."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.sql import literal, quote, struct
from holdfast.operators.frames import (
    break_codegen_stage,
    explode_records,
    column_name_expr,
    project,
    unpivot_numeric,
    summarize,
    with_placeholder_rows,
)
from holdfast.operators.joins import join_lookup
from holdfast.operators.ordering import rank_report
from holdfast.operators.quantiles import empirical_distributions, interpolated_quantile
from holdfast.schemas import KEY, LABEL
from holdfast.scratch import checkpoint

# Whiskers extend at most this many interquartile ranges beyond the box.
WHISKER_IQR_MULTIPLIER = 1.5

SKETCHED_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def preview(df: DataFrame, num_rows: int = 5, key: str = KEY) -> DataFrame:
    """Return the first ``num_rows`` rows ordered by ``key``."""
    return df.orderBy(key).limit(num_rows)


def table_summary(df: DataFrame) -> DataFrame:
    """Return each column's ordinal position, data type and count of non-null, non-NaN values."""
    dtypes = df.dtypes
    count_exprs, records = {}, []
    for ordinal, (name, data_type) in enumerate(dtypes, start=1):
        value = (
            f"nanvl({quote(name)}, NULL)"
            if data_type in ("float", "double")
            else quote(name)
        )
        count_exprs[f"filled_{ordinal}"] = f"count({value})"
        records.append(
            struct(
                column_name=literal(name),
                ordinal=literal(ordinal),
                data_type=literal(data_type),
                non_null_count=f"filled_{ordinal}",
                row_count="row_count",
                column_count=literal(len(dtypes)),
            )
        )
    return explode_records(summarize(df, row_count="count(*)", **count_exprs), records)


def control_totals(df: DataFrame) -> DataFrame:
    """Compute exact per-column control totals for reconciling a loaded table with its source.

    ``value_sum`` is the sum of numeric values or of string lengths. Distinct values are counted with
    a shuffled group-by rather than a set per column.
    """
    names, types = zip(*df.dtypes)

    def build_record(column_no: int) -> str:
        target_type = (
            types[column_no] if types[column_no] in ("bigint", "double") else "string"
        )
        typed_fields = {
            f"as_{field_type}": f"CAST({quote(names[column_no]) if field_type == target_type else 'NULL'} AS {field_type})"
            for field_type in ("bigint", "double", "string")
        }
        return struct(column_no=str(column_no), **typed_fields)

    unpivoted = explode_records(
        break_codegen_stage(df), map(build_record, range(len(names)))
    )
    value_counts = summarize(unpivoted, unpivoted.columns, occurrences="count(*)")
    value_or_length = "coalesce(as_double, as_bigint, length(as_string))"
    totals = summarize(
        with_placeholder_rows(value_counts, names),
        ["column_no"],
        column_name=column_name_expr(names),
        data_type=column_name_expr(types),
        row_count="coalesce(sum(occurrences), 0)",
        non_null_count=f"sum(IF({value_or_length} IS NULL, 0, occurrences))",
        distinct_count=f"count({value_or_length})",
        value_sum=f"coalesce(sum({value_or_length} * occurrences), 0)",
    )
    return totals.drop("column_no")


def box_stats(df: DataFrame, columns: Sequence[str], by: str = LABEL) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts for each column per non-null group."""
    group_keys = ["column_no", by]
    distributions = empirical_distributions(df.dropna(subset=[by]), columns, [by])
    quartile_exprs = {f"q{i}": interpolated_quantile(Fraction(i, 4)) for i in (1, 2, 3)}
    quartiles = checkpoint(
        summarize(distributions, group_keys, value_count="max(total)", **quartile_exprs)
    )

    max_whisker_length = f"{literal(WHISKER_IQR_MULTIPLIER)} * (q3 - q1)"
    is_inlier = (
        f"value >= q1 - {max_whisker_length} AND value <= q3 + {max_whisker_length}"
    )
    whiskers = summarize(
        join_lookup(
            project(distributions, *group_keys, "value", "weight"),
            quartiles,
            group_keys,
            quartiles.count(),
        ),
        quartiles.columns,
        lower_whisker=f"min(IF({is_inlier}, value, NULL))",
        upper_whisker=f"max(IF({is_inlier}, value, NULL))",
        outlier_count=f"sum(IF({is_inlier}, 0, weight))",
    )
    return whiskers.selectExpr(
        f"{column_name_expr(columns)} AS feature", "* EXCEPT (column_no)"
    )


def approximate_profile(
    df: DataFrame, columns: Sequence[str], accuracy: int = 2_000
) -> DataFrame:
    """Compute each column's exact count, range and mean, plus approximate quantiles and distinct counts.

    Runs in one pass and shuffles only sketches. Quantiles have a relative rank error of at most
    ``1 / accuracy``; distinct counts have a standard error below 1%.
    """
    approx_quantiles = (
        f"percentile_approx(value, {literal(SKETCHED_QUANTILES.values())}, {accuracy})"
    )
    profile = summarize(
        with_placeholder_rows(unpivot_numeric(df, columns), columns),
        ["column_no"],
        value_count="count(value)",
        min_value="min(value)",
        max_value="max(value)",
        mean_value="avg(value)",
        **{
            name: f"{approx_quantiles}[{i}]"
            for i, name in enumerate(SKETCHED_QUANTILES)
        },
        distinct_estimate="hll_sketch_estimate(hll_sketch_agg(nvl2(value, xxhash64(value), NULL), 14))",
    )
    return profile.selectExpr(
        f"{column_name_expr(columns)} AS feature", "* EXCEPT (column_no)"
    )


def top_values(
    df: DataFrame, column: str, limit: int = 3, **aggregates: str
) -> DataFrame:
    """Return the most frequent non-null values with rank, count and share. Ties go to the smaller value."""
    value_counts = summarize(
        df.dropna(subset=[column]), [column], use_count="count(*)", **aggregates
    )
    non_null_count = summarize(df, uses=f"count({quote(column)})").scalar()
    top_counts = value_counts.orderBy(F.desc("use_count"), column).limit(limit)
    ranked = rank_report(top_counts, "use_rank", f"use_count DESC, {quote(column)}")
    shares = ranked.withColumn("use_share", F.col("use_count") / non_null_count)
    return project(shares, "use_rank", column, "use_count", "use_share", *aggregates)
