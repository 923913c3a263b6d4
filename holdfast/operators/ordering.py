"""Exact ranks and running totals over a whole table.

A plain window would sort each group in one task. Here rows are range-partitioned, each partition
is processed by its own task, and only per-partition summaries are exchanged. Spark picks the range
boundaries from a random sample, so the partitioned data is checkpointed before it is reused.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.sql import literal, quote, quote_all
from holdfast.operators.frames import derive, project, summarize
from holdfast.scratch import checkpoint

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 2**33


def _start_offsets(sizes: Mapping) -> dict:
    sorted_keys = sorted(sizes)
    return dict(
        zip(sorted_keys, accumulate((sizes[key] for key in sorted_keys), initial=0))
    )


def global_rank(
    df: DataFrame, order_by: Sequence[str], within: str | None = None
) -> DataFrame:
    """Add ``rank`` (1 to n in ascending order) and ``rank_count`` (n).

    ``order_by`` must have no ties. ``within`` names a non-null column with a small, fixed set of
    values, such as a metric index; each of its groups is then ranked separately.
    """
    group_expr = quote(within) if within else "0"
    sort_columns = [
        quote(name) for name in ([within, *order_by] if within else order_by)
    ]
    partitioned = checkpoint(
        derive(
            df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns),
            _range="spark_partition_id()",
            _place=f"monotonically_increasing_id() % {_IDS_PER_PARTITION}",
            _group=group_expr,
        )
    )
    partition_sizes = Counter()
    group_sizes = Counter()
    for partition_id, group_value, row_count in (
        partitioned.groupBy("_range", "_group").count().collect()
    ):
        partition_sizes[partition_id] += row_count
        group_sizes[group_value] += row_count
    if not partition_sizes:
        return project(partitioned, *df.columns, rank="0L", rank_count="0L")

    partition_offsets = accumulate(
        (partition_sizes[i] for i in range(max(partition_sizes))), initial=0
    )
    rows_before = f"{literal(partition_offsets)}[_range] + _place - {literal(_start_offsets(group_sizes))}[_group]"
    return project(
        partitioned,
        *df.columns,
        rank=f"{rows_before} + 1",
        rank_count=f"bigint({literal(group_sizes)}[_group])",
    )


class Scan(NamedTuple):
    """A window function split into a step within each range partition and a step across partitions.

    In the templates, ``{window}`` is the window specification, ``{summary}`` the result of
    ``per_range``, and ``{carried}`` the result of ``across_ranges``, which is null for a group
    contained in a single partition.
    """

    per_range: str
    across_ranges: str
    result: str


_OVER_RUNNING = "OVER ({window} ROWS UNBOUNDED PRECEDING)"
_OVER_PRECEDING = "OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_OVER_ALL_ROWS = (
    "OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
)


def running_sum(value: str) -> Scan:
    """Build a scan for the cumulative sum up to and including each row."""
    local_sum = f"coalesce(sum({value}) {_OVER_RUNNING}, 0)"
    return Scan(
        f"sum({value})",
        f"sum({{summary}}) {_OVER_PRECEDING}",
        f"{local_sum} + coalesce({{carried}}, 0)",
    )


def last_non_null(value: str, position: str) -> Scan:
    """Build a scan that forward-fills ``value``; ``position`` must increase over rows with a non-null value."""
    return Scan(
        f"max_by({value}, IF({value} IS NULL, NULL, {position}))",
        f"last({{summary}}, true) {_OVER_PRECEDING}",
        f"coalesce(last({value}, true) {_OVER_RUNNING}, {{carried}})",
    )


def group_sum(value: str) -> Scan:
    """Build a scan that returns the group total on every row."""
    return Scan(
        f"sum({value})",
        f"sum({{summary}}) {_OVER_ALL_ROWS}",
        f"coalesce({{carried}}, sum({value}) {_OVER_ALL_ROWS})",
    )


def successor(order_column: str) -> Scan:
    """Build a scan for the next row's value (``lead``) of the sort column."""
    return Scan(
        f"min({order_column})",
        "lead({summary}) OVER ({window})",
        f"coalesce(lead({order_column}) OVER ({{window}}), {{carried}})",
    )


def scan(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], /, **scans: Scan
) -> DataFrame:
    """Add window columns per ``by`` group, sorted ascending by ``order_by``, for groups of any size."""
    partitioned = checkpoint(
        derive(
            df.repartitionByRange(*map(quote, [*by, *order_by])),
            _range="spark_partition_id()",
        )
    )
    num_partitions = partitioned.rdd.getNumPartitions()
    if num_partitions > 1:
        partitioned = _with_range_carryover(partitioned, by, scans).repartitionById(
            num_partitions, "_range"
        )
    else:
        # Adaptive query execution found the data small enough for a single partition.
        partitioned = derive(
            partitioned.coalesce(1), **{f"_carried_{name}": "NULL" for name in scans}
        )
    window = f"PARTITION BY {quote_all(['_range', *by])} ORDER BY {quote_all(order_by)}"
    result_exprs = {
        name: spec.result.format(window=window, carried=quote(f"_carried_{name}"))
        for name, spec in scans.items()
    }
    return project(partitioned, *df.columns, **result_exprs)


def _with_range_carryover(
    partitioned: DataFrame, by: Sequence[str], scans: Mapping[str, Scan]
) -> DataFrame:
    """Join each row to its group's carryover values from the other range partitions."""
    group_keys = ["_range", *by]
    window = (f"PARTITION BY {quote_all(by)} " if by else "") + "ORDER BY _range"
    carryover = project(
        summarize(
            partitioned,
            group_keys,
            **{name: spec.per_range for name, spec in scans.items()},
        ),
        _ranges=f"count(*) {_OVER_ALL_ROWS}".format(window=window),
        **{f"_of_{name}": quote(name) for name in group_keys},
        **{
            f"_carried_{name}": spec.across_ranges.format(
                window=window, summary=quote(name)
            )
            for name, spec in scans.items()
        },
    )
    # Only the first and last group in a partition can span other partitions, so the broadcast
    # holds at most two rows per partition.
    carryover = F.broadcast(carryover.filter("_ranges > 1"))
    join_condition = " AND ".join(
        f"{quote(name)} <=> {quote(f'_of_{name}')}" for name in group_keys
    )
    return partitioned.join(carryover, F.expr(join_condition), "left")


def rank_report(report: DataFrame, rank_column: str, order_by: str) -> DataFrame:
    """Add a 1-based row number to an aggregated report with one row per segment, cluster or label."""
    return derive(report, **{rank_column: f"row_number() OVER (ORDER BY {order_by})"})


def top_per_group(
    df: DataFrame, group_column: str, order_by: str, limit: int, rank_column: str
) -> DataFrame:
    """Return the top ``limit`` rows of each group, numbered from 1.

    Spark applies the limit to every input partition before the shuffle (``WindowGroupLimit``), so a
    large group is never shuffled to a single task in full.
    """
    row_number = (
        f"row_number() OVER (PARTITION BY {quote(group_column)} ORDER BY {order_by})"
    )
    return derive(df, **{rank_column: row_number}).filter(
        f"{quote(rank_column)} <= {limit}"
    )
