"""Mix sources to target weights using systematic sampling (Madow, 1949) in pure Spark SQL.

For each source, compute the cumulative sum of its documents' expected copy counts, starting from
a random offset. A document is emitted once for each integer the sum crosses in its interval.
Documents are sorted by size, so the sample preserves the source's size distribution and deviates
from its target by less than the size of the largest document.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from holdfast.functions.sql import case_when, literal, quote_all
from holdfast.llm.frames import unnest_columns, nest_columns
from holdfast.operators.frames import derive, project, summarize
from holdfast.operators.ordering import global_rank
from holdfast.scratch import checkpoint

WORD_COUNT = f"bigint(coalesce(regexp_count(text, {literal(r'[^\x20\x09-\x0D]+')}), 0))"

# Either a mapping from source name to weight (unlisted sources get 0), or a sequence of weights
# cycled over the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]

# Expected copy counts are fixed-point multiples of 1 / _UNITS_PER_COPY, so sums are exact in any order.
_UNITS_PER_COPY = 2**24


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.5,
    max_repeats: float = 2.0,
    seed: int = 42,
) -> DataFrame:
    """Emit each document unchanged as many times as :func:`plan_mix` specifies, using word count as its size."""
    nested_df = nest_columns(
        docs, source="source", size=WORD_COUNT, identity="xxhash64(doc_id, text)"
    )
    plan_df = plan_mix(nested_df, weights, volume, max_repeats, seed, key=["identity"])
    return unnest_columns(
        project(plan_df, "row", copy="explode(array_repeat(0, copies))")
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.5,
    max_repeats: float = 2.0,
    seed: int = 42,
    key: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to a DataFrame with ``source`` and ``size`` columns.

    Targets come from :func:`source_targets`. A null source is treated as its own source, and a null
    size as 0. Rows of size 0 are also sampled, unless their source's total size is 0. Ties in size
    are broken by a seeded hash of ``key``, so results are deterministic regardless of partitioning.
    Duplicate rows are sampled as separate documents. Existing output columns are overwritten, and
    empty input returns an empty DataFrame. ``docs`` is read twice and shuffled once.
    """
    # Compute the prefix sum hierarchically: group each source by size, then slice each group by hash.
    # This avoids skew, since no task receives an entire source or an entire group of duplicates.
    num_slices = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hash_expr = f"xxhash64({seed}, {quote_all(key)})"
    nested_df = nest_columns(
        docs, line="struct(source)", size="bigint(coalesce(size, 0))", draw=hash_expr
    )
    nested_df = derive(
        nested_df, slice=f"shiftright(shiftright(draw, 32) * {num_slices}, 32)"
    )
    slices_df = checkpoint(
        summarize(nested_df, ["line", "size", "slice"], members="count(*)")
    )
    sizes_df = summarize(slices_df, ["line", "size"], members="sum(members)")

    sources_df = project(
        summarize(sizes_df, ["line"], source_size="sum(size * members)"),
        "source_size",
        source="line.source",
    )
    targets_df = project(
        source_targets(sources_df, weights, volume, max_repeats),
        "source_size",
        "target",
        line="struct(source)",
        expected=f"bigint(round(coalesce(try_divide(target, source_size), 0) * {_UNITS_PER_COPY}))",
        before=f"pmod(xxhash64({seed}, source), {_UNITS_PER_COPY})",
    )
    sizes_df = _add_part_offsets(
        sizes_df.join(targets_df, "line"), ["line"], "size"
    ).drop("members")
    slices_df = _add_part_offsets(
        slices_df.join(sizes_df, ["line", "size"]), ["line", "size"], "slice"
    ).drop("members")
    slice_keys = ["line", "size", "slice"]
    nested_df = _add_part_offsets(
        derive(nested_df.join(slices_df, slice_keys), members="1"), slice_keys, "draw"
    )
    copies_expr = (
        f"int((before + expected) div {_UNITS_PER_COPY} - before div {_UNITS_PER_COPY})"
    )
    return unnest_columns(
        nested_df, source_size="source_size", target="target", copies=copies_expr
    )


def _add_part_offsets(
    df: DataFrame, partition_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of expected copies in each window partition to the ``before`` offset."""
    window_spec = f"PARTITION BY {quote_all(partition_cols)} ORDER BY {order_col} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return derive(
        df, before=f"before + coalesce(sum(members * expected) OVER ({window_spec}), 0)"
    )


def source_targets(
    sources_df: DataFrame, weights: Weights, volume: float, max_repeats: float
) -> DataFrame:
    """Add ``weight`` and ``target`` to a DataFrame with one row per ``source`` and its ``source_size``.

    A budget of ``volume`` times the total size is allocated in proportion to weight. Each target is
    capped at ``max_repeats`` times its source's size, and the excess is redistributed by weight
    until no target exceeds its cap.
    """
    weighted_df = checkpoint(_with_weights(sources_df, weights))
    cap_expr = f"source_size * {literal(float(max_repeats))}"
    size_per_weight, num_capped = 0.0, -1
    while True:
        is_capped = f"{cap_expr} <= weight * {literal(size_per_weight)}"
        totals = summarize(
            weighted_df,
            stopped=f"count_if({is_capped})",
            size="sum(source_size)",
            stopped_size=f"sum(IF({is_capped}, source_size, 0))",
            open_weight=f"sum(IF({is_capped}, 0, weight))",
        ).first()
        if totals.stopped <= num_capped or not totals.open_weight:
            return derive(
                weighted_df,
                target=f"least({cap_expr}, weight * {literal(size_per_weight)})",
            )
        num_capped = totals.stopped
        size_per_weight = (
            volume * totals.size - max_repeats * totals.stopped_size
        ) / totals.open_weight


def _with_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            (f"source <=> {literal(source)}", float(weight))
            for source, weight in weights.items()
        ]
        return derive(sources_df, weight=case_when(cases, 0.0))
    ranked_df = global_rank(
        derive(sources_df, unnamed="source IS NULL"), ["unnamed", "source"]
    )
    return project(
        ranked_df,
        *sources_df.columns,
        weight=f"{literal(map(float, weights))}[pmod(rank - 1, {len(weights)})]",
    )
