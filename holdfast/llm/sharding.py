"""Size-bounded sharding with extendible hashing (Fagin et al., 1979), implemented in pure Spark SQL.

A bucket holds the rows that share a hash prefix. A bucket is split on the next hash bit only when it
exceeds the byte limit, so each shard keeps its id and its rows as the corpus grows, until that shard
itself overflows.

A bucket id is its hash prefix preceded by a sentinel 1 bit. The root is bucket 1, the children of
bucket b are 2b and 2b + 1, and a row's ``address`` is its bucket id at the maximum depth.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.functions.sql import quote_all
from holdfast.llm.frames import unnest_columns, nest_columns
from holdfast.operators.frames import union_by_name, derive, project, summarize
from holdfast.operators.joins import join_lookup
from holdfast.scratch import checkpoint
from holdfast.sources.tables import COMPRESSION

SHARD_BYTES = 64 * 2**20

_HASH_BITS = 62
# Each pass over the addresses aggregates at a granularity that covers this many levels of splits.
_SPLITS_PER_PASS = 4
_BUCKET_AGGREGATES = {
    "n_bytes": "sum(n_bytes)",
    "largest": "max(largest)",
    "lowest": "min(lowest)",
    "highest": "max(highest)",
}


def assign_shards(
    docs: DataFrame,
    max_bytes: int = SHARD_BYTES,
    key_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add ``n_bytes`` (the UTF-8 size of ``text``), ``shard_id`` and the shard's ``local_depth``.

    A shard id is ``s`` followed by the leading bits of the hash of ``key_columns``. A shard holds at
    most ``max_bytes``, except that a larger document gets its own shard. Rows with equal or null keys
    cannot be split by hash, so if they exceed the limit they go to overflow pages with suffixed ids.
    Null text counts as 0 bytes. Existing columns with the output names are overwritten, and empty
    input produces no shards. ``docs`` is read twice.
    """
    address_expr = f"shiftrightunsigned(xxhash64({quote_all(key_columns)}), {64 - _HASH_BITS}) | {1 << _HASH_BITS}"
    nested_df = nest_columns(
        docs, address=address_expr, n_bytes="bigint(coalesce(octet_length(text), 0))"
    )
    sizes_df = checkpoint(project(nested_df, "address", "n_bytes"))
    total_bytes = summarize(sizes_df, total="coalesce(sum(n_bytes), 0)").first().total
    slot_depth = (max(total_bytes - 1, 0) // max_bytes).bit_length()

    buckets_df = _split_buckets(sizes_df, max_bytes, slot_depth)
    slotted_df = derive(nested_df, slot=_bucket_at(slot_depth))
    assigned_df = derive(
        join_lookup(
            slotted_df,
            _build_bucket_directory(buckets_df, slot_depth),
            ["slot"],
            2**slot_depth + buckets_df.count(),
        ),
        home=f"filter(buckets, each -> each.bucket = {_bucket_at('each.depth')})[0]",
    )
    assigned_df = derive(
        assigned_df.drop("buckets"),
        shard_id="concat('s', substring(bin(home.bucket), 2))",
    )
    if not buckets_df.filter("rows_per_page IS NOT NULL").isEmpty():
        no_overflow = "home.rows_per_page IS NULL"
        assigned_df = union_by_name(
            [
                assigned_df.filter(no_overflow),
                _assign_overflow_pages(assigned_df.filter(f"NOT {no_overflow}")),
            ]
        )
    return unnest_columns(
        assigned_df, n_bytes="n_bytes", local_depth="home.depth", shard_id="shard_id"
    )


def write_shards(assigned_df: DataFrame, path: str) -> DataFrame:
    """Write one Parquet file per ``shard_id`` partition under a new ``path``, and return the written rows."""
    assigned_df.repartition("shard_id").write.parquet(
        path, partitionBy="shard_id", compression=COMPRESSION
    )
    return assigned_df.sparkSession.read.schema(assigned_df.schema).parquet(path)


def _bucket_at(depth: int | str) -> str:
    return f"shiftright(address, {_HASH_BITS} - {depth})"


def _split_buckets(
    sizes_df: DataFrame, max_bytes: int, expected_depth: int
) -> DataFrame:
    """Split oversized buckets and return each leaf ``bucket``, its ``depth`` and, if it overflows, ``rows_per_page``."""
    leaf_dfs = []
    min_depth = 0
    max_depth = expected_depth
    while True:
        max_depth = min(max_depth + _SPLITS_PER_PASS, _HASH_BITS)
        rows_df = derive(
            sizes_df,
            cell=_bucket_at(max_depth),
            largest="n_bytes",
            lowest="address",
            highest="address",
        )
        cells_df = derive(
            summarize(rows_df, ["cell"], **_BUCKET_AGGREGATES),
            depth=f"explode(sequence({min_depth}, {max_depth}))",
        )
        tree_df = summarize(
            derive(cells_df, bucket=f"shiftright(cell, {max_depth} - depth)"),
            ["bucket", "depth"],
            **_BUCKET_AGGREGATES,
        )
        parent_window = "OVER (PARTITION BY shiftright(bucket, 1))"
        parent_splits = f"sum(n_bytes) {parent_window} > {max_bytes} AND min(lowest) {parent_window} < max(highest) {parent_window}"
        tree_df = checkpoint(
            derive(
                tree_df,
                splits=f"n_bytes > {max_bytes} AND lowest < highest",
                made=f"depth = 0 OR {parent_splits}",
            )
        )
        rows_per_page = f"IF(n_bytes > greatest({max_bytes}, largest), greatest({max_bytes} div largest, 1), NULL)"
        leaf_dfs.append(
            project(
                tree_df.filter("made AND NOT splits"),
                "bucket",
                "depth",
                rows_per_page=rows_per_page,
            )
        )

        oversized_df = project(
            tree_df.filter(f"splits AND depth = {max_depth}"), cell="bucket"
        )
        if not (oversized_count := oversized_df.count()):
            return union_by_name(leaf_dfs)
        sizes_df = checkpoint(
            join_lookup(
                derive(sizes_df, cell=_bucket_at(max_depth)),
                oversized_df,
                ["cell"],
                oversized_count,
                "semi",
            )
        )
        min_depth = max_depth + 1


def _build_bucket_directory(buckets_df: DataFrame, slot_depth: int) -> DataFrame:
    """Map each directory ``slot``, a hash prefix of ``slot_depth`` bits, to its ``buckets``.

    A shallower bucket spans several slots. The few deeper buckets share a slot, so that a single
    skewed prefix does not repeatedly double the directory size.
    """
    depth_diff = f"({slot_depth} - depth)"
    slots_expr = (
        f"IF({depth_diff} < 0, array(shiftright(bucket, -{depth_diff})), "
        f"sequence(shiftleft(bucket, {depth_diff}), shiftleft(bucket + 1, {depth_diff}) - 1))"
    )
    entries_df = derive(buckets_df, slot=f"explode({slots_expr})")
    return summarize(
        entries_df,
        ["slot"],
        buckets="collect_list(struct(bucket, depth, rows_per_page))",
    )


def _assign_overflow_pages(df: DataFrame) -> DataFrame:
    """Assign overflow pages per input partition, to avoid numbering all rows of a hot key in a single task."""
    page_expr = "(row_number() OVER (PARTITION BY address, part ORDER BY row.text) - 1) div home.rows_per_page"
    return derive(
        derive(df, part="spark_partition_id()"),
        shard_id=f"concat_ws('-', shard_id, part, {page_expr})",
    )
