"""Pack documents into token sequences using hierarchical best-fit bin packing.

Only documents longer than a sequence are split (Ding et al., ICML 2024). Each task packs its pieces
locally with best-fit decreasing. Nearly full bins are finalized. Underfull bins go through a tree
of best-fit merges that treats each bin as a single item. The merges shuffle only bin IDs and
loads, and pieces in finalized bins are never joined or shuffled.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.frames import (
    map_arrow_batches,
    materialize,
    unnest_columns,
    nest_columns,
)
from holdfast.llm.tokens import ID_BYTES, Encoder, pack_ids
from holdfast.operators.frames import union_by_name, derive, project, summarize
from holdfast.operators.joins import join_lookup
from holdfast.scratch import checkpoint

SEQUENCE_LENGTH = 2048

_FAN_IN = 16
_BINS_PER_TASK = 2**33
_PIECES_SCHEMA = "array<struct<start: bigint, ids: binary>>"
_MERGED_BINS_SCHEMA = (
    "bin bigint, target bigint, shift bigint, load bigint, climbs boolean"
)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize documents, append ``eos_id``, and split any that exceed the sequence length.

    Returns one row per piece: ``doc_id``, zero-based ``piece``, ``start`` offset in the document,
    ``length``, and ``token_ids`` as little-endian unsigned 32-bit integers. Only a document's first
    piece can be shorter than ``capacity``. Null or empty text yields just the EOS token. Null
    document IDs are preserved, and duplicate rows each produce their own pieces. The tokenizer
    file is read on the driver.
    """
    encoder = Encoder.from_file(tokenizer_file)
    eos_bytes = pack_ids([eos_id])
    capacity_bytes = capacity * ID_BYTES

    def split_document(encoded: pa.Scalar) -> list[tuple[int, bytes]]:
        ids = encoded.as_py() + eos_bytes
        starts = [
            0,
            *range(
                len(ids) % capacity_bytes or capacity_bytes, len(ids), capacity_bytes
            ),
        ]
        return [
            (start // ID_BYTES, ids[start:stop])
            for start, stop in zip(starts, [*starts[1:], len(ids)])
        ]

    pieces_col = map_arrow_batches(
        lambda texts: map(split_document, encoder.encode(texts)), _PIECES_SCHEMA, "text"
    )
    return project(
        docs.select("doc_id", F.posexplode_outer(pieces_col).alias("piece", "cut")),
        "doc_id",
        "piece",
        start="cut.start",
        length=f"octet_length(cut.ids) div {ID_BYTES}",
        token_ids="cut.ids",
    )


def pack(
    pieces_df: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    fill_threshold: float = 0.99,
    merge_width: int = 50_000,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` columns. Each row's ``length`` must be between 1 and ``capacity``.

    Rows within a sequence are contiguous from offset 0. A bin is finalized once its fill ratio
    reaches ``fill_threshold``. Each merge group contains about ``merge_width`` bins. Every row is
    packed, including duplicates. Sequence assignments depend on the input partitioning.
    """
    nested_df = nest_columns(pieces_df, length="bigint(length)")
    schema = project(
        nested_df, "row", bin="length", offset="length", load="length"
    ).schema.toNullable()
    packed_df = materialize(
        nested_df.mapInArrow(partial(_pack_partition, capacity), schema)
    )

    load_threshold = math.ceil(capacity * fill_threshold)
    finalized_df = packed_df.filter(f"load >= {load_threshold}")
    underfull_df = packed_df.filter(f"load < {load_threshold}")
    mapping_df = _merge_bins(
        project(underfull_df.filter("offset = 0"), "bin", "load"),
        capacity,
        load_threshold,
        merge_width,
    )
    remapped_df = join_lookup(
        underfull_df, mapping_df, ["bin"], mapping_df.count(), "left"
    )
    return unnest_columns(
        union_by_name([finalized_df, remapped_df]),
        sequence_id="coalesce(target, bin)",
        offset="offset + coalesce(shift, 0)",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence, with ``length``, ``token_ids``, ``doc_ids`` and ``offsets``."""
    parts_expr = "array_sort(collect_list(struct(offset, doc_id, token_ids)))"
    return project(
        summarize(packed_df, ["sequence_id"], length="sum(length)", parts=parts_expr),
        "sequence_id",
        "length",
        token_ids="aggregate(parts.token_ids, binary(''), (ids, more) -> concat(ids, more))",
        doc_ids="parts.doc_id",
        offsets="parts.offset",
    )


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign each item, largest first, to the fullest bin with enough remaining capacity.

    Returns each item's bin ID (the index of the bin's first item), its offset in that bin, and the
    bin's final load.
    """
    bin_ids, offsets = np.zeros((2, len(sizes)), np.int64)
    open_bins: list[tuple[int, int]] = []
    order = np.argsort(-sizes, kind="stable")
    for item_idx, size in zip(order.tolist(), sizes[order].tolist()):
        best_fit_idx = bisect_left(open_bins, (size, 0))
        free_space, bin_id = (
            open_bins.pop(best_fit_idx)
            if best_fit_idx < len(open_bins)
            else (capacity, item_idx)
        )
        bin_ids[item_idx], offsets[item_idx] = bin_id, capacity - free_space
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return bin_ids, offsets, np.bincount(bin_ids, sizes).astype(np.int64)[bin_ids]


def _pack_partition(
    capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    base_bin_id = TaskContext.get().partitionId() * _BINS_PER_TASK
    for batch in batches:
        lengths = batch["length"].fill_null(0).to_numpy()
        if ((lengths < 1) | (lengths > capacity)).any():
            raise ValueError(f"Every piece needs a length from 1 to {capacity}")
        bin_ids, offsets, loads = best_fit_decreasing(lengths, capacity)
        yield pa.record_batch(
            [batch["row"], base_bin_id + bin_ids, offsets, loads],
            ["row", "bin", "offset", "load"],
        )
        base_bin_id += len(lengths)


def _merge_bins(
    bins_df: DataFrame, capacity: int, load_threshold: int, width: int
) -> DataFrame:
    """Recursively merge bins, mapping each reassigned ``bin`` to its ``target`` bin and offset ``shift``."""

    def merge_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("bin")
        bin_ids = group["bin"].to_numpy()
        target_indices, shifts, loads = best_fit_decreasing(
            group["load"].to_numpy(), capacity
        )
        # Best fit leaves at most one bin half empty, so few can merge further.
        # Promote only the least-filled bins to the next level.
        underfull_indices = np.flatnonzero((shifts == 0) & (loads < load_threshold))
        is_promoted = np.zeros(len(bin_ids), bool)
        is_promoted[
            underfull_indices[
                np.argsort(loads[underfull_indices], kind="stable")[
                    : max(width // _FAN_IN, 1)
                ]
            ]
        ] = True
        return pa.table(
            {
                "bin": bin_ids,
                "target": bin_ids[target_indices],
                "shift": shifts,
                "load": loads,
                "climbs": is_promoted,
            }
        )

    num_groups = max(-(-bins_df.count() // max(width, 2)), 1)
    grouped_bins = derive(bins_df, group=f"pmod(xxhash64(bin), {num_groups})").groupBy(
        "group"
    )
    merged_df = checkpoint(grouped_bins.applyInArrow(merge_group, _MERGED_BINS_SCHEMA))
    mapping_df = project(merged_df.filter("bin != target"), "bin", "target", "shift")
    if num_groups == 1:
        return mapping_df
    next_mapping_df = _merge_bins(
        project(merged_df.filter("climbs"), "bin", "load"),
        capacity,
        load_threshold,
        width,
    )
    target_lookup_df = project(
        next_mapping_df, last_target="target", further="shift", target="bin"
    )
    resolved_df = project(
        mapping_df.join(target_lookup_df, "target", "left"),
        "bin",
        target="coalesce(last_target, target)",
        shift="shift + coalesce(further, 0)",
    )
    return checkpoint(union_by_name([resolved_df, next_mapping_df]))
