"""Near-duplicate detection with SimHash (Charikar, 2002) and bit-sliced Hamming distance.

Only distinct fingerprints are compared, so exact duplicates add no comparisons. Fingerprint bits are
split into ``radius + 2`` blocks. Two fingerprints within the radius agree on at least two whole
blocks, so they share the bucket for that block pair (Manku, Jain and Das Sarma, 2007) and there are
no false negatives. Oversized buckets are split into tiles to spread them across tasks, and each task
emits a spanning forest instead of all matching pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched, combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from xxhash import xxh64_intdigest

from holdfast.functions.sql import array
from holdfast.llm.frames import map_texts, unnest_columns, nest_columns
from holdfast.operators.components import find_component_roots, contract_edges
from holdfast.operators.frames import union_by_name, derive, project, summarize
from holdfast.operators.joins import join_lookup, join_salted
from holdfast.scratch import checkpoint

SHINGLE_WORDS = 3
RADIUS = 3
TILE_ROWS = 4096

_BITS = 64
_LANES = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16 - 1
_PLANES_BETWEEN_CHECKS = 8
_ALL_LANES_MASK = np.uint64(2**_LANES - 1)

# Sorts by id with nulls last. The text hash distinguishes rows with null or duplicate ids.
_DEDUP_SORT_KEY = "struct(doc_id IS NULL AS unnamed, doc_id, xxhash64(text) AS digest)"


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash fingerprint as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingle hashes. Words are split on ASCII
    whitespace, and only A-Z is lowercased. A text shorter than ``shingle_words`` forms a single
    shingle, and a text without words has the fingerprint 0.
    """
    words = text.encode().lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    bit_counts = np.zeros(_BITS, np.int64)
    for hashes in batched(
        map(xxh64_intdigest, shingles, repeat(_SEED)), _SHINGLE_BATCH_SIZE
    ):
        bit_counts += (
            np.unpackbits(np.array(hashes, "<u8").view(np.uint8))
            .reshape(-1, _BITS)
            .sum(0, np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1), "little", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    radius: int = RADIUS,
    shingle_words: int = SHINGLE_WORDS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each document.

    Documents are connected if their fingerprints differ in at most ``radius`` bits, and
    ``component_id`` is the smallest id in the connected component. Null text is treated as empty, so
    all texts without words form one group. Duplicate rows are preserved. Null ids are ignored when
    choosing ``component_id``, so it is null only if all ids in the group are null. Other columns are
    ignored, and empty input produces no rows.
    """
    fingerprints_df = checkpoint(docs.select("doc_id", _fingerprints(shingle_words)))
    representatives_df = _find_group_representatives(
        fingerprints_df, "doc_id", radius, tile_rows
    )
    return project(
        join_salted(fingerprints_df, representatives_df, ["fingerprint"]),
        "doc_id",
        "fingerprint",
        component_id="first",
    )


def drop_near_duplicates(
    docs: DataFrame,
    radius: int = RADIUS,
    shingle_words: int = SHINGLE_WORDS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Keep only the row with the smallest id in each group from :func:`find_near_duplicate_groups`.

    Null ids sort last, ties are broken by text hash, and among exact duplicates an arbitrary row is
    kept. All input columns are preserved, regardless of their names.
    """
    members_df = derive(project(docs, "doc_id", "text"), member=_DEDUP_SORT_KEY)
    fingerprints_df = checkpoint(
        members_df.select("member", _fingerprints(shingle_words))
    )
    counts_df = summarize(
        fingerprints_df, ["fingerprint", "member"], repeats="count(*)"
    )
    joined_df = join_salted(
        counts_df,
        _find_group_representatives(fingerprints_df, "member", radius, tile_rows),
        ["fingerprint"],
    )
    duplicates_df = checkpoint(
        project(
            joined_df.filter("member != first OR repeats > 1"),
            "member",
            stays="member = first",
        )
    )
    duplicate_key_count, retained_key_count = summarize(
        duplicates_df, listed="count(*)", repeated="count_if(stays)"
    ).first()

    nested_df = nest_columns(docs, member=_DEDUP_SORT_KEY)
    deduped_df = join_lookup(
        nested_df, duplicates_df, ["member"], duplicate_key_count, "anti"
    )
    if retained_key_count:
        exact_duplicates_df = join_lookup(
            nested_df,
            duplicates_df.filter("stays"),
            ["member"],
            retained_key_count,
            "semi",
        )
        deduped_df = union_by_name(
            [deduped_df, exact_duplicates_df.dropDuplicates(["member"])]
        )
    return unnest_columns(deduped_df)


def _fingerprints(shingle_words: int) -> Column:
    return map_texts(
        partial(simhash, shingle_words=shingle_words), "bigint", "text"
    ).alias("fingerprint")


def _find_group_representatives(
    fingerprints_df: DataFrame, member_column: str, radius: int, tile_rows: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to the smallest member of its group, as ``first``."""
    distinct_df = checkpoint(
        summarize(fingerprints_df, ["fingerprint"], first=f"min({member_column})")
    )
    tiles_df = (
        _tiles(distinct_df, radius, tile_rows)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    roots_df = find_component_roots(
        tiles_df.mapInArrow(partial(_link_tiles, radius), "a bigint, b bigint")
    )
    components_df = distinct_df.join(
        project(roots_df, "leader", fingerprint="node"), "fingerprint", "left"
    )
    components_df = checkpoint(
        derive(components_df, leader="coalesce(leader, fingerprint)")
    )
    representatives_df = summarize(components_df, ["leader"], first="min(first)")
    return project(
        join_salted(components_df.drop("first"), representatives_df, ["leader"]),
        "fingerprint",
        "first",
    )


def _tiles(distinct_df: DataFrame, radius: int, tile_rows: int) -> DataFrame:
    """Return ``tile`` and ``fingerprint`` rows such that any two fingerprints within ``radius`` share a tile."""
    num_blocks = radius + 2
    masks = [
        sum(1 << bit for bit in range(_BITS) if bit % num_blocks in pair)
        for pair in combinations(range(num_blocks), 2)
    ]
    signed_masks = np.array(masks, np.uint64).view(np.int64).tolist()
    buckets_expr = array(
        f"xxhash64({i}, fingerprint & {mask}L)" for i, mask in enumerate(signed_masks)
    )
    entries_df = project(distinct_df, "fingerprint", bucket=f"explode({buckets_expr})")

    # Hash each oversized bucket into parts of half a tile. Every pair of parts forms one tile.
    part_counts_df = summarize(
        entries_df, ["bucket"], parts=f"int(ceil(2 * count(*) / {tile_rows}))"
    )
    oversized_df = checkpoint(part_counts_df.filter("parts > 2"))
    assigned_df = join_lookup(
        entries_df, oversized_df, ["bucket"], oversized_df.count(), "left"
    )
    assigned_df = derive(assigned_df, part="int(pmod(xxhash64(fingerprint), parts))")
    assigned_df = derive(
        assigned_df, other="explode_outer(array_remove(sequence(0, parts - 1), part))"
    )
    return project(
        assigned_df,
        "fingerprint",
        tile="xxhash64(bucket, least(part, other), greatest(part, other))",
    )


def _link_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tiles, fingerprints = np.zeros((2, 0), np.int64)
    for batch in batches:
        # Carry over the previous batch's last tile, since a tile can span batches.
        in_last_tile = tiles == tiles[-1:]
        tiles = np.concatenate([tiles[in_last_tile], batch["tile"].to_numpy()])
        fingerprints = np.concatenate(
            [fingerprints[in_last_tile], batch["fingerprint"].to_numpy()]
        )
        probes = np.arange(in_last_tile.sum(), len(tiles))
        probe_idx, match_idx = find_near_pairs(
            fingerprints.view(np.uint64),
            probes,
            np.searchsorted(tiles, tiles[probes]),
            radius,
        )
        nodes, roots = contract_edges(fingerprints[probe_idx], fingerprints[match_idx])
        yield pa.record_batch(
            [nodes[nodes != roots], roots[nodes != roots]], ["a", "b"]
        )


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: lane i of ``planes[bit, block]`` is that bit of fingerprint ``64 * block + i``."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _LANES)).astype("<u8")
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, _BITS)
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def find_near_pairs(
    fingerprints: np.ndarray, probes: np.ndarray, starts: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with ``fingerprints[start:probe]`` and return the indices of pairs within ``radius``.

    Each probe is compared with 64 fingerprints at once, one per lane of a machine word. Hamming
    distances accumulate in a bit-sliced counter, with one word per binary digit. The counter is biased
    to overflow exactly when the distance exceeds the radius, which deactivates that lane. Blocks with
    no active lanes are pruned.
    """
    planes = to_bit_planes(fingerprints)
    block_counts = np.where(
        starts < probes, (probes - 1) // _LANES - starts // _LANES + 1, 0
    )
    probe, start = np.repeat(probes, block_counts), np.repeat(starts, block_counts)
    block = (
        start // _LANES
        + np.arange(len(probe))
        - np.repeat(np.cumsum(block_counts) - block_counts, block_counts)
    )
    lanes_before = start - block * _LANES
    lanes_after = (block + 1) * _LANES - probe
    active_mask = _ALL_LANES_MASK << lanes_before.clip(0).astype(
        np.uint64
    ) & _ALL_LANES_MASK >> lanes_after.clip(0).astype(np.uint64)

    counter_width = max(radius.bit_length(), 1)
    bias = 2**counter_width - 1 - radius
    counter_bits = [
        np.full(len(probe), _ALL_LANES_MASK if bias >> i & 1 else 0, np.uint64)
        for i in range(counter_width)
    ]
    for first_plane in range(0, _BITS, _PLANES_BETWEEN_CHECKS):
        probe_fingerprints = fingerprints[probe]
        for plane in range(first_plane, first_plane + _PLANES_BETWEEN_CHECKS, 2):
            a, b = (
                planes[bit, block] ^ (probe_fingerprints >> bit & 1) * _ALL_LANES_MASK
                for bit in (plane, plane + 1)
            )
            # Add two planes to the lowest counter bit with a carry-save adder, then propagate the single carry.
            partial_sum = a ^ b
            counter_bits[0], carry = (
                counter_bits[0] ^ partial_sum,
                a & b | counter_bits[0] & partial_sum,
            )
            for i in range(1, counter_width):
                counter_bits[i], carry = (
                    counter_bits[i] ^ carry,
                    counter_bits[i] & carry,
                )
            active_mask &= ~carry
        active_idx = np.flatnonzero(active_mask)
        probe, block, active_mask, *counter_bits = (
            values[active_idx] for values in (probe, block, active_mask, *counter_bits)
        )

    lanes = np.unpackbits(
        active_mask.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, _LANES)
    row_idx, lane = np.nonzero(lanes)
    return probe[row_idx], block[row_idx] * _LANES + lane
