"""SpotSigs: document fingerprints from the content words that follow stop words (Theobald et al., SIGIR 2008).

Stop words are frequent in prose and rare in menus, lists and banners. A signature combines a stop
word, the *anchor*, with a chain of the content words that follow it, so a fingerprint captures the
prose and ignores boilerplate. Fingerprints are compared by the Jaccard similarity of their signature
sets. Sets of very different lengths cannot match, so the search is partitioned by length.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.sql import literal
from holdfast.llm.frames import map_texts, materialize, unnest_columns
from holdfast.llm.words import STOP_WORDS, chain_hashes, word_hashes
from holdfast.operators.components import find_component_roots
from holdfast.operators.frames import (
    union_by_name,
    derive,
    create_literal_df,
    project,
    summarize,
)
from holdfast.operators.joins import join_salted
from holdfast.operators.ordering import top_per_group
from holdfast.scratch import checkpoint

_COMPARISON_SCHEMA = "array<struct<fingerprint: binary, length_partition: int, likeness: double, is_match: boolean>>"
_SIGNATURE_BATCH_SIZE = 256
_PIVOT_GROWTH = 8
# Loosens each bound so that floating-point rounding cannot prune a true match.
_FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SpotSigs:
    """Signature extraction and matching.

    A chain holds ``chain_words`` words, taking every ``spacing``-th content word. Texts match if their
    Jaccard similarity is at least ``threshold``.
    """

    anchors: frozenset[str] = STOP_WORDS
    chain_words: int = 4
    spacing: int = 1
    threshold: float = 0.8

    @cached_property
    def anchor_hashes(self) -> np.ndarray:
        return np.unique(word_hashes(" ".join(self.anchors)))

    @property
    def partition_width(self) -> float:
        """Partition width on a log scale of set lengths. Matching sets fall in the same or adjacent partitions."""
        return _FLOAT_TOLERANCE - math.log(self.threshold)

    def signatures(self, text: str) -> np.ndarray:
        """Return the sorted hashes of a text's distinct signatures, ignoring case and punctuation.

        Chains are truncated at the end of the text. The start of the text also acts as an anchor, as
        does every word of a text with no anchors, so only a text without words has no signatures.
        """
        words = word_hashes(text)
        if not len(words):
            return words
        is_anchor = _contains(self.anchor_hashes, words)
        anchor_idx = (
            np.flatnonzero(is_anchor) if is_anchor.any() else np.arange(len(words))
        )
        content_words = np.concatenate(
            [words[~is_anchor], np.zeros(self.chain_words * self.spacing, np.uint64)]
        )
        chain_starts = np.concatenate([[0], np.cumsum(~is_anchor)[anchor_idx]])
        chain_heads = np.concatenate([~words[:1], words[anchor_idx]])
        hashes_by_position = [
            content_words[chain_starts + (step * self.spacing - 1)]
            for step in range(1, self.chain_words + 1)
        ]
        chains = np.sort(chain_hashes([chain_heads, *hashes_by_position]))
        return chains[np.concatenate([[True], chains[1:] != chains[:-1]])]

    def length_partition(self, signatures: np.ndarray) -> int:
        return min(
            int(math.log(max(len(signatures), 1)) / self.partition_width), 2**31 - 1
        )

    def matches(self, a: np.ndarray, b: np.ndarray) -> bool:
        if abs(self.length_partition(a) - self.length_partition(b)) > 1:
            return False
        return pruned_jaccard(a, b, self.threshold) >= self.threshold


def pruned_jaccard(a: np.ndarray, b: np.ndarray, threshold: float = 0.0) -> float:
    """Return the Jaccard similarity of two sorted sets, or 0 as soon as it cannot reach ``threshold``.

    Two empty sets have similarity 1.
    """
    smaller, larger = sorted((a, b), key=len)
    if not len(larger):
        return 1.0
    required_overlap = (
        threshold / (1 + threshold) * (len(smaller) + len(larger)) - _FLOAT_TOLERANCE
    )
    max_overlap = len(smaller)
    for start in range(0, len(smaller), _SIGNATURE_BATCH_SIZE):
        if max_overlap < required_overlap:
            break
        max_overlap -= int(
            np.count_nonzero(
                ~_contains(larger, smaller[start : start + _SIGNATURE_BATCH_SIZE])
            )
        )
    return (
        max_overlap / (len(smaller) + len(larger) - max_overlap)
        if max_overlap >= required_overlap
        else 0.0
    )


def _contains(sorted_set: np.ndarray, values: np.ndarray) -> np.ndarray:
    return sorted_set.take(sorted_set.searchsorted(values), mode="clip") == values


def compare_texts(
    df: DataFrame, columns: Sequence[str] = ("text",), matcher: SpotSigs = SpotSigs()
) -> DataFrame:
    """Fingerprint each text column and compare it with the first, adding a ``<column>_spots`` struct for each.

    The struct holds the ``fingerprint`` (sorted 8-byte signatures), its ``length_partition``, the
    exact Jaccard similarity to the first text as ``likeness``, and an ``is_match`` flag. Null text is
    treated as empty. Texts without words have an empty fingerprint and similarity 1 to each other.
    Rows are processed independently. Existing columns with the output names are overwritten, and
    empty input produces no rows.
    """

    def compare_to_first(*texts: str) -> list[tuple]:
        first, *others = map(matcher.signatures, texts)
        results = [
            (1.0, True),
            *(
                (pruned_jaccard(first, other), matcher.matches(first, other))
                for other in others
            ),
        ]
        return [
            (
                signatures.astype(">u8").tobytes(),
                matcher.length_partition(signatures),
                *result,
            )
            for signatures, result in zip([first, *others], results)
        ]

    compared_df = df.select(
        F.struct("*").alias("row"),
        map_texts(compare_to_first, _COMPARISON_SCHEMA, *columns).alias("spots"),
    )
    return unnest_columns(
        compared_df,
        **{f"{name.lower()}_spots": f"spots[{i}]" for i, name in enumerate(columns)},
    )


def cluster_matching_documents(
    docs: DataFrame, matcher: SpotSigs = SpotSigs()
) -> DataFrame:
    """Return each document's ``doc_id`` and ``class_id``, the smallest id in its connected component of matches.

    There are no false negatives. Null text is treated as empty, and all texts without words form one
    cluster. Duplicate rows are preserved. Null ids are ignored when choosing ``class_id``, so it is
    null only if all ids in the cluster are null. Other columns are ignored, and empty input produces
    no rows.
    """
    signatures_col = map_texts(
        lambda text: matcher.signatures(text).view(np.int64), "array<bigint>", "text"
    )
    fingerprints_df = materialize(
        derive(
            docs.select("doc_id", signatures_col.alias("signatures")),
            node="xxhash64(signatures)",
        )
    )
    signature_sets_df = materialize(
        project(fingerprints_df, "node", "signatures").dropDuplicates(["node"])
    )
    edges_df = _link_posting_lists(
        _build_inverted_index(signature_sets_df, matcher), signature_sets_df, matcher
    )
    members_df = checkpoint(
        _with_component_leaders(project(fingerprints_df, "doc_id", "node"), edges_df)
    )
    clusters_df = summarize(members_df, ["leader"], class_id="min(doc_id)")
    return project(
        join_salted(members_df, clusters_df, ["leader"]), "doc_id", "class_id"
    )


def _build_inverted_index(signature_sets_df: DataFrame, matcher: SpotSigs) -> DataFrame:
    """Build one posting list per signature and length partition, such that any two matching sets share a ``list``.

    Uses prefix filtering: if two sets match, each lacks at most a fraction ``1 - threshold`` of the
    other, so it is enough to index that fraction of a set's signatures plus one, rarest first.
    """
    postings_df = project(
        signature_sets_df,
        "node",
        length="size(signatures)",
        signature="explode(signatures)",
    )
    shared_signatures_df = summarize(
        postings_df, ["signature"], holders="count(*)"
    ).filter("holders > 1")
    frequency_rank = (
        "row_number() OVER (PARTITION BY node ORDER BY holders DESC, signature)"
    )
    prefix_df = derive(
        join_salted(postings_df, shared_signatures_df, ["signature"]),
        commonness=frequency_rank,
    ).filter(f"commonness >= {literal(matcher.threshold - _FLOAT_TOLERANCE)} * length")
    partition_expr = f"floor(ln(length) / {literal(matcher.partition_width)})"
    list_ids_expr = f"array(xxhash64(signature, {partition_expr}), xxhash64(signature, {partition_expr} + 1))"
    return project(prefix_df, "node", list=f"explode({list_ids_expr})")


def _link_posting_lists(
    index_df: DataFrame, signature_sets_df: DataFrame, matcher: SpotSigs
) -> DataFrame:
    """Find enough matching pairs ``(a, b)`` within the posting lists to connect every cluster.

    Each iteration compares a few pivots per list with that list's members from other clusters, then
    removes the pivots from the list. A list is resolved once only one cluster remains in it. A group
    of near duplicates is therefore connected by its first pivots, avoiding an all-pairs comparison.
    """
    edges_df = create_literal_df(
        index_df.sparkSession, {"a": "bigint", "b": "bigint"}, []
    )
    pivots_per_list = 1
    postings_df = checkpoint(derive(index_df, leader="node"))
    while True:
        cluster_sizes_df = summarize(
            postings_df, ["list", "leader"], members="count(*)"
        )
        list_stats_df = summarize(
            cluster_sizes_df,
            ["list"],
            classes="count(*)",
            largest="max(struct(members, leader)).leader",
        )
        unresolved_df = checkpoint(
            join_salted(postings_df, list_stats_df.filter("classes > 1"), ["list"])
        )
        if unresolved_df.isEmpty():
            return edges_df
        pivots_df = checkpoint(
            top_per_group(
                unresolved_df.filter("leader != largest"),
                "list",
                "node",
                pivots_per_list,
                "no",
            )
        )
        candidates_df = join_salted(
            unresolved_df,
            project(pivots_df, "list", other="node", other_leader="leader"),
            ["list"],
        )
        pairs_df = project(
            candidates_df.filter("leader != other_leader"),
            a="greatest(node, other)",
            b="least(node, other)",
        )
        edges_df = union_by_name(
            [edges_df, _verify_pairs(pairs_df, signature_sets_df, matcher)]
        )
        remaining_df = project(unresolved_df, "list", "node").join(
            pivots_df, ["list", "node"], "anti"
        )
        postings_df = checkpoint(_with_component_leaders(remaining_df, edges_df))
        pivots_per_list *= _PIVOT_GROWTH


def _verify_pairs(
    pairs_df: DataFrame, signature_sets_df: DataFrame, matcher: SpotSigs
) -> DataFrame:
    """Return the candidate pairs ``(a, b)`` whose signature sets match."""

    def match_batch(left: pa.Array, right: pa.Array) -> pa.Array:
        sides = (
            (signatures.values.to_numpy().view(np.uint64) for signatures in side)
            for side in (left, right)
        )
        return pa.array(list(map(matcher.matches, *sides)), pa.bool_())

    pairs_df = checkpoint(pairs_df.filter("a != b").distinct())
    for endpoint in ("a", "b"):
        pairs_df = join_salted(
            pairs_df,
            project(
                signature_sets_df, **{endpoint: "node", f"{endpoint}_set": "signatures"}
            ),
            [endpoint],
        )
    return checkpoint(
        project(
            pairs_df.filter(F.arrow_udf(match_batch, "boolean")("a_set", "b_set")),
            "a",
            "b",
        )
    )


def _with_component_leaders(df: DataFrame, edges_df: DataFrame) -> DataFrame:
    return derive(
        join_salted(df, find_component_roots(edges_df), ["node"], "left"),
        leader="coalesce(leader, node)",
    )
