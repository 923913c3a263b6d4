import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from holdfast.llm import queries, simhash
from tests.llm.corpus import (
    make_documents_df,
    preserves_conflicting_columns,
    make_edge_case_documents,
    prose,
    replace_words,
    reference_component_ids,
    read_stored_rows,
    with_conflicting_columns,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(rows) -> list[tuple]:
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    return list(
        zip(
            ids,
            fingerprints,
            reference_component_ids(
                ids, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
            ),
        )
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8])
def test_bit_sliced_search_matches_brute_force_hamming_search(radius):
    rng = np.random.default_rng(radius)
    bit_masks = np.array(
        [1 << bit for bit in (0, 1, 7, 8, 20, 33, 41, 55, 56, 62, 63)], np.uint64
    )
    flip_masks = (bit_masks * (rng.random((300, len(bit_masks))) < 0.4)).sum(axis=1)
    fingerprints = rng.integers(2**64, size=3, dtype=np.uint64).repeat(100) ^ flip_masks
    probes = np.arange(300)
    starts = np.array([0, 1, 64, 70, 270])[
        np.searchsorted([1, 64, 70, 270], probes, side="right")
    ]
    expected = [
        (a, b)
        for a in probes
        for b in range(starts[a], a)
        if int(fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    assert (
        sorted(zip(*simhash.find_near_pairs(fingerprints, probes, starts, radius)))
        == expected
        and expected
    )


def test_corpus_groups_match_brute_force_search(spark, medium_tables):
    expected = reference_groups(
        [(row["doc_id"], row["text"]) for row in read_stored_rows(medium_tables)]
    )
    actual = queries.near_duplicates(spark, medium_tables).collect()
    assert sorted(actual) == sorted(
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected
    )


def test_skewed_buckets_and_tiles_spanning_batches_miss_no_matches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [
        *make_edge_case_documents(),
        *((100 + i, replace_words(prose(9, 400), i, 2 * i)) for i in range(150)),
    ]
    actual = simhash.find_near_duplicate_groups(
        with_conflicting_columns(make_documents_df(session, rows), "fingerprint"),
        tile_rows=16,
    ).collect()
    assert Counter(
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in actual
    ) == Counter(reference_groups(rows))


def test_deduplication_keeps_one_row_per_group(spark, like_a_cluster):
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark,
            [
                *make_edge_case_documents(),
                (30, prose(3)),
                (31, replace_words(prose(0, 20_000), 5)),
            ],
        ),
        "stays",
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    actual = deduplicated_df.collect()
    assert deduplicated_df.columns == docs_df.columns and preserves_conflicting_columns(
        actual
    )
    assert sorted(row.doc_id for row in actual) == [
        -(2**63),
        0,
        3,
        4,
        5,
        6,
        7,
        8,
        8,
        30,
    ]


def test_empty_input_produces_no_groups(spark):
    assert (
        simhash.find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
    )
