import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from holdfast.llm import spotsigs
from holdfast.llm.spotsigs import SpotSigs
from holdfast.llm.words import STOP_WORDS
from tests.llm.corpus import (
    make_documents_df,
    preserves_conflicting_columns,
    make_edge_case_documents,
    prose,
    replace_words,
    reference_component_ids,
    thorough_settings,
    with_conflicting_columns,
)


def reference_signatures(
    text: str | None, chain_words: int = 4, spacing: int = 1
) -> set[tuple]:
    words = re.findall(r"[\w😀]+", (text or "").lower())

    def build_chain(start: int) -> tuple:
        content_words = [
            word for word in words[start : start + 100] if word not in STOP_WORDS
        ]
        return tuple(content_words[spacing - 1 :: spacing][:chain_words])

    antecedent_positions = [
        i for i, word in enumerate(words) if word in STOP_WORDS
    ] or range(len(words))
    return {("start", word, build_chain(0)) for word in words[:1]} | {
        (words[i], build_chain(i + 1)) for i in antecedent_positions
    }


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b) if a or b else 1.0


@pytest.mark.parametrize(("chain_words", "spacing"), [(4, 1), (2, 1), (3, 2)])
def test_similarity_equals_jaccard_of_stop_word_chains(chain_words, spacing):
    texts = prose(1), replace_words(prose(1), 7, 90) + " of the"
    matcher = SpotSigs(chain_words=chain_words, spacing=spacing)
    expected_signatures = [
        reference_signatures(text, chain_words, spacing) for text in texts
    ]
    assert (
        spotsigs.pruned_jaccard(*map(matcher.signatures, texts))
        == jaccard(*expected_signatures)
        < 1
    )


def test_matching_tolerates_navigation_boilerplate():
    menu = " | ".join(f"Section{i}" for i in range(300))
    assert SpotSigs().matches(
        *map(SpotSigs().signatures, (prose(1), f"{menu}\n{prose(1).upper()}\n{menu}"))
    )


@thorough_settings
@given(
    st.integers(0, 700),
    st.integers(0, 700),
    st.integers(0, 200),
    st.sampled_from([0.3, 0.5, 0.8, 1.0]),
)
def test_pruning_misses_no_matches(size_a, size_b, offset, threshold):
    a = np.arange(size_a, dtype=np.uint64)
    b = np.arange(offset, offset + size_b, dtype=np.uint64)
    exact = jaccard(set(a), set(b))
    assert spotsigs.pruned_jaccard(a, b, threshold) == (
        exact if exact >= threshold else 0
    )
    assert SpotSigs(threshold=threshold).matches(a, b) == (exact >= threshold)


def test_compare_texts_handles_edge_case_documents(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_documents()), "text_spots"
    ).selectExpr("*", "left(text, 1000) AS cut")
    actual = spotsigs.compare_texts(docs_df, ["text", "cut"]).collect()
    assert len(actual) == len(
        make_edge_case_documents()
    ) and preserves_conflicting_columns(actual)
    for row in actual:
        expected = jaccard(
            reference_signatures(row.text), reference_signatures(row.cut)
        )
        assert (row.cut_spots.likeness, row.cut_spots.is_match) == (
            expected,
            expected >= 0.8,
        )
        assert len(row.text_spots.fingerprint) == 8 * len(
            reference_signatures(row.text)
        )


def test_clusters_match_brute_force_search(spark):
    rng = random.Random(6)
    variants = [
        replace_words(prose(i % 4, rng.randint(60, 85)), *rng.sample(range(45), i % 3))
        for i in range(120)
    ]
    rows = [*make_edge_case_documents(), *enumerate(variants, start=100)]
    ids = [doc_id for doc_id, _ in rows]
    signatures = [reference_signatures(text) for _, text in rows]
    expected = reference_component_ids(
        ids, lambda a, b: jaccard(signatures[a], signatures[b]) >= 0.8
    )
    actual = spotsigs.cluster_matching_documents(
        with_conflicting_columns(make_documents_df(spark, rows), "node")
    ).collect()
    assert (
        Counter(map(tuple, actual)) == Counter(zip(ids, expected))
        and 15 < len(set(expected)) < 100
    )


def test_empty_input_produces_no_clusters_or_comparisons(spark):
    assert (
        spotsigs.cluster_matching_documents(make_documents_df(spark, [])).collect()
        == []
    )
    assert spotsigs.compare_texts(make_documents_df(spark, [])).collect() == []
