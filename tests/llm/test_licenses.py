import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from holdfast.llm import licenses, queries
from holdfast.llm.license_templates import TEMPLATES, Template
from holdfast.llm.words import word_hashes, word_spans
from tests.llm.corpus import (
    make_documents_df,
    preserves_conflicting_columns,
    make_edge_case_documents,
    prose,
    replace_words,
    read_stored_rows,
    thorough_settings,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

SCANNER = licenses.LicenseScanner()


def tokenize_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def reference_containment(template: str, text: str) -> float:
    words = tokenize_words(template)
    shingles = {" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
    return sum(f" {shingle} " in text for shingle in shingles) / len(shingles)


@thorough_settings
@given(st.text())
def test_word_span_count_matches_hash_count(text):
    assert len(word_spans(text)) == len(word_hashes(text))


def test_lsh_bands_meet_recall_guarantee():
    assert all(
        index.bands.collision_probability(index.least_similarity) >= 0.9999
        for index in SCANNER.indexes
    )


def test_detects_every_template_at_any_offset():
    for i, (name, notice) in enumerate(TEMPLATES):
        for num_prefix_words in (0, 1 + i, 9_000 if i % 20 == 0 else 3):
            prefix = prose(i, num_prefix_words) + "\n"
            ((detected_name, containment, start, end),) = SCANNER.scan(
                f"{prefix}{notice.upper()}\n{prose(0, i % 7)}"
            )
            assert (detected_name, containment, start, end) == (
                name,
                1.0,
                len(prefix),
                len(prefix) + len(notice.rstrip(".")),
            )


@pytest.mark.parametrize(
    ("changes", "is_found"), [((20,), True), ((20, 40), True), ((10, 25, 40), False)]
)
def test_edited_notice_is_matched_by_exact_containment(changes, is_found):
    notice = " ".join(f"term{i}" for i in range(54))
    scanner = licenses.LicenseScanner([Template("own", notice)])
    for num_prefix_words in range(130):
        matches = scanner.scan(
            f"{prose(1, num_prefix_words)} {replace_words(notice, *changes)} {prose(2)}"
        )
        assert [match[1] for match in matches] == [1 - len(changes) / 10] * is_found


def test_license_notices_match_brute_force_search(spark, small_tables):
    scanned_df = queries.license_notices(spark, small_tables)
    licenses_by_id = {row.doc_id: row.licenses for row in scanned_df.collect()}
    for row in read_stored_rows(small_tables):
        text = f" {' '.join(tokenize_words(row['text']))} "
        expected = {
            name
            for name, template in TEMPLATES
            if reference_containment(template, text) >= 0.8
        }
        assert licenses_by_id[row["doc_id"]] == ",".join(sorted(expected))
    assert len(
        set(licenses_by_id.values())
    ) > 2 and "Exchange" not in get_physical_plan(scanned_df)


def test_edge_case_documents_have_no_notices(spark):
    text_with_notices = (
        "© Nobody. All rights\nreserved. Parts are released under the MIT license."
    )
    scanned_rows = licenses.scan_licenses(
        with_conflicting_columns(
            make_documents_df(
                spark, [*make_edge_case_documents(), (1, text_with_notices)]
            ),
            "notices",
        )
    ).collect()
    assert Counter(row[:2] for row in scanned_rows if not row.notices) == Counter(
        make_edge_case_documents()
    ) and preserves_conflicting_columns(scanned_rows)
    matched_texts = [
        row.text[notice.start : notice.end]
        for row in scanned_rows
        for notice in row.notices
    ]
    assert matched_texts == ["All rights\nreserved", "under the MIT license"]
    assert licenses.scan_licenses(make_documents_df(spark, [])).collect() == []
