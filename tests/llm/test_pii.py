"""Tests for PII detection and redaction. All names, addresses, numbers and credentials are synthetic."""

import hashlib
import re
import time
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from holdfast.llm import pii, queries
from holdfast.llm.pii_patterns import find_candidates
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_documents_df,
    preserves_conflicting_columns,
    make_edge_case_documents,
    read_stored_rows,
    thorough_settings,
    with_conflicting_columns,
)
from tests.support import make_df

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"a@._+-() 0é٣\n",
    "a@b.c",
    "1.2",
    ".255",
    ".256",
    "0007",
    "4111 1111",
    "11111111",
    "+1 (555) ",
    "555-0100",
]

EXPECTED_REDACTIONS = {
    "Write to kim@example.org or call +1 (202) 555-0143.": "Write to [EMAIL] or call [PHONE].",
    "paid by 4111 1111 1111 1111 from 192.0.2.7 today": "paid by [CARD] from [IP] today",
    "Dear Maria García, we met Dr. Okonkwo there.": "Dear [NAME], we met Dr. [NAME] there.",
    "she lives at 12 Imaginary Lane and was born 1990-02-03": "she lives at [ADDRESS] and was born [BIRTH_DATE]",
    "phone (202) 555-0199, ssn 219-09-9999": "phone [PHONE], ssn [NATIONAL_ID]",
    "mail kim [at] example [dot] org from host 2001:db8::1": "mail [EMAIL] from host [IP]",
    "to account GB82 WEST 1234 5698 7654 32 with password=notreal4test": "to account [IBAN] with password=[SECRET]",
}
NON_PII_TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "The The The General Public License of New York",
    "order 1234567890123456 of release 300.1.2.3, published 2020-01-02",
    "Note: something happened at 12:30:45, password=changeme",
    "Bakélo Munäpi went to https://example.org/page",
]


def reference_is_valid_pii(pii_type: str, value: str) -> bool:
    digits = [int(char) for char in value if char in "0123456789"]
    luhn_sum = sum(digits[-1::-2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
    )
    if pii_type == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return {
        "email": True,
        "card": 12 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[pii_type]


def reference_base_spans(text: str) -> list[tuple]:
    matches = (
        (pii_type, match)
        for pii_type, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    spans = [
        (pii_type, *match.span())
        for pii_type, match in matches
        if reference_is_valid_pii(pii_type, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@thorough_settings
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_base_spans_match_reference_patterns(text):
    assert [
        span[:3] for span in pii.SpanModel({}, {}).spans(text)
    ] == reference_base_spans(text)


@pytest.mark.parametrize(
    "unit",
    ["a", "1", "1.", "a@", "+1", "1 ", "Ab ", ":", "=x", "a [at] ", "(", "AB12 "],
)
def test_repetitive_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    find_candidates(unit * 100_000)
    assert time.process_time() - start_time < 5


def test_estimates_labeler_reliabilities_without_ground_truth():
    rng = np.random.default_rng(5)
    true_reliabilities = np.array([0.95, 0.85, 0.75, 0.65])
    votes = rng.choice([-1, 1], (20_000, 1)) * np.where(
        rng.random((20_000, 4)) < true_reliabilities, 1, -1
    )
    patterns, counts = np.unique(
        votes * (rng.random(votes.shape) < 0.7), axis=0, return_counts=True
    )
    assert pii.estimate_reliabilities(patterns, counts) == pytest.approx(
        true_reliabilities, abs=0.02
    )


def test_personal_data_returns_base_spans_and_adds_only_secrets(spark, medium_tables):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, medium_tables).collect()
    }
    extra_types = set()
    for document in read_stored_rows(medium_tables):
        base_spans, row = reference_base_spans(document["text"]), rows_by_id.pop(
            document["doc_id"]
        )
        serialized_spans = [":".join(map(str, span)) for span in base_spans]
        assert row[1:5] == tuple(
            sum(span[0] == pii_type for span in base_spans)
            for pii_type in REFERENCE_PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
        extra_types |= {
            span.partition(":")[0]
            for span in row.spans.split(",")
            if span and span not in serialized_spans
        }
    assert extra_types == {"secret"} and not rows_by_id


def test_redacts_pii_and_preserves_other_text(spark):
    texts = [
        *enumerate([*EXPECTED_REDACTIONS, *NON_PII_TEXTS], start=100),
        *make_edge_case_documents(),
    ]
    docs_df = with_conflicting_columns(
        make_df(
            spark,
            DOCUMENT_SCHEMA,
            [(doc_id, text, "en", None, -1) for doc_id, text in texts],
        ),
        "spans",
    )
    redacted_df = pii.redact_pii(docs_df, pii.fit_span_model(docs_df))
    actual = redacted_df.collect()
    assert redacted_df.dtypes == docs_df.dtypes and preserves_conflicting_columns(
        actual
    )
    redacted_lengths = {
        text: len(redacted_text) for text, redacted_text in EXPECTED_REDACTIONS.items()
    }
    expected = [
        (
            doc_id,
            EXPECTED_REDACTIONS.get(text, text),
            "en",
            None,
            redacted_lengths.get(text, -1),
        )
        for doc_id, text in texts
    ]
    assert Counter(row[:5] for row in actual) == Counter(expected)


def test_classifier_learns_contexts_not_covered_by_labelers(spark):
    names = ["Maria García", "John Smith", "Anna Weber", "Pierre Dubois"]
    places = ["Old Park", "Big Lake", "Far Island"]
    texts = [
        *(f"patient {name} came" for name in names),
        *(f"visit {place} today" for place in places),
    ]
    weights = pii.fit_span_model(make_documents_df(spark, enumerate(texts))).weights
    assert weights["name:before=patient"] > 0 > weights["name:before=visit"]


def test_empty_input_returns_no_spans(spark):
    docs_df = make_documents_df(spark, [])
    assert pii.detect_pii(docs_df, pii.fit_span_model(docs_df)).collect() == []
