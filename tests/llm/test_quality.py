"""Tests for the quality classifier. The low-quality texts are synthetic."""

import zlib
from dataclasses import replace

import numpy as np
import pytest

from holdfast.llm import quality, queries
from holdfast.llm.quality import (
    CHUNK_BYTES,
    FILTER_BYTES,
    QualityTrainingConfig,
    chunk_text,
)
from tests.llm.corpus import (
    make_documents_df,
    preserves_conflicting_columns,
    make_edge_case_documents,
    prose,
    read_stored_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import make_df

FAST_TRAINING_SETTINGS = QualityTrainingConfig(steps=60)
LABEL_SCHEMA = "doc_id bigint, quality int"


def junk(seed: int, words: int = 200) -> str:
    return "$$$ ".join(prose(seed, words).upper().split())


@pytest.fixture(scope="module")
def model() -> quality.QualityModel:
    texts = [*map(prose, range(20)), *map(junk, range(20))]
    return quality.train(
        [chunk_text(text) for text in texts],
        np.repeat([1.0, 0.0], 20),
        FAST_TRAINING_SETTINGS,
    )


@pytest.mark.parametrize("words", [1, 19, 20, 21, 40, 500])
def test_chunks_cover_every_byte_window(words):
    data = prose(0, words).encode()
    chunks = [chunk.tobytes() for chunk in chunk_text(prose(0, words))]
    assert all(
        any(data[start : start + FILTER_BYTES] in chunk for chunk in chunks)
        for start in range(len(data))
    )


def test_gradients_match_finite_differences(model):
    float64_model = replace(
        model, filters=model.filters.astype(np.float64), output=model.output / 4
    )
    chunks = np.random.default_rng(0).integers(32, 127, (2, 3, CHUNK_BYTES), np.uint8)
    labels, epsilon = np.array([0.0, 1.0]), 1e-6

    def compute_loss(**overrides) -> float:
        return -np.log(
            np.abs(
                1
                - labels
                - replace(float64_model, **overrides).probabilities(list(chunks))
            )
        ).mean()

    for name, gradient in (
        quality.compute_gradients(float64_model, chunks, labels).weights().items()
    ):
        direction = np.random.default_rng(1).normal(size=gradient.shape)
        numerical_derivative = (
            compute_loss(**{name: float64_model.weights()[name] + epsilon * direction})
            - compute_loss()
        ) / epsilon
        assert numerical_derivative == pytest.approx(
            (gradient * direction).sum(), rel=1e-2
        )


def test_long_text_is_scored_without_truncation(model):
    clean_text = prose(50, 3_000)
    clean_score, junk_suffix_score = model.probabilities(
        [chunk_text(clean_text), chunk_text(clean_text + junk(51, 9_000))]
    )
    assert junk_suffix_score < quality.THRESHOLD < 0.7 < clean_score


def test_predicts_held_out_labels_accurately(spark, medium_tables):
    rows_by_id = {
        row.doc_id: row
        for row in queries.quality_scores(spark, medium_tables).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in rows_by_id.items()
    )
    assert (
        all(row.predicted == (row.score >= 0.3) for row in rows_by_id.values())
        and len(rows_by_id) == 1000
    )
    held_out_labels = [
        label
        for label in read_stored_rows(medium_tables, "labels")
        if rows_by_id[label["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [
                rows_by_id[label["doc_id"]].predicted == label["quality"]
                for label in held_out_labels
            ]
        )
        >= 0.95
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_ids = [
        doc_id for doc_id in range(60) if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    rows = [
        {"doc_id": doc_id, "text": junk(doc_id) if doc_id % 2 else prose(doc_id)}
        for doc_id in range(60)
    ]
    scored_df = queries.quality_scores(
        spark,
        write_corpus(
            tmp_path, rows, [(doc_id, 1 - doc_id % 2) for doc_id in held_out_ids]
        ),
    )
    assert {row.score for row in scored_df.collect()} == {0.5}


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    rows = [
        *make_edge_case_documents(),
        *((doc_id, junk(doc_id)) for doc_id in range(20, 40)),
    ]
    labels_df = make_df(
        spark,
        LABEL_SCHEMA,
        [
            *((doc_id, int(doc_id < 20)) for doc_id in range(50)),
            (8, 0),
            (None, 1),
            (3, None),
            (4, 7),
        ],
    )
    config = replace(FAST_TRAINING_SETTINGS, max_documents=12)
    first_model, second_model = (
        quality.fit_quality(
            make_documents_df(spark, rows, num_partitions), labels_df, config
        )
        for num_partitions in (1, 4)
    )
    assert all(
        np.array_equal(values, second_model.weights()[name])
        for name, values in first_model.weights().items()
    )
    single_class_model = quality.fit_quality(
        make_documents_df(spark, rows),
        labels_df.filter("quality = 0"),
        replace(FAST_TRAINING_SETTINGS, max_documents=8),
    )
    assert single_class_model.probabilities([chunk_text("any text")]) == pytest.approx(
        1 / 10
    )


def test_scores_edge_case_documents_and_filters_out_low_quality(spark, model, tmp_path):
    quality.save_model(spark, model, str(tmp_path / "model.json"))
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*make_edge_case_documents(), (99, junk(99))]), "score"
    )
    scored_rows = quality.score_quality(
        docs_df, quality.load_model(spark, str(tmp_path / "model.json"))
    ).collect()
    expected = model.probabilities([chunk_text(row.text or "") for row in scored_rows])
    assert [row.score for row in scored_rows] == pytest.approx(expected, abs=1e-9)
    filtered_rows = quality.filter_by_quality(docs_df, model).collect()
    assert preserves_conflicting_columns(filtered_rows) and {
        row.score for row in filtered_rows
    } == {"mine"}
    assert len(filtered_rows) == sum(row.score >= 0.3 for row in scored_rows) and {
        6,
        99,
    } & {row.doc_id for row in filtered_rows} == {6}


def test_empty_input_returns_no_scores(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        quality.score_quality(
            docs_df, quality.fit_quality(docs_df, make_df(spark, LABEL_SCHEMA, []))
        ).collect()
        == []
    )
