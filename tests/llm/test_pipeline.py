"""End-to-end tests for the corpus pipeline. The low-quality texts and the email address are synthetic."""

from collections import Counter

import numpy as np

import corpus_pipeline
from holdfast.llm.frames import materialize
from holdfast.llm.queries import read_corpus_table
from tests.llm.corpus import (
    preserves_conflicting_columns,
    make_edge_case_documents,
    prose,
    replace_words,
    with_conflicting_columns,
    write_corpus,
)
from tests.llm.test_packing import (
    TOKENIZER,
    reference_pieces,
    get_sequence_token_counts,
)
from tests.llm.test_quality import junk
from tests.test_resilience import simulate_executor_loss


def test_each_stage_processes_previous_output_despite_executor_loss(
    spark, monkeypatch, tmp_path
):
    clean_ids = range(100, 160)
    junk_ids = range(200, 220)
    texts = [
        *((doc_id, prose(doc_id)) for doc_id in clean_ids),
        *((doc_id, junk(doc_id)) for doc_id in junk_ids),
        *make_edge_case_documents(),
    ]
    texts += [
        (300, prose(100)),
        (301, replace_words(prose(0, 20_000), 9)),
        (302, f"{prose(302)} kim@example.org"),
    ]
    rows = [
        (doc_id, text, None, ["a", "b", None][(doc_id or 0) % 3 - 2], None)
        for doc_id, text in texts
    ]
    data_dir = write_corpus(
        tmp_path,
        rows,
        [
            *((doc_id, 1) for doc_id in clean_ids[:40]),
            *((doc_id, 0) for doc_id in junk_ids[:12]),
        ],
    )
    docs_df = with_conflicting_columns(
        read_corpus_table(spark, data_dir), "score", "size", "length"
    )
    results = []
    input_dtypes = docs_df.dtypes
    original_checkpoint = type(docs_df).checkpoint

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    monkeypatch.setattr(type(docs_df), "checkpoint", checkpoint_with_executor_loss)
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        results.append(docs_df.collect())
    filtered, deduplicated, redacted, mixed, packed = results

    ids_by_stage = [{row.doc_id for row in result} for result in results]
    assert ids_by_stage[0] >= {*clean_ids, 300, 301, 302} and ids_by_stage[
        0
    ].isdisjoint(junk_ids)
    assert (
        ids_by_stage[1] >= {*clean_ids, 6, 302}
        and ids_by_stage[1].isdisjoint({9, 300, 301})
        and set(deduplicated) < set(filtered)
    )
    assert [row.text for row in set(redacted) - set(deduplicated)] == [
        f"{prose(302)} [EMAIL]"
    ]
    assert (
        set(mixed) <= set(redacted)
        and max(Counter(mixed).values()) == 2
        and preserves_conflicting_columns(mixed)
    )
    assert Counter(row[:5] for row in packed) == reference_pieces(
        row[:2] for row in mixed
    ) and get_sequence_token_counts(packed)
    decoded = {
        TOKENIZER.decode(np.frombuffer(row.token_ids, "<u4")[:-1])
        for row in packed
        if row.doc_id == 302
    }
    assert decoded == {f"{prose(302)} [EMAIL]"}


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
