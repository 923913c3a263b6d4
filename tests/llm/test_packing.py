import os
import pickle
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from holdfast.llm import packing, queries
from holdfast.llm.tokens import Encoder, pack_ids
from holdfast.operators.joins import join_salted
from tests.llm.corpus import (
    make_documents_df,
    preserves_conflicting_columns,
    make_edge_case_documents,
    read_stored_rows,
    thorough_settings,
    with_conflicting_columns,
)
from tests.support import make_df

TOKENIZER_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TOKENIZER = Tokenizer.from_file(TOKENIZER_FILE)
ENCODER = pickle.loads(pickle.dumps(Encoder.from_file(TOKENIZER_FILE)))
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u180e\u2003.,'’1²_×é\u0301ßő日😀",
    "  ",
    "the",
    "Word",
    "'s",
    "'ll",
    "<|endoftext|>",
]


def reference_pieces(rows) -> Counter:
    pieces = Counter()
    for doc_id, text in rows:
        token_ids = [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, stop in enumerate(reversed(range(len(token_ids), 0, -2048))):
            start = max(stop - 2048, 0)
            pieces[
                doc_id,
                piece_index,
                start,
                stop - start,
                zlib.crc32(np.array(token_ids[start:stop], "<u4")),
            ] += 1
    return pieces


def get_sequence_token_counts(packed_rows, capacity: int = 2048) -> list[int]:
    token_counts = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == token_counts[row.sequence_id]
        token_counts[row.sequence_id] += row.length
    assert all(count <= capacity for count in token_counts.values())
    return list(token_counts.values())


@thorough_settings
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join)
        | st.text()
        | st.none(),
        max_size=5,
    )
)
def test_cached_word_encoding_matches_tokenizer(texts):
    expected = [
        pack_ids(TOKENIZER.encode(text or "", add_special_tokens=False).ids)
        for text in texts
    ]
    assert (
        ENCODER.encode(pa.array(["not in the slice", *texts])[1:]).to_pylist()
        == expected
    )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "Two  Words, twice"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert Encoder.from_file(path).encode(pa.array([text])).to_pylist() == [
        pack_ids(expected)
    ]


def test_bin_packing_uses_best_fit_not_first_fit():
    bin_ids, offsets, bin_loads = packing.best_fit_decreasing(
        np.array([7, 5, 4, 1]), 10
    )
    assert (bin_ids.tolist(), offsets.tolist(), bin_loads.tolist()) == (
        [0, 1, 1, 1],
        [0, 0, 5, 9],
        [7, 10, 10, 10],
    )


def test_corpus_packing_is_near_optimal(spark, small_tables):
    packed_rows = queries.packed_pieces(spark, small_tables).collect()
    expected = reference_pieces(
        (row["doc_id"], row["text"]) for row in read_stored_rows(small_tables)
    )
    assert Counter(row[:5] for row in packed_rows) == expected
    token_counts = get_sequence_token_counts(packed_rows)
    assert len(token_counts) <= 1.02 * sum(token_counts) / 2048 + 1


def test_edge_case_documents_round_trip_through_sequences(spark, like_a_cluster):
    rows = [*make_edge_case_documents(), (20, " a" * 2047), (21, " a" * 2048)]
    packed_df = packing.pack(
        with_conflicting_columns(
            queries.token_pieces(
                with_conflicting_columns(make_documents_df(spark, rows), "piece")
            ),
            "OFFSET",
        )
    )
    pieces = packed_df.collect()
    assert Counter((*row[:4], row.ids_crc32) for row in pieces) == reference_pieces(
        rows
    ) and preserves_conflicting_columns(pieces)
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    assert sorted(row.length for row in sequences.values()) == sorted(
        get_sequence_token_counts(pieces)
    )
    for piece in pieces:
        assert (
            sequences[piece.sequence_id].token_ids[4 * piece.offset :][
                : 4 * piece.length
            ]
            == piece.token_ids
        )


def test_underfilled_bins_merge_across_multiple_levels(spark):
    rng = random.Random(1)
    pieces_df = make_df(
        spark, "no int, length int", [(i, rng.randint(1, 4)) for i in range(40)]
    ).repartition(20)
    packed_rows = packing.pack(pieces_df, capacity=200, merge_width=4).collect()
    assert sorted(row.no for row in packed_rows) == list(range(40))
    assert len(get_sequence_token_counts(packed_rows, 200)) == 1


def test_pieces_in_finalized_bins_are_not_shuffled(spark, monkeypatch):
    shuffled_lengths = []

    def join_without_broadcast(df, lookup_df, on, lookup_rows, how):
        shuffled_lengths.extend(record.row.length for record in df.collect())
        return join_salted(df, lookup_df, on, how)

    monkeypatch.setattr(packing, "join_lookup", join_without_broadcast)
    pieces_df = spark.range(8, numPartitions=2).selectExpr(
        "IF(id % 4 = 0, 5, 10) AS length"
    )
    assert get_sequence_token_counts(
        packing.pack(pieces_df, capacity=10).collect(), 10
    ) == [10] * 7 and shuffled_lengths == [5, 5]


def test_empty_input_returns_no_sequences(spark):
    assert (
        packing.pack(queries.token_pieces(make_documents_df(spark, []))).collect() == []
    )


def test_piece_exceeding_capacity_raises(spark):
    with pytest.raises(PythonException, match="length from 1 to 10"):
        packing.pack(make_df(spark, "length int", [(11,)]), capacity=10)
