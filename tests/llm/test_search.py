import math
import random
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from holdfast.llm import queries, search
from tests.llm.corpus import read_stored_rows, with_conflicting_columns
from tests.support import assert_same_rows

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def reference_top_k(query_rows, candidate_rows, k: int = 5) -> Counter:
    neighbors = Counter()
    for query_id, query_vector in query_rows:
        scores = [
            (sum((a or 0) * (b or 0) for a, b in zip(query_vector, vector)), vec_id)
            for vec_id, vector in candidate_rows
            if vec_id not in (None, query_id) and vector is not None
        ]
        ranked = sorted(
            (-max(min(score, search.MAX_SCORE), -search.MAX_SCORE), vec_id)
            for score, vec_id in scores
        )
        neighbors.update(
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], start=1)
        )
    return neighbors


def test_nearest_vectors_match_brute_force_search(spark, small_tables):
    stored_rows = read_stored_rows(small_tables, "embeddings")
    rows = [
        (row["vec_id"], [math.floor(256 * x) for x in row["embedding"]])
        for row in stored_rows
    ]
    actual = queries.nearest_vectors(spark, small_tables).collect()
    assert Counter(map(tuple, actual)) == reference_top_k(
        [row for row in rows if row[0] % 50 == 0], rows
    )


def test_nearest_vectors_match_reference_sql_with_invalid_and_duplicate_rows(
    spark, medium_tables, tmp_path
):
    stored_table = pq.read_table(
        f"{medium_tables}/embeddings.parquet", columns=["vec_id", "embedding"]
    )
    vectors = [None, [], [1.0, None], [math.nan], [math.inf], [3.0, -2.0]]
    edge_case_table = pa.table(
        {"vec_id": [*range(-300, 0, 50), None], "embedding": [*vectors, [9.0]]},
        stored_table.schema,
    )
    embeddings = pa.concat_tables(
        [stored_table, stored_table.slice(0, 60), edge_case_table]
    )
    pq.write_table(embeddings, tmp_path / "embeddings.parquet")
    with duckdb.connect() as conn:
        expected = (
            conn.register("embeddings", embeddings)
            .sql(queries.NEAREST_VECTORS_SQL)
            .to_arrow_table()
        )
    assert_same_rows(queries.nearest_vectors(spark, str(tmp_path)), expected)


def test_top_k_handles_ties_duplicates_and_extreme_vectors_across_blocks(
    spark, like_a_cluster
):
    rng = random.Random(4)
    rows = [
        (i, [3, -1, 2] if i % 3 else [rng.randint(-4, 4) for _ in range(3)])
        for i in range(300)
    ]
    edge_case_rows = list(
        enumerate(
            [
                [],
                [0, 0, 0],
                [1, None],
                [-(2**30) - 1, 1, 0, 9],
                [-(2**62), 0, 0],
                [-(2**30) - 3],
            ],
            -6,
        )
    )
    query_rows = [*rows[:4], rows[1], *edge_case_rows]
    candidate_rows = [*rows, *edge_case_rows, rows[1], (None, [9, 9, 9]), (400, None)]
    input_dfs = (
        with_conflicting_columns(
            spark.createDataFrame(input_rows, VECTOR_SCHEMA), "rank", "score"
        )
        for input_rows in (query_rows, candidate_rows)
    )
    assert Counter(
        map(tuple, search.top_k(*input_dfs, block_bytes=25_000).collect())
    ) == reference_top_k(query_rows, candidate_rows)


@pytest.mark.parametrize("count", [0, 1, 3])
def test_top_k_handles_fewer_than_k_candidates(spark, count):
    rows = [(i, [i - 1, -5]) for i in range(count)]
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA).coalesce(1)
    assert Counter(
        map(tuple, search.top_k(vectors_df, vectors_df).collect())
    ) == reference_top_k(rows, rows)


def test_only_finite_vectors_are_quantized(spark):
    invalid_vectors = [None, [1.0, None], [math.nan], [0.0, math.inf], [-math.inf]]
    rows = enumerate([[0.5, -0.001], [], *invalid_vectors])
    embeddings_df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    assert sorted(search.quantize(embeddings_df).collect()) == [(0, [128, -1]), (1, [])]
