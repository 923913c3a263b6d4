import random
import re
from collections import Counter, defaultdict

from holdfast.llm import queries, sharding
from holdfast.operators.frames import derive
from tests.llm.corpus import (
    make_documents_df,
    preserves_conflicting_columns,
    make_edge_case_documents,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import get_physical_plan


def reference_shards(rows, max_bytes: int, prefix: str = "") -> dict[int, str]:
    if len(rows) < 2 or sum(row.n_bytes for row in rows) <= max_bytes:
        return {row.doc_id: f"s{prefix}" for row in rows}
    left_rows, right_rows = (
        [row for row in rows if row.bits.startswith(prefix + bit)] for bit in "01"
    )
    return reference_shards(left_rows, max_bytes, prefix + "0") | reference_shards(
        right_rows, max_bytes, prefix + "1"
    )


def test_only_oversized_buckets_are_split(spark, like_a_cluster):
    rng = random.Random(3)
    rows = [
        (doc_id, "é" * rng.choice([1, 5, 20, 20, 300, 700])) for doc_id in range(300)
    ]
    assigned_df = sharding.assign_shards(make_documents_df(spark, rows), max_bytes=1000)
    actual = derive(assigned_df, bits="lpad(bin(xxhash64(doc_id)), 64, '0')").collect()
    assert all(
        row.n_bytes == 2 * len(row.text) and row.local_depth == len(row.shard_id) - 1
        for row in actual
    )
    assert {row.doc_id: row.shard_id for row in actual} == reference_shards(
        actual, 1000
    ) and len(actual) == 300
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(assigned_df))


def test_skewed_and_null_keys_overflow_into_pages(spark, tmp_path):
    rows = [
        *make_edge_case_documents(),
        *[(7, "x" * 900)] * 20,
        *((None, "y" * size) for size in range(0, 1500, 50)),
    ]
    assigned_df = sharding.assign_shards(
        with_conflicting_columns(make_documents_df(spark, rows), "Shard_Id"),
        max_bytes=4000,
    )
    written_rows = sharding.write_shards(
        assigned_df, str(tmp_path / "shards")
    ).collect()
    assert Counter(row[:2] for row in written_rows) == Counter(
        rows
    ) and preserves_conflicting_columns(written_rows)
    sizes_by_shard = defaultdict(list)
    for row in written_rows:
        sizes_by_shard[row.shard_id].append(len((row.text or "").encode()))
    assert all(
        sum(sizes) <= 4000 or len(sizes) == 1 for sizes in sizes_by_shard.values()
    )
    assert len(list(tmp_path.rglob("*.parquet"))) == len(sizes_by_shard)


def test_sharded_corpus_round_trips(spark, small_tables):
    written_rows = queries.sharded_documents(spark, small_tables).collect()
    assert Counter(row[:5] for row in written_rows) == Counter(
        tuple(row.values()) for row in read_stored_rows(small_tables)
    )


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert (
        sharding.write_shards(
            sharding.assign_shards(make_documents_df(spark, [])), str(tmp_path / "none")
        ).collect()
        == []
    )
