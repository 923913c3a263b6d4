import random
import re
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from holdfast.llm import mixing, queries
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    preserves_conflicting_columns,
    make_edge_case_documents,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import make_df, get_physical_plan


def reference_targets(sizes: dict) -> dict:
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    targets, excess, uncapped = (
        dict.fromkeys(sizes, 0.0),
        1.5 * sum(sizes.values()),
        set(sizes),
    )
    while excess > 1e-9 and uncapped:
        total_weight = sum(weights[source] for source in uncapped)
        targets.update(
            {
                source: targets[source] + excess * weights[source] / total_weight
                for source in uncapped
            }
        )
        over_cap = {
            source for source in uncapped if targets[source] > 2 * sizes[source]
        }
        excess = sum(targets[source] - 2 * sizes[source] for source in over_cap)
        targets.update({source: 2.0 * sizes[source] for source in over_cap})
        uncapped -= over_cap
    return targets


def assert_matches_target_mix(plan_rows) -> None:
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size or 0 for row in rows)
        for source, rows in rows_by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        rows, sampling_rate = rows_by_source[source], target / max(sizes[source], 1)
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in rows
        )
        assert all(abs(row.copies - sampling_rate) < 1 for row in rows)
        assert abs(sum(row.copies for row in rows) - sampling_rate * len(rows)) < 1.001
        assert abs(sum(row.copies * (row.size or 0) for row in rows) - target) <= max(
            row.size or 0 for row in rows
        )


def test_source_mix_meets_targets_without_python_udfs(spark, medium_tables):
    mix_df = queries.source_mix(spark, medium_tables)
    plan_rows = mix_df.collect()
    word_counts = {
        row["doc_id"]: len(re.findall(r"[^\x20\x09-\x0D]+", row["text"]))
        for row in read_stored_rows(medium_tables)
    }
    assert {row.doc_id: row.size for row in plan_rows} == word_counts and len(
        plan_rows
    ) == len(word_counts)
    assert all(row.taken == row.size * row.copies for row in plan_rows)
    assert_matches_target_mix(plan_rows)
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition", get_physical_plan(mix_df)
    )


def test_sampling_with_skew_and_ties_is_independent_of_partitioning(
    spark, like_a_cluster
):
    rng = random.Random(2)
    sources = ["hot"] * 5 + ["B", "a", "", "é", "\uffff", "😀", None]
    rows = [
        (i, rng.choice(sources), rng.choice([None, 0, 7, 7, rng.randrange(500)]))
        for i in range(900)
    ]
    rows += [(900, "empty", 0), (None, "a", 3), (None, "a", 3)]
    plans = []
    for num_partitions in (2, 5):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        docs_df = make_df(
            session, "doc_id bigint, source string, size int", rows
        ).repartition(num_partitions)
        plans.append(mixing.plan_mix(docs_df, (5, 2, 1)).collect())
    assert_matches_target_mix(plans[0])
    assert Counter(plans[0]) == Counter(plans[1]) and len(plans[0]) == len(rows)


def test_per_source_weights_upsample_and_drop_whole_documents(spark):
    rows = [
        (doc_id, text, None, source, None)
        for source in ("twice", None, "never")
        for doc_id, text in make_edge_case_documents()
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, rows), "size", "copies"
    )
    weights = {"twice": 2, None: 1}
    mixed_df = mixing.mix_sources(docs_df, weights, volume=1.0)
    actual = mixed_df.collect()
    assert mixed_df.columns == docs_df.columns and preserves_conflicting_columns(actual)
    assert Counter(row[:5] for row in actual) == Counter(
        row for row in rows for _ in range(weights.get(row[3], 0))
    )


def test_empty_input_returns_empty_mix(spark):
    assert (
        mixing.mix_sources(make_df(spark, DOCUMENT_SCHEMA, []), (5, 2, 1)).collect()
        == []
    )
