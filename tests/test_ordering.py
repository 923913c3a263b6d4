"""Tests for ranks, running totals, joins and sampling across many partitions."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from holdfast.operators import joins, ordering, quantiles, sampling
from holdfast.operators.frames import derive, project, summarize
from holdfast.scratch import checkpoint
from tests.support import assert_same_rows, index_by_key, make_df, get_physical_plan

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame skewed towards one group and one value, with some null groups and amounts."""
    return project(
        spark.range(600, numPartitions=5),
        "id",
        team="CASE WHEN id % 3 > 0 THEN 'big' WHEN id % 2 = 0 THEN string(id % 7) END",
        value="IF(id % 5 < 2, 1, pmod(hash(id), 50))",
        amount="IF(id % 4 = 0 OR id BETWEEN 200 AND 450, NULL, id % 9)",
    )


def test_global_rank_matches_unpartitioned_window(skewed):
    expected_df = derive(
        skewed, rank="row_number() OVER (ORDER BY value, id)", rank_count="600"
    )
    assert_same_rows(ordering.global_rank(skewed, ["value", "id"]), expected_df)


def test_global_rank_within_groups(skewed):
    df = skewed.dropna(subset="team")
    expected_df = derive(
        df,
        rank="row_number() OVER (PARTITION BY team ORDER BY value, id)",
        rank_count="count(*) OVER (PARTITION BY team)",
    )
    assert_same_rows(
        ordering.global_rank(df, ["value", "id"], within="team"), expected_df
    )


def test_global_rank_handles_empty_input(skewed):
    assert ordering.global_rank(skewed.limit(0), ["id"]).isEmpty()


def test_scan_matches_window_functions_and_splits_skewed_group(skewed):
    scanned_df = ordering.scan(
        skewed,
        ["team"],
        ["id"],
        so_far=ordering.running_sum("amount"),
        in_all=ordering.group_sum("amount"),
        newest=ordering.last_non_null("amount", "id"),
        following=ordering.successor("id"),
    )
    window_clause = "OVER (PARTITION BY team ORDER BY id)"
    expected_df = derive(
        skewed,
        so_far=f"coalesce(sum(amount) {window_clause}, 0)",
        in_all="sum(amount) OVER (PARTITION BY team)",
        newest=f"last(amount, true) {window_clause}",
        following=f"lead(id) {window_clause}",
    )
    assert_same_rows(scanned_df, expected_df)
    partition_sizes = Counter(
        row.task for row in derive(scanned_df, task="spark_partition_id()").collect()
    )
    assert max(partition_sizes.values()) < 150


def test_quantiles_match_numpy(skewed):
    values = [row.amount for row in skewed.dropna(subset="amount").collect()]
    probabilities = [Fraction(i, 7) for i in range(8)]
    actual = summarize(
        quantiles.empirical_distributions(skewed, ["amount"]),
        linear=f"array({', '.join(map(quantiles.interpolated_quantile, probabilities))})",
        inverted_cdf=f"array({', '.join(map(quantiles.nearest_rank_quantile, probabilities))})",
    ).first()
    for method, results in actual.asDict().items():
        assert results == pytest.approx(
            np.quantile(values, [float(p) for p in probabilities], method=method)
        )


def test_top_per_group_limits_rows_before_shuffle(skewed):
    top_df = ordering.top_per_group(skewed, "team", "id DESC", 2, "place")
    assert [
        row.id for row in top_df.filter("team = 'big'").orderBy("place").collect()
    ] == [599, 598]
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = make_df(
        spark,
        "team string, colour string",
        [("big", "red"), ("big", "blue"), ("3", "green"), (None, "x")],
    )
    salted_df = joins.join_salted(skewed, lookup_df, ["team"], how, rows_per_salt=50)
    assert_same_rows(salted_df, skewed.join(lookup_df, "team", how))


def test_salted_join_distributes_duplicate_rows_across_partitions(spark):
    duplicates_df = checkpoint(
        project(spark.range(800, numPartitions=16), team="'big'")
    )
    joined_df = joins.join_salted(
        duplicates_df,
        make_df(spark, "team string", [("big",)]),
        ["team"],
        rows_per_salt=50,
    )
    partition_sizes = Counter(
        row.task for row in derive(joined_df, task="spark_partition_id()").collect()
    )
    assert sum(partition_sizes.values()) == 800 and len(partition_sizes) >= 4


def test_lookup_is_broadcast_only_when_small(skewed):
    def get_join_plan(lookup_rows: int) -> str:
        return get_physical_plan(
            joins.join_lookup(skewed, skewed.select("id"), ["id"], lookup_rows)
        )

    assert "SortMergeJoin" not in get_join_plan(600)
    assert "SortMergeJoin" in get_join_plan(joins.MAX_BROADCAST_ROWS + 1)


@pytest.fixture
def cohort(spark):
    label_expr = "CASE WHEN id % 50 = 1 THEN NULL WHEN id % 50 = 2 THEN 2 ELSE int(id % 9 = 0) END"
    return project(
        spark.range(20_003), msno="format_string('u%05d', id)", is_churn=label_expr
    )


def test_sample_has_exact_size_and_is_uniform_and_deterministic(cohort):
    sample = index_by_key(sampling.sample_fixed_size(cohort, 5_000))
    assert len(sample) == 5_000
    assert sum(key < "u10001" for key in sample) / 5_000 == pytest.approx(
        0.5, abs=0.025
    )
    assert (
        index_by_key(sampling.sample_fixed_size(cohort.repartition(3), 5_000)) == sample
    )
    assert index_by_key(sampling.sample_fixed_size(cohort, 5_000, seed=1)) != sample
    assert [
        sampling.sample_fixed_size(cohort, size).count() for size in (1, 30_000)
    ] == [1, 20_003]


def test_folds_are_stratified_shuffled_and_deterministic(cohort):
    folds = index_by_key(sampling.stratified_folds(cohort))
    assert len(folds) == cohort.filter("is_churn IN (0, 1)").count()
    for label in (0, 1):
        fold_sizes = Counter(
            row.fold for row in folds.values() if row.is_churn == label
        )
        assert (
            set(fold_sizes) == {1, 2, 3, 4, 5}
            and max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
        )
    folds_sorted_by_key = [folds[key].fold for key in sorted(folds)]
    assert np.mean(np.diff(folds_sorted_by_key) == 0) == pytest.approx(0.2, abs=0.02)
    assert index_by_key(sampling.stratified_folds(cohort.repartition(3))) == folds
    assert index_by_key(sampling.stratified_folds(cohort, seed=1)) != folds
