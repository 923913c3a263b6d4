import math

import numpy as np
import pandas as pd
import pytest

from holdfast.jobs.reports import describe_features
from holdfast.operators import churn_rates, moments, profiling
from holdfast.plans.exploration.queries import (
    feature_profile_approx,
    sample_subscribers,
)
from holdfast.plans.inputs import cohort_features, build_model_input
from holdfast.scratch import checkpoint
from tests.support import assert_same_rows, index_by_key, make_df


def test_correlation_matrix_drops_nulls_pairwise(spark, like_a_cluster):
    rng = np.random.default_rng(1)
    base = rng.normal(size=300)
    pdf = pd.DataFrame(
        {
            "plain": base,
            "far_from_zero": 1e8 + np.rint(10 * (base + rng.normal(size=300))),
            "patchy": np.where(base > 0, np.nan, rng.normal(size=300)),
            "constant": 0.1,
            "constant_beside_patchy": np.where(base > 0, base, 0.3),
            "absent": np.nan,
        }
    )
    expected = pdf.assign(far_from_zero=pdf.far_from_zero - 1e8).corr()
    matrix = moments.correlation_matrix(
        spark.createDataFrame(pdf).repartition(7), list(pdf)
    ).collect()
    assert len(matrix) == 36
    for a, b, pair_count, correlation in matrix:
        assert pair_count == (pdf[a].notna() & pdf[b].notna()).sum()
        assert correlation == (
            None
            if math.isnan(expected[a][b])
            else pytest.approx(expected[a][b], abs=1e-9)
        )


def test_approximate_profile_is_within_error_bounds(spark, medium_tables):
    input_pdf = build_model_input(spark, medium_tables).toPandas()
    profile = index_by_key(feature_profile_approx(spark, medium_tables), "feature")
    assert len(profile) == 32
    for feature, row in profile.items():
        values = np.sort(input_pdf[feature])
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        assert row.mean_value == pytest.approx(values.mean())
        assert row.distinct_estimate == pytest.approx(len(set(values)), rel=0.05, abs=2)
        for name, probability in profiling.SKETCHED_QUANTILES.items():
            ranks = np.flatnonzero(values == row[name]) + 1
            assert (
                np.abs(ranks - probability * len(values)).min()
                <= 0.001 * len(values) + 1
            )


@pytest.mark.parametrize(
    ("values", "bins"),
    [
        ([], []),
        ([4, 4, None], [(0, 4, 4, 2)]),
        ([0, 0, 0, 0, 0, 10], [(0, 0, 10, 6)]),
        ([0, 0, 10], [(0, 0, 2, 2), (1, 2, 6, 0), (2, 6, 10, 1)]),
    ],
)
def test_quantile_bins_merge_duplicate_edges_and_keep_empty_bins(spark, values, bins):
    df = make_df(
        spark, "days bigint, is_churn bigint", [(value, 1) for value in values]
    )
    assert (
        sorted(row[:4] for row in churn_rates.churn_by_quantile(df, "days").collect())
        == bins
    )


def test_sampled_subscribers_match_cohort_features(spark, small_tables):
    sample_df = checkpoint(sample_subscribers(spark, small_tables, size=40))
    features_df = cohort_features(spark, small_tables).join(sample_df, "msno", "semi")
    assert sample_df.count() == 40
    assert_same_rows(sample_df, features_df.select(sample_df.columns))


def test_describe_features_preserves_whitespace_and_special_characters(spark, tmp_path):
    rows = [
        ("b", 0, math.nan, None),
        ("a", 0, 1.5, ' two\nlines, "quoted" '),
        ("c", None, None, ""),
    ]
    path = str(tmp_path / "features")
    make_df(
        spark, "msno string, is_churn bigint, bd double, gender string", rows
    ).write.parquet(path)
    reports = describe_features(spark, path, str(tmp_path / "summary"))
    assert [row.non_null_count for row in reports["columns"].collect()] == [3, 2, 1, 2]
    assert [row.msno for row in reports["first_rows"].collect()] == ["a", "b", "c"]
    assert reports["first_rows"].first() == rows[1]
    assert [
        (row.is_churn, row.user_count) for row in reports["label_shares"].collect()
    ] == [(0, 2), (-1, 1)]
