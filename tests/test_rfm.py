import math
from collections import Counter
from itertools import product

import numpy as np
import pandas as pd
import pytest

from holdfast.operators import rfm
from holdfast.plans.segments.queries import rfm_scores_approx
from tests.support import index_by_key, make_df

SCHEMA = "msno string, days_since_last_transaction bigint, total_transactions bigint, total_payment double"


@pytest.mark.parametrize("count", [0, 1, 2, 3, 7, 24])
def test_scores_break_ties_by_key_and_match_qcut_on_ranks(spark, like_a_cluster, count):
    rows = [*((f"u{i:02d}", 9, 1, 149.0) for i in range(count)), ("ghost", -1, 0, 0.0)]
    scored = index_by_key(rfm.with_scores(make_df(spark, SCHEMA, rows[::-1])))
    assert scored.pop("ghost").rfm_vector == "000"
    quintiles = pd.qcut(range(count), 5, labels=False) + 1 if count > 1 else [3] * count
    assert [scored[key].rfm_vector for key in sorted(scored)] == [
        f"{6 - q}{q}{q}" for q in quintiles
    ]


def test_segment_rules_cover_all_score_combinations(spark):
    scores_df = make_df(
        spark,
        "r_score int, f_score int, m_score int",
        [*product(range(1, 6), repeat=3), (0, 0, 0)],
    )
    segments = {
        row[:3]: row.rfm_segment for row in rfm.assign_segments(scores_df).collect()
    }
    assert Counter(segments.values()) == {
        "Champions": 4,
        "Loyal / Engaged": 21,
        "Promising": 25,
        "Potential Loyalists": 10,
        "Needs Attention": 15,
        "High-Value Churn Risk": 8,
        "Discount Sensitive": 12,
        "High-Value Sleepers": 12,
        "Lost / Hibernating": 18,
        "No History": 1,
    }
    assert [segments[5, 3, 5], segments[4, 3, 5], segments[1, 5, 5]] == [
        "Loyal / Engaged",
        "Promising",
        "High-Value Churn Risk",
    ]


def assert_close_to_exact_scores(scored_pdf: pd.DataFrame) -> None:
    active_pdf = scored_pdf[scored_pdf.total_transactions > 0]
    assert not scored_pdf.drop(active_pdf.index)[["r_score", "f_score", "m_score"]].any(
        axis=None
    )
    count = len(active_pdf)
    rank_tolerance = math.ceil(0.002 * count) + 1
    exact_bins = pd.qcut(range(count), 5, labels=False) if count > 1 else [2]
    for score_column, measure, scores in rfm.SCORE_SCALES:
        sorted_values = np.sort(active_pdf[measure])
        for value, (score,) in (
            active_pdf.groupby(measure)[score_column].unique().items()
        ):
            start = np.searchsorted(sorted_values, value)
            end = np.searchsorted(sorted_values, value, side="right")
            assert (
                scores.index(score)
                in exact_bins[max(start - rank_tolerance, 0) : end + rank_tolerance]
            )
        assert (
            active_pdf.sort_values(measure)[score_column]
            .map(scores.index)
            .is_monotonic_increasing
        )


def test_approximate_scores_are_close_to_exact_scores(spark, medium_tables):
    assert_close_to_exact_scores(rfm_scores_approx(spark, medium_tables).toPandas())


@pytest.mark.parametrize("count", [1, 2, 3, 7])
def test_approximate_scores_handle_small_cohorts(spark, count):
    rows = [(f"u{i}", i, i, 10.0 * i) for i in range(count + 1)]
    assert_close_to_exact_scores(
        rfm.with_approximate_scores(make_df(spark, SCHEMA, rows)).toPandas()
    )
