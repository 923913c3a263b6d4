"""Recency, frequency and monetary (RFM) scoring and segmentation.

Scoring computes four cut points per measure and compares each row against them, which avoids
joining subscribers back to a ranking. Input DataFrames are scanned more than once and should
be materialized.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.bins import cut
from holdfast.functions.churn import HAS_NO_TRANSACTIONS
from holdfast.functions.sql import case_when, literal
from holdfast.operators.churn_rates import churn_by, rank_by_risk
from holdfast.operators.frames import (
    derive,
    break_codegen_stage,
    project,
    unpivot_numeric,
    summarize,
)
from holdfast.operators.ordering import global_rank, top_per_group
from holdfast.schemas import KEY, LABEL

SEGMENT = "rfm_segment"


class ScoreScale(NamedTuple):
    """A score column, its source measure, and the score of each bin in ascending order of value."""

    name: str
    measure: str
    scores: Sequence[int]


NUM_BINS = 5
SCORE_SCALES = (
    ScoreScale("r_score", "days_since_last_transaction", (5, 4, 3, 2, 1)),
    ScoreScale("f_score", "total_transactions", (1, 2, 3, 4, 5)),
    ScoreScale("m_score", "total_payment", (1, 2, 3, 4, 5)),
)
MEASURES = tuple(scale.measure for scale in SCORE_SCALES)

# (condition, segment name) pairs. The first matching rule determines the segment.
SEGMENT_RULES = (
    ("r_score = 0", "No History"),
    ("r_score = 5 AND f_score >= 4 AND m_score >= 4", "Champions"),
    ("r_score = 5 AND f_score >= 3 OR r_score = 4 AND f_score >= 4", "Loyal / Engaged"),
    ("r_score >= 4", "Promising"),
    ("r_score = 3 AND f_score >= 4", "Potential Loyalists"),
    ("r_score = 3", "Needs Attention"),
    ("f_score >= 4 AND m_score >= 4", "High-Value Churn Risk"),
    ("f_score >= 4", "Discount Sensitive"),
    ("m_score >= 4", "High-Value Sleepers"),
    ("r_score <= 2", "Lost / Hibernating"),
)

# Approximate cut points have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2_000


def _last_rank(bin_no: int | str, row_count: int | str) -> str:
    """Return SQL for the last rank in an equal-frequency bin over ``row_count`` rows. Ranks and bins are 1-based."""
    return f"(1 + {bin_no} * (bigint({row_count}) - 1) div {NUM_BINS})"


def _with_scores(
    df: DataFrame, score_exprs: Sequence[str], ranked_count: int
) -> DataFrame:
    if ranked_count < 2:
        score_exprs = [literal(scale.scores[NUM_BINS // 2]) for scale in SCORE_SCALES]
    return derive(
        break_codegen_stage(df),
        **{
            s.name: f"IF({HAS_NO_TRANSACTIONS}, 0, {e})"
            for s, e in zip(SCORE_SCALES, score_exprs)
        },
    )


def with_scores(df: DataFrame) -> DataFrame:
    """Add the three RFM quintile scores (1 to 5) and their concatenation, ``rfm_vector``.

    Ties are broken by key, so equal values can score differently. Subscribers with no transactions score 0.
    """
    unpivoted_df = unpivot_numeric(
        df.filter(f"NOT {HAS_NO_TRANSACTIONS}"), MEASURES, KEY
    )
    ranked_df = global_rank(unpivoted_df, ["value", KEY], within="column_no")
    bins_ending_at_rank = f"filter(sequence(1, {NUM_BINS - 1}), b -> rank = {_last_rank('b', 'rank_count')})"
    is_bin_boundary = " OR ".join(
        f"rank = {_last_rank(b, 'rank_count')}" for b in range(1, NUM_BINS)
    )
    cut_points = derive(
        ranked_df.filter(is_bin_boundary), bin_no=f"explode({bins_ending_at_rank})"
    ).collect()

    cases_by_scale = [[] for _ in SCORE_SCALES]
    for cut_point in sorted(cut_points, key=lambda row: row.bin_no):
        _, measure, scores = SCORE_SCALES[cut_point.column_no]
        value = literal(cut_point.value)
        key = literal(cut_point[KEY])
        within_upper_bound = (
            f"{measure} < {value} OR {measure} = {value} AND {KEY} <= {key}"
        )
        cases_by_scale[cut_point.column_no].append(
            (within_upper_bound, scores[cut_point.bin_no - 1])
        )
    scores = [
        case_when(cases, scale.scores[-1])
        for cases, scale in zip(cases_by_scale, SCORE_SCALES)
    ]
    scored_df = _with_scores(df, scores, cut_points[0].rank_count if cut_points else 0)
    return derive(scored_df, rfm_vector="concat(r_score, f_score, m_score)")


def with_approximate_scores(
    df: DataFrame, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Add the three RFM scores using quantile sketches to avoid a sort. Equal values get the same score."""
    active_df = df.filter(f"NOT {HAS_NO_TRANSACTIONS}")
    active_count = active_df.count()
    if active_count < 2:
        return _with_scores(df, (), active_count)
    percentiles = ", ".join(
        f"({_last_rank(b, active_count)} - 0.5D) / {active_count}"
        for b in range(1, NUM_BINS)
    )
    sketches = {
        m: f"percentile_approx({m}, array({percentiles}), {accuracy})" for m in MEASURES
    }
    cut_points = summarize(active_df, **sketches).first()
    return _with_scores(
        df,
        [cut(s.measure, cut_points[s.measure], s.scores) for s in SCORE_SCALES],
        active_count,
    )


def assign_segments(
    scored_df: DataFrame, rules: Sequence[tuple[str, str]] = SEGMENT_RULES
) -> DataFrame:
    """Add ``rfm_segment`` to scored rows. Rows that match no rule default to "Others"."""
    return derive(scored_df, **{SEGMENT: case_when(rules, "Others")})


def with_segments(df: DataFrame) -> DataFrame:
    """Add the exact RFM scores and the corresponding segment."""
    return assign_segments(with_scores(df))


def segment_profile(segmented: DataFrame) -> DataFrame:
    """Aggregate size, churn, recency and spend per segment, ranked by descending churn risk."""
    profile_df = churn_by(
        segmented,
        [SEGMENT],
        avg_recency_days="avg(days_since_last_transaction)",
        avg_transactions="avg(total_transactions)",
        avg_payment="avg(total_payment)",
    )
    return rank_by_risk(profile_df, f"user_count DESC, {SEGMENT}")


def top_per_segment(
    segmented: DataFrame, order_by: str, limit: int, rank_column: str
) -> DataFrame:
    """Return the top ``limit`` rows per segment, ranked in ``rank_column``, with the full ``segment_size``."""
    sizes_df = summarize(segmented, [SEGMENT], segment_size="count(*)")
    # Safe to broadcast: there is only one row per segment rule.
    return top_per_group(segmented, SEGMENT, order_by, limit, rank_column).join(
        F.broadcast(sizes_df), SEGMENT
    )


def segment_migration(earlier_df: DataFrame, later_df: DataFrame) -> DataFrame:
    """Return the subscriber count, share and churn rate of each segment transition between two snapshots."""
    transitions_df = project(earlier_df, KEY, from_segment=SEGMENT).join(
        project(later_df, KEY, LABEL, to_segment=SEGMENT), KEY
    )
    return project(
        churn_by(transitions_df, ["from_segment", "to_segment"]),
        "from_segment",
        "to_segment",
        "user_count",
        share_of_from="user_count / sum(user_count) OVER (PARTITION BY from_segment)",
        churn_rate="churn_rate",
    )
