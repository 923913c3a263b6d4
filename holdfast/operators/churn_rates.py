"""Churn rate aggregations by group, band and bin for the business and exploration reports."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from holdfast.functions.bins import cut, equal_width_edges
from holdfast.functions.churn import CHURN_RATE, HAS_NO_TRANSACTIONS
from holdfast.functions.numbers import to_number
from holdfast.functions.sql import array, case_when, literal, quote, struct
from holdfast.operators.features import fill_missing
from holdfast.operators.frames import (
    union_by_name,
    derive,
    explode_records,
    create_literal_df,
    project,
    summarize,
)
from holdfast.operators.ordering import rank_report
from holdfast.operators.quantiles import empirical_distributions, interpolated_quantile
from holdfast.operators.rollups import ACTIVITY_TREND
from holdfast.schemas import LABEL

# Labels and inner edges of the promotion ratio bands.
PROMO_BANDS = ("Low (<10%)", "Medium (10%-50%)", "High (>50%)")
PROMO_BAND_EDGES = (0.1, 0.5)

# (condition, group name) pairs for each business report section. The first matching condition applies.
INSIGHT_GROUPS = {
    "overall": [("true", "All")],
    "history": [(HAS_NO_TRANSACTIONS, "Ghost"), ("true", "Active")],
    "promotions": [
        ("promo_transaction_count <= 0", "0 Promos"),
        ("promo_transaction_count <= 2", "1-2 Promos"),
        ("true", "> 2 Promos"),
    ],
    "auto_renew": [
        ("auto_renew_ratio > 0.5", "Majority Auto-Renew"),
        ("true", "Manual Renewal"),
    ],
}

ACTIVITY_TRENDS = (
    ("recent_30_active_days = 0 AND previous_30_active_days = 0", "dormant"),
    ("recent_30_active_days = 0", "stopped"),
    ("previous_30_active_days = 0", "started"),
    (f"{ACTIVITY_TREND} < 0", "falling"),
    (f"{ACTIVITY_TREND} > 0", "rising"),
    ("true", "steady"),
)

HIGH_PROMO_RATIO = 0.5


def churn_by(
    df: DataFrame,
    by: Sequence[str],
    all_groups: DataFrame | None = None,
    **aggregates: str,
) -> DataFrame:
    """Compute ``user_count``, ``churn_rate`` and any additional aggregates per group.

    The count includes all subscribers, but the rate only uses those labelled 0 or 1. Groups listed
    in ``all_groups`` appear in the output even if they are empty.
    """
    rows = derive(df, _is_subscriber="true")
    if all_groups is not None:
        rows = union_by_name([rows, all_groups])
    return summarize(
        rows,
        by,
        user_count="count(_is_subscriber)",
        churn_rate=CHURN_RATE,
        **aggregates,
    )


def rank_by_risk(profile: DataFrame, tiebreaker: str) -> DataFrame:
    """Add ``risk_rank`` to a profile, where 1 is the group with the highest churn rate."""
    return rank_report(
        profile, "risk_rank", f"churn_rate DESC NULLS LAST, {tiebreaker}"
    )


def churn_by_groupings(
    df: DataFrame, sections: Mapping[str, str], all_groups: DataFrame | None = None
) -> DataFrame:
    """Compute churn for several groupings in one pass, using each section's expression as ``group_name``."""
    records = (
        struct(section=literal(name), group_name=f"string({expr})")
        for name, expr in sections.items()
    )
    return churn_by(
        explode_records(df, records, LABEL), ["section", "group_name"], all_groups
    )


def business_insights(features: DataFrame) -> DataFrame:
    """Compute churn overall and by transaction history, promotion count and auto-renewal usage."""
    all_groups = create_literal_df(
        features.sparkSession,
        {"section": "string", "group_name": "string"},
        [
            (section, name)
            for section, groups in INSIGHT_GROUPS.items()
            for _, name in groups
        ],
    )
    sections = {
        section: case_when(groups) for section, groups in INSIGHT_GROUPS.items()
    }
    return churn_by_groupings(features, sections, all_groups)


def churn_by_risk_flags(segmented_df: DataFrame) -> DataFrame:
    """Compute churn overall, by each of three threshold-based risk flags, and by RFM segment."""
    # Counts that sum to n have fewer than sqrt(2n) distinct values, which bounds the median's memory use.
    median_promos = (
        summarize(segmented_df, median="median(promo_transaction_count)").first().median
    )
    flags = {
        "high_promo_txn": ("promo_transaction_count", median_promos),
        "high_promo_ratio": ("promo_ratio", HIGH_PROMO_RATIO),
        "high_cancel_rate": ("cancel_rate", 0.0),
    }
    sections = {
        "overall": "'All'",
        **{
            flag: f"{column} > {literal(threshold)}"
            for flag, (column, threshold) in flags.items()
        },
        "rfm_segment": "rfm_segment",
    }
    thresholds = literal({flag: threshold for flag, (_, threshold) in flags.items()})
    report = derive(
        churn_by_groupings(segmented_df, sections), threshold=f"{thresholds}[section]"
    )
    return project(
        report, "section", "group_name", "threshold", "user_count", "churn_rate"
    )


def churn_by_bands(
    df: DataFrame, column: str, inner_edges: Sequence[float], labels: Sequence[str]
) -> DataFrame:
    """Compute churn by labelled, right-closed bands of a column, numbered from 1."""
    band_numbers = range(1, len(labels) + 1)
    value_expr = to_number(quote(column))
    banded_df = project(
        df.filter(f"{value_expr} IS NOT NULL"),
        LABEL,
        band_no=cut(value_expr, inner_edges, band_numbers),
        band=cut(value_expr, inner_edges, labels),
    )
    bands = create_literal_df(
        df.sparkSession, {"band_no": "int", "band": "string"}, zip(band_numbers, labels)
    )
    return churn_by(banded_df, bands.columns, bands)


def _churn_by_edges(df: DataFrame, column: str, edges: Sequence[float]) -> DataFrame:
    value_expr = to_number(quote(column))
    binned_df = project(
        df.filter(f"{value_expr} IS NOT NULL"),
        LABEL,
        bin_no=cut(value_expr, edges[1:-1]),
    )
    bins = create_literal_df(
        df.sparkSession, {"bin_no": "int"}, zip(range(len(edges) - 1))
    )
    edges_expr = f"CAST({literal(edges)} AS array<double>)"
    report = derive(
        churn_by(binned_df, ["bin_no"], bins),
        lower_edge=f"{edges_expr}[bin_no]",
        upper_edge=f"{edges_expr}[bin_no + 1]",
    )
    return project(
        report, "bin_no", "lower_edge", "upper_edge", "user_count", "churn_rate"
    )


def _get_min_max(df: DataFrame, column: str) -> tuple[float, float]:
    value_expr = to_number(quote(column))
    return summarize(
        df,
        low=f"coalesce(min({value_expr}), 0)",
        high=f"coalesce(max({value_expr}), 0)",
    ).first()


def churn_by_equal_width(df: DataFrame, column: str, num_bins: int = 5) -> DataFrame:
    """Compute churn by right-closed, equal-width bins between a column's min and max."""
    return _churn_by_edges(
        df, column, equal_width_edges(*_get_min_max(df, column), num_bins)
    )


def churn_by_quantile(df: DataFrame, column: str, num_bins: int = 5) -> DataFrame:
    """Compute churn by exact quantile bins. Tied values stay in the same bin, so bins may merge."""
    quantiles = array(
        interpolated_quantile(Fraction(i, num_bins)) for i in range(num_bins + 1)
    )
    raw_edges = (
        summarize(empirical_distributions(df, [column]), edges=quantiles).first().edges
    )
    edges = sorted(set(raw_edges) - {None})
    return _churn_by_edges(df, column, edges * 2 if len(edges) == 1 else edges)


def histogram(
    df: DataFrame, column: str, by: str = LABEL, num_bins: int = 60
) -> DataFrame:
    """Count rows per group in right-closed, equal-width bins between a column's min and max."""
    low, high = map(literal, _get_min_max(df, column))
    value_expr = to_number(quote(column))
    bin_no = f"int(greatest(ceil({num_bins} * ({value_expr} - {low}) / ({high} - {low})) - 1, 0))"
    binned_df = project(
        df.filter(f"{value_expr} IS NOT NULL"),
        by,
        bin_no=literal((num_bins - 1) // 2) if low == high else bin_no,
    )
    return summarize(
        binned_df,
        ["bin_no", by],
        lower_edge=f"{low} + bin_no * ({high} - {low}) / {num_bins}",
        upper_edge=f"{low} + (bin_no + 1) * ({high} - {low}) / {num_bins}",
        user_count="count(*)",
    )


def churn_by_activity_trend(features: DataFrame) -> DataFrame:
    """Compute churn by listening trend: dormant, stopped, started, falling, rising or steady."""
    trends = derive(features, trend=case_when(ACTIVITY_TRENDS))
    return churn_by(trends, ["trend"], avg_change=f"avg({ACTIVITY_TREND})")


def class_balance(cohort: DataFrame) -> DataFrame:
    """Compute each label's count, share and training class weight. Missing labels are reported as -1."""
    counts = summarize(
        project(cohort, **{LABEL: fill_missing(LABEL)}), [LABEL], user_count="count(*)"
    )
    negatives, positives = (
        f"sum(IF({LABEL} = {label}, user_count, 0)) OVER ()" for label in (0, 1)
    )
    shares = derive(counts, share="user_count / sum(user_count) OVER ()")
    return derive(
        rank_report(shares, "size_rank", f"user_count DESC, {LABEL}"),
        class_weight=f"CASE {LABEL} WHEN 0 THEN 1D WHEN 1 THEN {negatives} / greatest({positives}, 1) END",
        positive_rate=f"try_divide({positives}, {positives} + {negatives})",
    )
