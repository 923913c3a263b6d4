"""Aggregate billing and listening histories to one row per subscriber.

Every measure is a sum or a maximum, so Spark partially aggregates before the shuffle and a hot key
produces only one row per task. Stored totals can also be updated incrementally without rescanning history.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from holdfast.functions.dates import (
    SECONDS_PER_DAY,
    to_date_key,
    in_trailing_window,
    is_valid_date,
    valid_date_key_to_date,
)
from holdfast.functions.numbers import clamp, ratio, to_number
from holdfast.functions.sql import literal
from holdfast.operators.frames import union_by_name, derive, project, summarize
from holdfast.schemas import BILLING_FEATURES, DEFAULT_SNAPSHOT, KEY, USAGE_FEATURES

BILLING_DATE = "transaction_date"
LOG_DATE = "date"

# Inclusive bounds of the two activity windows, in days before the snapshot.
ACTIVITY_WINDOWS = {"recent_30": (0, 29), "previous_30": (30, 59)}
ACTIVITY_TREND = "recent_30_active_days - previous_30_active_days"


class Measure(NamedTuple):
    """An aggregate defined by its output name, per-row expression and aggregate function."""

    name: str
    per_row: str
    combine: str = "sum"

    def over(self, expr: str) -> str:
        """Return SQL that aggregates ``expr``. A sum with no non-null values is 0."""
        return f"coalesce(sum({expr}), 0)" if self.combine == "sum" else f"max({expr})"

    def of_two(self, existing: str, incoming: str) -> str:
        """Return SQL that merges two partial aggregates. ``existing`` may be null."""
        return (
            f"coalesce({existing}, 0) + {incoming}"
            if self.combine == "sum"
            else f"greatest({existing}, {incoming})"
        )


class Ratio(NamedTuple):
    """A ratio of two totals, clamped to [0, ``ceiling``] if a ceiling is set."""

    name: str
    numerator: str
    denominator: str
    ceiling: float | None = None


RATIOS = (
    Ratio("avg_payment_value", "total_payment", "total_transactions"),
    Ratio("cancel_rate", "total_cancel_count", "total_transactions", 1.0),
    Ratio("promo_ratio", "promo_transaction_count", "total_transactions", 1.0),
    Ratio("auto_renew_ratio", "auto_renew_count", "total_transactions", 1.0),
    Ratio("avg_secs_played_daily", "total_secs_played", "active_days"),
    Ratio("avg_unique_songs_daily", "total_unique_songs", "active_days"),
    Ratio("completion_rate", "total_songs_100_percent", "total_songs_played", 1.0),
    Ratio("uniqueness_rate", "total_unique_songs", "total_songs_played", 1.0),
    Ratio(
        "recent_activity_ratio",
        "recent_30_active_days",
        "previous_30_active_days",
        30.0,
    ),
    Ratio("recent_listening_ratio", "recent_30_secs", "previous_30_secs", 30.0),
)


def _one_if(condition: str) -> str:
    return f"IF({condition}, 1, 0)"


def _valid_date_or_null(date_key: str) -> str:
    return f"IF({is_valid_date(date_key)}, {date_key}, NULL)"


# Daily listening time cannot be negative or exceed 24 hours.
_CLAMPED_SECONDS = clamp(to_number("total_secs"), 0.0, float(SECONDS_PER_DAY))

BILLING_MEASURES = (
    Measure("total_transactions", _one_if("payment_method_id IS NOT NULL")),
    Measure("total_payment", "double(actual_amount_paid)"),
    Measure("total_plan_days", "double(payment_plan_days)"),
    Measure("known_plans", _one_if("payment_plan_days IS NOT NULL")),
    Measure("total_cancel_count", "is_cancel"),
    Measure("promo_transaction_count", _one_if("actual_amount_paid = 0")),
    Measure("auto_renew_count", "is_auto_renew"),
    Measure("last_transaction_number", _valid_date_or_null(BILLING_DATE), "max"),
    Measure("last_expiry_number", _valid_date_or_null("membership_expire_date"), "max"),
)

USAGE_MEASURES = (
    Measure("total_secs_played", _CLAMPED_SECONDS),
    Measure("total_unique_songs", "num_unq"),
    Measure("total_songs_played", "num_25 + num_50 + num_75 + num_985 + num_100"),
    Measure("total_songs_100_percent", "num_100"),
    Measure("active_days", _one_if(is_valid_date(LOG_DATE))),
)


def window_measures(snapshot: date) -> list[Measure]:
    """Return measures for listening seconds and log row count in each activity window before the snapshot."""
    measures = []
    for window, days_back in ACTIVITY_WINDOWS.items():
        in_window = in_trailing_window(LOG_DATE, snapshot, *days_back)
        measures.append(
            Measure(f"{window}_secs", f"IF({in_window}, {_CLAMPED_SECONDS}, NULL)")
        )
        measures.append(Measure(f"{window}_active_days", _one_if(in_window)))
    return measures


def listening_measures(snapshot: date) -> list[Measure]:
    """Return the lifetime and windowed measures together, so the logs are scanned only once."""
    return [*USAGE_MEASURES, *window_measures(snapshot)]


def filter_as_of(events: DataFrame, date_column: str, snapshot: date) -> DataFrame:
    """Keep events with a non-null key dated on or before the snapshot, to prevent data leakage.

    Compares the raw date key, valid or not, so the predicate is pushed down to the Parquet reader.
    """
    return events.filter(
        f"{KEY} IS NOT NULL AND {date_column} <= {to_date_key(snapshot)}"
    )


def total(events: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    """Aggregate the measures per subscriber. Also supports streaming DataFrames."""
    return summarize(events, [KEY], **{m.name: m.over(m.per_row) for m in measures})


def merge_events_into_totals(
    totals: DataFrame, events: DataFrame, measures: Sequence[Measure]
) -> DataFrame:
    """Merge new events into existing totals and return the totals for all subscribers."""
    increments_df = project(events, KEY, **{m.name: m.per_row for m in measures})
    return summarize(
        union_by_name([totals, increments_df]),
        [KEY],
        **{m.name: m.over(m.name) for m in measures},
    )


def changed_totals(
    totals: DataFrame, events: DataFrame, measures: Sequence[Measure]
) -> DataFrame:
    """Like :func:`merge_events_into_totals`, but return only subscribers with new events."""
    existing_df = project(
        totals, KEY, **{f"earlier_{m.name}": m.name for m in measures}
    )
    joined_df = total(events, measures).join(existing_df, KEY, "left")
    return project(
        joined_df,
        KEY,
        **{m.name: m.of_two(f"earlier_{m.name}", m.name) for m in measures},
    )


def with_ratios(df: DataFrame) -> DataFrame:
    """Add each ratio whose numerator and denominator exist. Existing ratios are re-clamped, not recomputed."""
    columns = set(df.columns)
    ratio_exprs = {}
    for name, numerator, denominator, ceiling in RATIOS:
        if {numerator, denominator} <= columns:
            expr = to_number(name if name in columns else ratio(numerator, denominator))
            ratio_exprs[name] = expr if ceiling is None else clamp(expr, 0.0, ceiling)
    return derive(df, **ratio_exprs)


def with_billing_dates(totals: DataFrame, snapshot: str) -> DataFrame:
    """Add mean plan length, dates and day counts to billing totals. ``snapshot`` is a SQL expression."""
    last_transaction = valid_date_key_to_date("last_transaction_number")
    last_expiry = valid_date_key_to_date("last_expiry_number")
    return derive(
        totals,
        avg_plan_days="try_divide(total_plan_days, known_plans)",
        last_transaction_date=last_transaction,
        last_membership_expire_date=last_expiry,
        days_since_last_transaction=f"bigint(datediff({snapshot}, {last_transaction}))",
        days_until_membership_expire=f"double(datediff({last_expiry}, {snapshot}))",
    )


def transaction_rollup(
    billing: DataFrame, snapshot: date = DEFAULT_SNAPSHOT
) -> DataFrame:
    """Compute billing totals, recency and ratios per subscriber as of the snapshot."""
    totals = total(filter_as_of(billing, BILLING_DATE, snapshot), BILLING_MEASURES)
    return project(
        with_ratios(with_billing_dates(totals, literal(snapshot))),
        KEY,
        *BILLING_FEATURES,
    )


def usage_rollup(logs: DataFrame, snapshot: date = DEFAULT_SNAPSHOT) -> DataFrame:
    """Compute listening totals and engagement ratios per subscriber as of the snapshot.

    ``active_days`` counts log rows with a valid date, so rows for the same day are not deduplicated.
    """
    totals = total(filter_as_of(logs, LOG_DATE, snapshot), USAGE_MEASURES)
    return project(with_ratios(totals), KEY, *USAGE_FEATURES)


def activity_windows(logs: DataFrame, snapshot: date = DEFAULT_SNAPSHOT) -> DataFrame:
    """Compare the last 30 days with the previous 30, for subscribers active in either window."""
    max_lookback_days = max(end for _, end in ACTIVITY_WINDOWS.values())
    recent_logs = logs.filter(
        f"{KEY} IS NOT NULL AND {in_trailing_window(LOG_DATE, snapshot, 0, max_lookback_days)}"
    )
    totals = total(recent_logs, window_measures(snapshot))
    return derive(with_ratios(totals), activity_trend_abs=ACTIVITY_TREND)
