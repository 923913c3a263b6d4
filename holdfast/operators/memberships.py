"""Cohorts and churn labels derived from billing.

A subscriber churns if they make no purchase within 30 days after their membership expires. A
cancellation alone is not churn: many subscribers cancel only to change their plan.

Billing rows are first aggregated to one row per subscriber and day. Downstream window partitions
therefore hold at most one row per calendar day, however many rows an account has.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.dates import (
    to_date_key,
    is_valid_date,
    month_end,
    valid_date_key_to_date,
)
from holdfast.functions.sql import case_when, literal
from holdfast.operators.frames import derive, project, summarize
from holdfast.operators.rollups import BILLING_DATE, filter_as_of
from holdfast.schemas import DEFAULT_SNAPSHOT, KEY, LABEL

GRACE_DAYS = 30

_LATEST_FIRST_WINDOW = f"PARTITION BY {KEY} ORDER BY day DESC"
_LATER_DAYS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def _valid_billing_events(billing: DataFrame) -> DataFrame:
    """Return billing rows with a non-null subscriber key and valid transaction and expiry dates."""
    valid_rows = billing.filter(
        f"{KEY} IS NOT NULL AND {is_valid_date(BILLING_DATE)} "
        f"AND {is_valid_date('membership_expire_date')}"
    )
    return derive(
        valid_rows,
        day=valid_date_key_to_date(BILLING_DATE),
        expiry=valid_date_key_to_date("membership_expire_date"),
        cancels="is_cancel <=> 1",
    )


def expiring_cohort(
    billing: DataFrame,
    snapshot: date = DEFAULT_SNAPSHOT,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return subscribers whose membership, as of the snapshot, expires from ``start`` to ``end`` inclusive.

    The range defaults to the day after the snapshot through the end of that day's month. The latest
    transaction determines the expiry; same-day ties prefer a cancellation, then the later expiry.
    """
    start = start or snapshot + timedelta(days=1)
    end = end or month_end(start)
    # Pack the day, cancellation flag and expiry into one integer, in order of precedence.
    # Its max uses a hash aggregate, whereas the max of a struct would sort the whole history.
    sort_key = (
        f"({BILLING_DATE} * 10 + int(cancels)) * 100000000L + membership_expire_date"
    )
    events = _valid_billing_events(filter_as_of(billing, BILLING_DATE, snapshot))
    latest_events = project(
        summarize(events, [KEY], deciding=f"max({sort_key})"),
        KEY,
        decided_on=valid_date_key_to_date("(deciding div 1000000000)"),
        expiry_date=valid_date_key_to_date("(deciding % 100000000)"),
        cancelled="deciding div 100000000 % 10 = 1",
    )
    return latest_events.filter(
        f"expiry_date >= {literal(start)} AND expiry_date <= {literal(end)}"
    )


def _aggregate_daily_billing(billing: DataFrame, **extra_aggregates: str) -> DataFrame:
    """Aggregate billing events per subscriber and day, including the end-of-day ``expiry_date``."""
    return summarize(
        _valid_billing_events(billing),
        [KEY, "day"],
        expiry_date="coalesce(max(IF(cancels, expiry, NULL)), max(expiry))",
        cancellations="count_if(cancels)",
        cancelled_to="min(IF(cancels, expiry, NULL))",
        bought="bool_or(NOT cancels)",
        plan_days="max(IF(cancels, NULL, payment_plan_days))",
        **extra_aggregates,
    )


def _membership_states(
    billing: DataFrame, grace_days: int, **daily_aggregates: str
) -> DataFrame:
    """Return each membership state, valid from ``day`` until ``next_day``, with its churn label."""
    daily_billing = derive(
        _aggregate_daily_billing(billing, **daily_aggregates),
        next_day=f"lag(day) OVER ({_LATEST_FIRST_WINDOW})",
        renewal_date=f"min(IF(bought, day, NULL)) OVER ({_LATEST_FIRST_WINDOW} {_LATER_DAYS_FRAME})",
    )
    pre_renewal_window = (
        f"PARTITION BY {KEY}, renewal_date ORDER BY day DESC {_LATER_DAYS_FRAME}"
    )
    return _with_churn_label(
        derive(
            daily_billing, cancelled_to=f"min(cancelled_to) OVER ({pre_renewal_window})"
        ),
        grace_days,
    )


def _with_churn_label(memberships: DataFrame, grace_days: int) -> DataFrame:
    """Add the churn label from ``expiry_date``, ``renewal_date`` and ``cancelled_to``.

    ``cancelled_to`` is the earliest expiry set by a cancellation before the renewal.
    """
    effective_expiry = "least(expiry_date, cancelled_to)"
    gap_days = f"datediff(renewal_date, {effective_expiry})"
    label = f"IF({gap_days} <= {grace_days}, 0L, 1L)"
    return derive(
        memberships,
        effective_expiry=effective_expiry,
        gap_days=gap_days,
        **{LABEL: label},
    )


def label_churn(
    billing: DataFrame,
    snapshot: date = DEFAULT_SNAPSHOT,
    start: date | None = None,
    end: date | None = None,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """Label the subscribers in :func:`expiring_cohort` using their billing events after the snapshot.

    The first purchase counts as the renewal. Cancellations before it can move the expiry earlier.
    """
    daily_billing = _aggregate_daily_billing(
        billing.filter(f"{BILLING_DATE} > {to_date_key(snapshot)}")
    )
    outcomes = summarize(
        derive(
            daily_billing,
            renewal_date=f"min(IF(bought, day, NULL)) OVER (PARTITION BY {KEY})",
        ),
        [KEY],
        renewal_date="min(renewal_date)",
        cancelled_to="min(IF(day >= renewal_date, NULL, cancelled_to))",
    )
    labelled = _with_churn_label(
        expiring_cohort(billing, snapshot, start, end).join(outcomes, KEY, "left"),
        grace_days,
    )
    return project(
        labelled,
        KEY,
        "expiry_date",
        "effective_expiry",
        "renewal_date",
        "gap_days",
        LABEL,
    )


def monthly_churn_rates(billing: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Compute the size and churn rate of each monthly expiring cohort whose grace period has ended.

    A state only counts towards its expiry month, so all months are computed in one pass.
    """
    max_billing_date = f"max(IF({is_valid_date(BILLING_DATE)}, {BILLING_DATE}, NULL))"
    observation_end = summarize(
        billing, horizon=valid_date_key_to_date(max_billing_date)
    ).scalar()
    states = derive(
        _membership_states(billing, grace_days),
        month_start="trunc(expiry_date, 'month')",
    )
    monthly_rates = summarize(
        states.filter(
            "day < month_start AND (next_day IS NULL OR next_day >= month_start)"
        ),
        ["month_start"],
        cohort_size="count(*)",
        churned=f"sum({LABEL})",
        churn_rate=f"avg({LABEL})",
        returned_later=f"count_if({LABEL} = 1 AND renewal_date IS NOT NULL)",
    )
    return monthly_rates.filter(
        F.expr(f"date_add(last_day(month_start), {grace_days})") <= observation_end
    )


def cancellation_outcomes(
    billing: DataFrame, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Find the next purchase for each subscriber and cancellation date, and classify its timing."""
    purchase = "IF(bought, struct(day, plan_days), NULL)"
    daily_billing = derive(
        _aggregate_daily_billing(billing),
        next=f"last({purchase}, true) OVER ({_LATEST_FIRST_WINDOW} ROWS UNBOUNDED PRECEDING)",
    )
    outcome_cases = [
        ("next IS NULL", "none"),
        ("next.day = day", "same_day"),
        (f"datediff(next.day, cancelled_to) <= {grace_days}", "in_time"),
    ]
    return project(
        daily_billing.filter("cancellations > 0"),
        KEY,
        cancel_date="day",
        cancellations="cancellations",
        expiry_date="cancelled_to",
        next_purchase_date="next.day",
        next_plan_days="next.plan_days",
        outcome=case_when(outcome_cases, "late"),
    )


def promotion_runs(billing: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Group each subscriber's free purchase days into runs and label the ``outcome`` after each run.

    Only a day with a paid purchase ends a run. A run is converted if that purchase falls within the
    grace period, and stays open until the billing history reaches the end of that period.
    """
    was_free = "bool_and(IF(cancels, NULL, actual_amount_paid <=> 0))"
    paid_day_count = (
        f"count_if(NOT was_free) OVER ({_LATEST_FIRST_WINDOW} ROWS UNBOUNDED PRECEDING)"
    )
    runs = summarize(
        derive(
            _membership_states(billing, grace_days, was_free=was_free),
            run=paid_day_count,
        ).filter("was_free"),
        [KEY, "run"],
        first_date="min(day)",
        last_date="max(day)",
        free_dates="count(*)",
        **{
            name: f"max_by({name}, day)"
            for name in ("expiry_date", "effective_expiry", "renewal_date", LABEL)
        },
    )
    runs_with_horizon = runs.withColumn(
        "horizon",
        summarize(_valid_billing_events(billing), horizon="max(day)").scalar(),
    )
    is_open = (
        f"renewal_date IS NULL AND date_add(effective_expiry, {grace_days}) > horizon"
    )
    outcome = case_when([(f"{LABEL} = 0", "converted"), (is_open, "open")], "churned")
    return derive(runs_with_horizon, outcome=outcome).drop("run", LABEL, "horizon")


def membership_spells(billing: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Return each continuous membership spell, from a purchase to the first expiry not renewed in time.

    Churn is only observable after the grace period, so spells are right-censored ``grace_days`` before the
    latest billing date. Spells that start after this cutoff have null ``observed_days``. An expiry earlier
    than its purchase date is clamped to that date.
    """
    states = _membership_states(
        billing, grace_days, auto_renews="bool_or(NOT cancels AND is_auto_renew <=> 1)"
    )
    terms = derive(states.filter("bought"), end_date="greatest(day, effective_expiry)")
    lapse_count = f"count_if(datediff(renewal_date, end_date) > {grace_days}) OVER ({_LATEST_FIRST_WINDOW} ROWS UNBOUNDED PRECEDING)"
    spells = summarize(
        derive(terms, spell=lapse_count),
        [KEY, "spell"],
        start_date="min(day)",
        end_date="max_by(end_date, day)",
        purchase_dates="count(*)",
        began_with_auto_renew="min_by(auto_renews, day)",
    )
    censoring_date = summarize(
        _valid_billing_events(billing), settled=f"date_sub(max(day), {grace_days})"
    ).scalar()
    return derive(
        spells.withColumn("settled", censoring_date),
        has_churned="end_date <= settled",
        observed_days="IF(start_date <= settled, datediff(least(end_date, settled), start_date), NULL)",
    ).drop("spell", "settled")


def label_agreement(supplied: DataFrame, derived: DataFrame) -> DataFrame:
    """Cross-tabulate the subscribers of two cohorts by supplied and derived label."""
    label_name = case_when(
        [(f"{LABEL} = 1", "churn"), (f"{LABEL} = 0", "stay")], "unlabelled"
    )
    label_pairs = project(supplied, KEY, supplied_label=label_name).join(
        project(derived, KEY, derived_label=label_name), KEY, "full"
    )
    label_columns = ["supplied_label", "derived_label"]
    counts = summarize(
        label_pairs.fillna("absent", label_columns),
        label_columns,
        user_count="count(*)",
    )
    return derive(counts, share="user_count / sum(user_count) OVER ()")
