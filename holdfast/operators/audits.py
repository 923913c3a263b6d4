"""Data quality audits of the raw tables and model inputs."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from holdfast.functions.dates import (
    SECONDS_PER_DAY,
    to_date_key,
    is_valid_date,
    valid_date_key_to_date,
)
from holdfast.functions.numbers import to_number
from holdfast.functions.sql import literal, struct
from holdfast.operators.features import Histories
from holdfast.operators.frames import (
    union_by_name,
    derive,
    explode_records,
    project,
    summarize,
)
from holdfast.operators.preprocessing import is_plausible_age
from holdfast.operators.profiling import control_totals
from holdfast.operators.rollups import BILLING_DATE, LOG_DATE
from holdfast.schemas import DEFAULT_SNAPSHOT, KEY, LABEL

_SECONDS = to_number("total_secs")


def _aggregate_findings(
    table_name: str, counts_df: DataFrame, findings: Sequence[str]
) -> DataFrame:
    """Sum partial counts and return one row per finding, with the table's total row count."""
    totals_df = summarize(
        counts_df,
        **{name: f"coalesce(sum({name}), 0)" for name in [*findings, "table_rows"]},
    )
    records = (
        struct(
            table_name=literal(table_name),
            finding=literal(name),
            affected_rows=name,
            table_rows="table_rows",
        )
        for name in findings
    )
    return explode_records(totals_df, records)


def _audit_keyed(
    table_name: str,
    df: DataFrame,
    checks: Mapping[str, str],
    reference_df: DataFrame,
    unmatched_finding: str,
) -> DataFrame:
    """Count the rows flagged by each check, and the rows whose non-null key is missing from ``reference_df``.

    Rows are pre-aggregated by key, so high-volume accounts do not skew the join.
    """
    count_exprs = {name: f"count_if({condition})" for name, condition in checks.items()}
    key_counts_df = summarize(df, [KEY], table_rows="count(*)", **count_exprs)
    joined_df = key_counts_df.join(
        project(reference_df, KEY, is_known="true"), KEY, "left"
    )
    unmatched_expr = f"IF({KEY} IS NOT NULL AND is_known IS NULL, table_rows, 0)"
    return _aggregate_findings(
        table_name,
        derive(joined_df, **{unmatched_finding: unmatched_expr}),
        [*checks, unmatched_finding],
    )


def raw_data_audit(
    cohort: DataFrame, histories: Histories, snapshot: date = DEFAULT_SNAPSHOT
) -> DataFrame:
    """Count the raw rows that the feature job excludes at the snapshot cutoff, drops, clamps or cannot assign a date."""

    def build_event_checks(date_column: str) -> dict[str, str]:
        return {
            "null_key": f"{KEY} IS NULL",
            "null_date": f"{date_column} IS NULL",
            "invalid_date": f"NOT {is_valid_date(date_column)}",
            "after_snapshot": f"{date_column} > {to_date_key(snapshot)}",
        }

    log_checks = {
        **build_event_checks(LOG_DATE),
        "negative_secs": f"{_SECONDS} < 0",
        "excess_secs": f"{_SECONDS} > {SECONDS_PER_DAY}",
        "missing_secs": f"{_SECONDS} IS NULL",
    }
    member_flags_df = project(
        histories.members,
        table_rows="1",
        invalid_age=f"int({is_plausible_age('bd')} IS NOT TRUE)",
        invalid_date=f"int(NOT {is_valid_date('registration_init_time')})",
    )
    label_checks = {"bad_label": f"({LABEL} IN (0, 1)) IS NOT TRUE"}
    billing_checks = build_event_checks(BILLING_DATE)
    return union_by_name(
        [
            _audit_keyed(
                "billing_events",
                histories.billing_events,
                billing_checks,
                cohort,
                "outside_cohort",
            ),
            _audit_keyed(
                "user_logs", histories.user_logs, log_checks, cohort, "outside_cohort"
            ),
            _aggregate_findings(
                "members", member_flags_df, ["invalid_age", "invalid_date"]
            ),
            _audit_keyed(
                "cohort", cohort, label_checks, histories.members, "no_member_row"
            ),
        ]
    )


def impossible_listening_accounts(logs: DataFrame) -> DataFrame:
    """Return accounts with more than 24 hours of listening on any day, which are likely bots or shared accounts."""
    valid_logs_df = logs.filter(
        f"{KEY} IS NOT NULL AND {_SECONDS} > 0 AND {is_valid_date(LOG_DATE)}"
    )
    daily_totals_df = summarize(
        valid_logs_df,
        [KEY, LOG_DATE],
        log_rows="count(*)",
        clamped_rows=f"count_if(total_secs > {SECONDS_PER_DAY})",
        seconds="sum(total_secs)",
    )
    exceeds_full_day = f"seconds > {SECONDS_PER_DAY}"
    accounts_df = summarize(
        daily_totals_df,
        [KEY],
        log_rows="sum(log_rows)",
        listening_days="count(*)",
        impossible_days=f"count_if({exceeds_full_day})",
        first_impossible_date=valid_date_key_to_date(
            f"min(IF({exceeds_full_day}, {LOG_DATE}, NULL))"
        ),
        clamped_rows="sum(clamped_rows)",
        max_day_secs="max(seconds)",
    )
    return accounts_df.filter("impossible_days > 0")


def identifier_audit(
    df: DataFrame, model_inputs: Sequence[str], key: str = KEY
) -> DataFrame:
    """Flag the key and any input whose values are all unique, since a model could use them to memorize subscribers."""
    return project(
        control_totals(project(df, *dict.fromkeys([key, *model_inputs]))),
        "column_name",
        "row_count",
        "distinct_count",
        distinct_ratio="try_divide(distinct_count, row_count)",
        is_model_input=f"array_contains({literal(model_inputs)}, column_name)",
        is_identifier=f"column_name = {literal(key)} OR row_count >= 2 AND distinct_count = row_count",
    )
