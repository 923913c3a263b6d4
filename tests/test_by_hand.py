"""Test reports on five subscribers against hand-computed values. The log lines are synthetic."""

import math
from collections import Counter
from datetime import date

import pytest

from holdfast.jobs import reports
from holdfast.plans.catalog import all_queries
from holdfast.plans.inputs import materialize_feature_table
from tests.awkward import make_log_line
from tests.support import get_physical_plan, write_tables


def make_transaction_row(
    msno, amount_paid, is_auto_renew, transaction_date, expiry_date, cancels=0
) -> tuple:
    return (
        msno,
        1,
        30,
        100,
        amount_paid,
        is_auto_renew,
        transaction_date,
        expiry_date,
        cancels,
    )


def make_usage_row(msno, log_date, total_secs) -> tuple:
    return msno, log_date, 0, 0, 0, 0, 1, 1, total_secs


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    """Write the input tables. Recency at the snapshot is a=8, b=27, c=58 and d=0 days; e has no transactions."""
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        cohort=[("a", 0), ("b", 1), ("c", 1), ("d", None), ("e", 0)],
        members=[
            ("a", 1, 30, "male", 7, 20160101),
            ("b", 2, 0, None, 7, 20160230),
            ("z", 1, 101, None, 7, None),
        ],
        billing_events=[
            make_transaction_row("a", 100, 1, 20170120, 20170220),
            make_transaction_row("a", 100, 1, 20170220, 20170320),
            make_transaction_row("a", 100, 1, 20170320, 20170420),
            *(
                make_transaction_row("b", 0, 0, day, expiry)
                for day, expiry in [(20161201, 20170101), (20170101, 20170201)]
            ),
            make_transaction_row("b", 0, 1, 20170201, 20170301),
            make_transaction_row("c", 0, 0, 20170101, 20170131),
            make_transaction_row("d", 1000, 1, 20170228, 20170305, cancels=1),
            make_transaction_row(None, 5, 0, None, None),
            make_transaction_row("y", 0, 0, 20170105, 20170205),
            make_transaction_row("y", 5, 0, 20170215, 20170315),
        ],
        user_logs=[
            make_usage_row("a", 20170227, 90_000.0),
            make_usage_row("a", 20170229, -1.0),
            make_usage_row("x", 20170101, math.nan),
        ],
        prediction_log=enumerate(
            [
                make_log_line(
                    probability=0.5,
                    msno="a",
                    total_payment=200,
                    gender="Male",
                    total_cancel_count=1,
                ),
                make_log_line(
                    probability=0.5,
                    msno="b",
                    total_payment=30,
                    gender="male",
                    total_cancel_count=1,
                ),
                make_log_line(
                    probability=0.9, msno="c", total_payment=None, total_cancel_count=1
                ),
                make_log_line(
                    probability=0.7, msno="e", total_payment=0, total_cancel_count=1
                ),
                make_log_line(probability=0.1, msno="stranger"),
            ]
        ),
    )


@pytest.fixture(scope="module")
def rows_of(spark, tables):
    return lambda query_name: all_queries()[query_name](spark, tables).collect()


def test_business_insights(rows_of):
    assert {row.group_name: row[2:] for row in rows_of("business_insights_report")} == {
        "All": (5, 0.5),
        "Ghost": (1, 0),
        "Active": (4, 2 / 3),
        "0 Promos": (3, 0),
        "1-2 Promos": (1, 1),
        "> 2 Promos": (1, 1),
        "Majority Auto-Renew": (2, 0),
        "Manual Renewal": (3, 2 / 3),
    }


def test_risk_flags_and_segments(rows_of):
    # The four ranks map to bins 1, 2, 4 and 5, giving RFM scores a=444, b=251, c=112 and d=525.
    assert {row[:2]: row[2:] for row in rows_of("detailed_eda_report")} == {
        ("overall", "All"): (None, 5, 0.5),
        ("high_promo_txn", "true"): (0, 2, 1),
        ("high_promo_txn", "false"): (0, 3, 0),
        ("high_promo_ratio", "true"): (0.5, 2, 1),
        ("high_promo_ratio", "false"): (0.5, 3, 0),
        ("high_cancel_rate", "true"): (0, 1, None),
        ("high_cancel_rate", "false"): (0, 4, 0.5),
        ("rfm_segment", "Loyal / Engaged"): (None, 1, 0),
        ("rfm_segment", "Discount Sensitive"): (None, 1, 1),
        ("rfm_segment", "Lost / Hibernating"): (None, 1, 1),
        ("rfm_segment", "Promising"): (None, 1, None),
        ("rfm_segment", "No History"): (None, 1, 0),
    }


def test_rfm_segment_migration(rows_of):
    # A month earlier, the three ranks map to bins 1, 3 and 5, giving RFM scores a=515, b=351 and c=133.
    assert set(rows_of("rfm_migration")) == {
        ("Promising", "Loyal / Engaged", 1, 1, 0),
        ("Potential Loyalists", "Discount Sensitive", 1, 1, 1),
        ("Lost / Hibernating", "Lost / Hibernating", 1, 1, 1),
        ("No History", "Promising", 1, 0.5, None),
        ("No History", "No History", 1, 0.5, 0),
    }


def test_raw_data_audit(rows_of):
    findings = rows_of("raw_data_audit")
    assert len(findings) == 17 and {
        row.table_rows for row in findings if row.table_name == "billing_events"
    } == {11}
    user_log_findings = [
        "outside_cohort",
        "invalid_date",
        "after_snapshot",
        "negative_secs",
        "excess_secs",
        "missing_secs",
    ]
    assert {row[:2]: row.affected_rows for row in findings if row.affected_rows} == {
        **{
            ("billing_events", finding): 1
            for finding in ("null_key", "null_date", "after_snapshot")
        },
        ("billing_events", "outside_cohort"): 2,
        **{("user_logs", finding): 1 for finding in user_log_findings},
        ("members", "invalid_age"): 2,
        ("members", "invalid_date"): 1,
        ("cohort", "no_member_row"): 3,
        ("cohort", "bad_label"): 1,
    }


def test_box_plot_stats(rows_of):
    box_stats = {
        row.is_churn: row[2:]
        for row in rows_of("feature_box_stats")
        if row.feature == "total_payment"
    }
    assert box_stats == {
        0: (2, 50, 100, 150, 0, 200, 0),
        1: (2, 0, 0, 0, 0, 0, 0),
        -1: (1, *[1000] * 5, 0),
    }


def test_recency_histogram(rows_of):
    bins = sorted(rows_of("recency_histogram"))
    assert [(*row[:2], row.user_count) for row in bins] == [
        (0, 0, 1),
        (1, -1, 1),
        (9, 0, 1),
        (28, 1, 1),
        (59, 1, 1),
    ]
    assert bins[2][2:4] == pytest.approx((7.85, 53 / 6))


def test_supplied_and_derived_label_agreement(rows_of):
    pairs = [
        ("stay", "stay"),
        ("churn", "churn"),
        ("churn", "absent"),
        ("unlabelled", "churn"),
        ("stay", "absent"),
    ]
    assert Counter(rows_of("label_agreement")) == Counter(
        (*pair, 1, 1 / 6) for pair in [*pairs, ("absent", "churn")]
    )


def test_promo_run_outcomes(rows_of):
    assert sorted(rows_of("promo_run_outcomes")) == [
        (
            "b",
            date(2016, 12, 1),
            date(2017, 2, 1),
            3,
            *[date(2017, 3, 1)] * 2,
            None,
            "open",
        ),
        ("c", *[date(2017, 1, 1)] * 2, 1, *[date(2017, 1, 31)] * 2, None, "churned"),
        (
            "y",
            *[date(2017, 1, 5)] * 2,
            1,
            *[date(2017, 2, 5)] * 2,
            date(2017, 2, 15),
            "converted",
        ),
    ]


def test_served_prediction_quality(rows_of):
    # AUC over the four positive-negative pairs: c ranks above a and e, b ties with a, and b ranks below e.
    assert rows_of("served_prediction_quality") == [
        (date(2017, 3, 1), 1, 1, 1, 1, 2, 2.5 / 4)
    ]


def test_training_serving_skew(rows_of):
    skew = {row.column_name: row[1:] for row in rows_of("training_serving_skew")}
    assert len(skew) == 15 and skew["total_payment"] == (3, 1, 1 / 3, 10)
    assert skew["gender"] == (1, 1, 1, None) and skew["city"] == (0, 0, None, None)


def test_proportion_drift(rows_of):
    (cancel_drift,) = (
        row[1:]
        for row in rows_of("proportion_drift")
        if row.column_name == "total_cancel_count"
    )
    assert cancel_drift == pytest.approx(
        (5, 5, 0.2, 0.8, 0.6 / math.sqrt(0.1), 0.05778, False), rel=1e-4
    )


def test_preview_aggregates_only_selected_subscribers(spark, tables):
    preview_df = all_queries()["preview_features"](spark, tables, rows=2)
    assert get_physical_plan(preview_df).count("LeftSemi") == 3
    assert [(row.msno, row.total_transactions) for row in preview_df.collect()] == [
        ("a", 2),
        ("b", 3),
    ]


def test_drift_check_skips_empty_log(spark, tables, monkeypatch, tmp_path):
    expected_dtypes = all_queries()["drift_report"](spark, tables).dtypes
    monkeypatch.delattr(reports.drift, "column_drift")
    report_df = reports.check_drift(
        spark,
        materialize_feature_table(spark, tables),
        str(tmp_path / "no log"),
        str(tmp_path),
    )
    assert report_df.dtypes == expected_dtypes and report_df.isEmpty()
