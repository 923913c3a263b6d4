from datetime import date

import pytest

from holdfast.jobs.features import backfill_features, write_features
from holdfast.operators import rollups
from holdfast.operators.features import Histories, build_features, look_up
from holdfast.schemas import FEATURE_TABLE, SOURCE_TABLES
from holdfast.sources.tables import read_histories, read_table
from tests.support import (
    assert_same_rows,
    index_by_key,
    make_df,
    get_physical_plan,
    write_tables,
)


def build_features_by_key(spark, folder, **rows_by_table) -> dict:
    tables_dir = write_tables(folder, **rows_by_table)
    return index_by_key(
        build_features(
            read_table(spark, tables_dir, "cohort"), read_histories(spark, tables_dir)
        )
    )


def test_subscriber_without_history_gets_default_features(spark, tmp_path):
    features = build_features_by_key(spark, tmp_path, cohort=[("ghost", None)])[
        "ghost"
    ].asDict()
    assert {name for name, value in features.items() if value == -1} == {
        "is_churn",
        "city",
        "registered_via",
        "days_since_last_transaction",
    }
    assert {name for name, value in features.items() if value is None} == {
        "bd",
        "gender",
        "registration_init_time",
        "last_transaction_date",
        "last_membership_expire_date",
    }
    assert list(features.values()).count(0) == 29


def test_lookback_window_boundaries_at_30_and_60_days(spark, tmp_path):
    days = [20170301, 20170228, 20170130, 20170129, 20161231, 20161230, 20170132]
    logs = [
        {"msno": "a", "date": day, "total_secs": 2.0**i} for i, day in enumerate(days)
    ]
    row = build_features_by_key(spark, tmp_path, cohort=[("a", 0)], user_logs=logs)["a"]
    assert (row.recent_30_secs, row.previous_30_secs, row.total_secs_played) == (
        2 + 4,
        8 + 16,
        126,
    )
    assert (
        row.recent_30_active_days,
        row.previous_30_active_days,
        row.active_days,
    ) == (2, 2, 5)


def test_activity_ratios_are_capped_for_newly_active_subscriber(spark):
    logs_df = make_df(
        spark,
        SOURCE_TABLES["user_logs"],
        [{"msno": "a", "date": 20170220, "total_secs": 9.0}] * 2,
    )
    row = rollups.activity_windows(logs_df).first()
    assert (
        row.recent_30_active_days,
        row.recent_activity_ratio,
        row.recent_listening_ratio,
    ) == (2, 30, 30)


def test_last_expiry_date_is_max_across_transactions(spark, tmp_path):
    billing = [
        ("a", 1, 30, 149, 0, 1, 20170201, 20170430, 0),
        ("a", 1, 30, 149, 149, 1, 20170210, 20170316, 1),
    ]
    members = [("a", 1, 30, "male", 7, 20170315)]
    row = build_features_by_key(
        spark, tmp_path, cohort=[("a", 0)], members=members, billing_events=billing
    )["a"]
    assert (row.last_membership_expire_date, row.days_since_last_transaction) == (
        date(2017, 4, 30),
        18,
    )
    assert (row.promo_transaction_count, row.registration_age_days) == (1, 0)


def test_events_after_snapshot_do_not_leak_into_features(spark, small_tables):
    cohort_df = read_table(spark, small_tables, "cohort")
    histories = read_histories(spark, small_tables)
    truncated = Histories(
        histories.members,
        histories.billing_events.filter("transaction_date <= 20170115").repartition(3),
        histories.user_logs.filter("date <= 20170115").repartition(3),
    )
    snapshot = date(2017, 1, 15)
    assert_same_rows(
        build_features(cohort_df, histories, snapshot),
        build_features(cohort_df, truncated, snapshot),
    )


def test_each_table_is_scanned_and_shuffled_once(spark, like_a_cluster, small_tables):
    features_df = build_features(
        read_table(spark, small_tables, "cohort"), read_histories(spark, small_tables)
    )
    plan = get_physical_plan(features_df)
    assert features_df.dtypes == list(FEATURE_TABLE.items())
    assert (plan.count("FileScan"), plan.count("Exchange")) == (4, 4)
    assert (
        "LessThanOrEqual(date,20170228)" in plan
        and "LessThanOrEqual(transaction_date,20170228)" in plan
    )
    assert "plan_list_price" not in plan and "Python" not in plan
    assert "total_secs" not in get_physical_plan(
        features_df.select("msno", "total_payment", "promo_ratio")
    )
    assert "transaction_date" not in get_physical_plan(
        features_df.select("is_churn", "active_days")
    )


def test_backfill_overwrites_only_requested_snapshots(spark, tmp_path):
    def write_inputs(paid: int) -> str:
        billing = [
            ("a", 1, 30, 0, paid, 0, day, 20170430, 0) for day in (20170110, 20170210)
        ]
        return write_tables(tmp_path, cohort=[("a", 0)], billing_events=billing)

    january = date(2017, 1, 31)
    february = date(2017, 2, 28)
    output_path = str(tmp_path / "snapshots")
    backfill_features(spark, write_inputs(paid=10), output_path, [january, february])
    stored_df = backfill_features(spark, write_inputs(paid=70), output_path, [february])
    assert {row.snapshot_date: row.total_payment for row in stored_df.collect()} == {
        january: 10,
        february: 140,
    }

    february_df = write_features(
        spark, str(tmp_path), str(tmp_path / "features"), february
    )
    assert_same_rows(
        stored_df.filter("month(snapshot_date) = 2").drop("snapshot_date"),
        february_df.drop("is_churn"),
    )


@pytest.mark.parametrize(
    ("known", "fall_back", "stand_in"),
    [(2, True, "B"), (2, False, None), (0, True, None)],
)
def test_lookup_fallback_for_unknown_key(spark, known, fall_back, stand_in):
    features_df = make_df(
        spark, "msno string, city bigint", [("a", 1), ("B", 2)][:known]
    )
    result_df = look_up(
        features_df, make_df(spark, "msno string", [("A",), ("A",), (None,)]), fall_back
    )
    assert [tuple(row)[:3] for row in result_df.collect()] == [("A", False, stand_in)]
