from collections import Counter
from datetime import date
from unittest.mock import patch

import pytest

from holdfast import files
from holdfast.jobs import incremental
from holdfast.jobs.refresh import FeatureStore
from holdfast.operators import rollups
from holdfast.operators.features import Histories, build_features
from holdfast.plans.ingestion.queries import merge_member_delivery
from holdfast.schemas import CAPTURE_TABLES, FEATURE_TABLE, SOURCE_TABLES
from holdfast.scratch import checkpoint
from holdfast.sources.deliveries import get_accepted_delivery_rows
from holdfast.sources.keyed_table import KeyedTable
from holdfast.sources.tables import read_table
from tests.awkward import generate_edge_case_rows
from tests.support import (
    assert_same_rows,
    index_by_key,
    make_df,
    get_physical_plan,
    stopped_before_commit,
    write_tables,
)


def test_upsert_replaces_rows_by_key_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["name"], max_layers=3)
    expected = {}
    for step, names in enumerate(
        [["a", "b", None], ["b"], [None, "b", "c"], [], ["a"], ["a", "d"], ["c"], ["e"]]
    ):
        table.upsert(
            make_df(spark, "name string, step int", [(name, step) for name in names]),
            step=step,
        )
        expected.update(dict.fromkeys(names, step))
        assert {
            name: row.step for name, row in index_by_key(table.read(), "name").items()
        } == expected
        assert table.notes == {"step": step}
    assert len(list(tmp_path.glob("rows-*"))) == 2


def test_small_upserts_do_not_rewrite_large_base_layer(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], max_layers=2)
    table.replace(spark.range(20_000).selectExpr("id", "xxhash64(id) AS value"))
    (base_dir,) = tmp_path.glob("rows-*")
    for step in range(4):
        table.upsert(make_df(spark, "id bigint, value bigint", [(step // 2, step)]))
    assert base_dir.exists() and str(base_dir) not in table.outdated_folders()
    assert (
        sorted(table.read().filter("id < 2").collect()) == [(0, 1), (1, 3)]
        and table.read().count() == 20_000
    )


def test_replace_retains_directories_from_previous_runs(spark, tmp_path):
    df = make_df(spark, "name string", [("a",)])
    KeyedTable(spark, str(tmp_path), ["name"]).replace(df)
    (previous_dir,) = tmp_path.glob("rows-*")
    table = KeyedTable(spark, str(tmp_path), ["name"])
    for _ in range(3):
        table.replace(df)
    assert previous_dir.exists() and len(list(tmp_path.glob("rows-*"))) == 3
    assert (
        str(previous_dir) in table.outdated_folders()
        and len(table.outdated_folders()) == 2
    )


def test_write_document_overwrites_entire_file(spark, tmp_path):
    path = str(tmp_path / "new folder" / "note.json")
    for document in ({"text": "é" * 1_000}, []):
        files.write_document(spark, path, document)
        assert files.read_json(spark, path) == document
    assert files.list_child_names(spark, str(tmp_path / "new folder")) == ["note.json"]


def test_merge_members_is_atomic_and_idempotent(spark, tmp_path):
    schema = SOURCE_TABLES["members"]
    table_dir = str(tmp_path)
    incremental.store_members(
        make_df(spark, schema, [{"msno": key, "city": 1} for key in "abc"]), table_dir
    )
    updates = [("a", 1), ("b", 7), ("b", None), ("d", 2), (None, 3)]
    rows = [
        {"msno": key, "city": city, "line_id": line_id}
        for line_id, (key, city) in enumerate(updates)
    ]
    delivery_df = make_df(spark, {**schema, "line_id": "bigint"}, rows)

    with stopped_before_commit():
        incremental.merge_members(delivery_df, table_dir)
    assert [
        row.city for row in KeyedTable(spark, table_dir, ["msno"]).read().collect()
    ] == [1, 1, 1]
    for _ in range(2):
        merged = index_by_key(incremental.merge_members(delivery_df, table_dir))
        assert {key: (row.city, row.outcome) for key, row in merged.items()} == {
            "a": (1, "unchanged"),
            "b": (None, "updated"),
            "c": (1, "unchanged"),
            "d": (2, "inserted"),
        }


def test_merge_late_logs_counts_each_file_once(spark, small_tables, tmp_path):
    logs_df = read_table(spark, small_tables, "user_logs").selectExpr(
        "*", "string(pmod(hash(*), 3)) AS file_name"
    )
    table_dir = str(tmp_path)
    incremental.init_usage_table(logs_df.filter("file_name = '0'"), table_dir)
    with stopped_before_commit():
        incremental.merge_late_logs(logs_df.filter("file_name = '1'"), table_dir)
    incremental.merge_late_logs(logs_df.filter("file_name = '1'"), table_dir)
    for _ in range(2):
        merged_df = incremental.merge_late_logs(
            logs_df.filter("file_name != '0'"), table_dir
        )
        assert_same_rows(merged_df.drop("late_rows"), rollups.usage_rollup(logs_df))


def test_merge_late_logs_accepts_new_content_with_reused_file_name(spark, tmp_path):
    def make_delivery(seconds: float, line_id: int):
        row = {
            "msno": "a",
            "date": 20170201,
            "total_secs": seconds,
            "file_name": "logs.csv",
            "line_id": line_id,
        }
        return make_df(
            spark,
            {**SOURCE_TABLES["user_logs"], "file_name": "string", "line_id": "bigint"},
            [row],
        )

    incremental.init_usage_table(make_delivery(1, 0), str(tmp_path))
    results = (
        incremental.merge_late_logs(make_delivery(seconds, i), str(tmp_path))
        for i, seconds in enumerate([10, 100, 10])
    )
    assert [merged_df.first().total_secs_played for merged_df in results] == [
        11,
        111,
        111,
    ]


def test_refresh_matches_full_rebuild_after_failure_and_retries(spark, tmp_path):
    tables = write_tables(tmp_path, **generate_edge_case_rows())
    store = FeatureStore(spark, str(tmp_path / "store"))
    lines_df = read_table(spark, tables, "csv_lines")
    store.create(tables)
    before_failure = store.refresh(lines_df.filter("file_name LIKE '%[0]%'")).toArrow()
    with stopped_before_commit(after=1):
        store.refresh(lines_df)
    assert_same_rows(store.features(), before_failure)
    refreshed = store.refresh(lines_df).toArrow()
    assert_same_rows(store.refresh(lines_df), refreshed)

    deliveries = {
        name: get_accepted_delivery_rows(lines_df, name)
        for name in ("billing_events", "user_logs")
    }
    deliveries = {
        name: df.select(*SOURCE_TABLES[name]) for name, df in deliveries.items()
    }
    events = {
        name: checkpoint(read_table(spark, tables, name).union(df))
        for name, df in deliveries.items()
    }
    histories = Histories(
        merge_member_delivery(spark, tables).drop("outcome"), **events
    )
    rebuilt_df = build_features(read_table(spark, tables, "cohort"), histories)
    assert_same_rows(refreshed.select(list(FEATURE_TABLE)), rebuilt_df)
    assert_same_rows(store.histories().billing_events, events["billing_events"])
    late_counts = Counter(
        row.msno for row in deliveries["user_logs"].filter("date <= 20170228").collect()
    )
    assert (
        all(
            row["late_log_rows"] == late_counts[row["msno"]]
            for row in refreshed.to_pylist()
        )
        and late_counts
    )
    assert [not rejected_df.isEmpty() for rejected_df in store.rejected_lines()] == [
        True,
        True,
    ]


def test_refresh_upserts_affected_subscribers_with_single_delivery_scan(
    spark, tmp_path
):
    # Synthetic data: duplicate lines, null keys and dates, dates after the snapshot, and an invalid value.
    lines_by_source = {
        "members": ["a,5,30,,7,20170401", ",1,,,,", "stranger,1,,,,"],
        "billing_events": ["b,3,30,149,149,1,20170210,20170312,0"] * 2
        + ["d,3,30,1,1,1,20170301,,0", "d,,,,,,,,"],
        "user_logs": [
            "b,20170227,,,,,,,60",
            "c,20161399,,,,,,,5",
            ",20170227,,,,,,,1",
            "d,20170227,x,,,,,,",
            "",
            None,
        ],
    }
    rows = [
        (line_no, source, "late.csv", line_no, line)
        for source, lines in lines_by_source.items()
        for line_no, line in enumerate(
            [",".join(SOURCE_TABLES[source]), *lines], start=1
        )
    ]
    lines_df = make_df(spark, CAPTURE_TABLES["csv_lines"], rows)
    store = FeatureStore(spark, str(tmp_path / "store"))
    payments = [
        {"msno": key, "actual_amount_paid": 100, "transaction_date": 20170101}
        for key in "ab"
    ]
    store.create(
        write_tables(
            tmp_path,
            cohort=[(key, 0) for key in [*"abbcd", None]],
            billing_events=payments,
        )
    )

    with patch.object(
        KeyedTable, "upsert", autospec=True, side_effect=KeyedTable.upsert
    ) as upsert_spy:
        refreshed_df = store.refresh(lines_df)
    changes_df = upsert_spy.call_args.args[1]
    scans = [
        node
        for node in get_physical_plan(changes_df).splitlines()
        if "FileScan" in node and "source_name" in node
    ]
    assert sorted(row.msno for row in changes_df.collect()) == list("abbc")
    actual_df = refreshed_df.select(
        "msno",
        "city",
        "total_payment",
        "total_secs_played",
        "late_billing_rows",
        "late_log_rows",
    )
    assert actual_df.orderBy("msno").collect() == [
        (None, -1, 0, 0, 0, 0),
        ("a", 5, 100, 0, 0, 0),
        *[("b", -1, 398, 60, 2, 1)] * 2,
        ("c", -1, 0, 5, 0, 1),
        ("d", -1, 0, 0, 0, 0),
    ]
    assert_same_rows(store.refresh(lines_df.limit(0)), refreshed_df)
    assert len(scans) == 1


def test_advance_billing_is_incremental_and_idempotent(spark, small_tables, tmp_path):
    billing_df = read_table(spark, small_tables, "billing_events")
    table_dir = str(tmp_path)
    march_end = date(2017, 3, 31)
    incremental.store_billing(billing_df, table_dir, date(2017, 1, 31))
    recent_df = billing_df.filter("transaction_date > 20170131")
    incremental.advance_billing(recent_df, table_dir, date(2017, 2, 28))
    with stopped_before_commit():
        incremental.advance_billing(recent_df, table_dir, march_end)
    updated_df = incremental.advance_billing(recent_df, table_dir, march_end)
    assert_same_rows(
        updated_df.drop("new_rows", "outcome"),
        rollups.transaction_rollup(billing_df, march_end),
    )
    assert_same_rows(
        incremental.advance_billing(billing_df, table_dir, march_end), updated_df
    )
    with pytest.raises(ValueError, match="cannot go back"):
        incremental.advance_billing(billing_df, table_dir, date(2017, 2, 28))
