"""Tests for CSV ingestion. All CSV data, including the malformed lines, is synthetic."""

import gzip

import pyarrow.parquet as pq
import pytest

from holdfast.functions.sql import literal
from holdfast.jobs.ingest import RejectedLineError, ingest
from holdfast.operators.frames import project
from holdfast.operators.rollups import activity_windows
from holdfast.schemas import CAPTURE_TABLES, SOURCE_TABLES
from holdfast.sources.csv_files import (
    HeaderError,
    select_accepted_rows,
    validate_lines,
    infer_schema,
    read_csv,
)
from holdfast.sources.deliveries import (
    get_accepted_delivery_rows,
    get_rejected_delivery_lines,
    unpack_delivery,
)
from holdfast.sources.tables import read_table
from tests.support import make_df, get_physical_plan


@pytest.fixture
def load(spark, tmp_path):
    """Return a helper that ingests CSV text as the cohort table's only source file."""

    def ingest_text(text: str, **options):
        (tmp_path / "cohort.csv").write_text(text)
        return ingest(
            spark,
            {"cohort": str(tmp_path / "cohort.csv")},
            str(tmp_path / "tables"),
            **options,
        )["cohort"]

    return ingest_text


def test_ingest_parses_valid_lines_and_rejects_invalid_lines(load, tmp_path):
    valid_lines = [" a , +1 ", '"b,""c""","0"', '"",', "#d,-1", "#d,-1"]
    expected_rejects = {
        "e": "field_count",
        "f,1,2": "field_count",
        " g,1.0": "bad_value",
        f"h,{2**63}": "bad_value",
    }
    expected_rejects["i,1\x01"] = "bad_value"
    accepted_df, rejected_df = load(
        "\r\n".join(["\ufeff MSNO , Is_Churn", *valid_lines, "", *expected_rejects])
    )
    assert accepted_df.collect() == [
        (" a ", 1),
        ('b,"c"', 0),
        (None, None),
        ("#d", -1),
        ("#d", -1),
    ]
    assert {row.line: row.reason for row in rejected_df.collect()} == expected_rejects
    metadata = pq.read_metadata(
        next((tmp_path / "tables" / "cohort.parquet").glob("*.parquet"))
    )
    assert metadata.row_group(0).column(0).compression == "ZSTD"


def test_row_counts_reconcile_with_input_lines(load, tmp_path):
    lines = [
        "msno,is_churn",
        "a,1",
        "",
        "   ",
        "\t",
        "msno,is_churn",
        '"open,0',
        "b,0",
        "",
    ]
    accepted_df, rejected_df = load("\n".join(lines) + "\n")
    assert {row.line: row.reason for row in rejected_df.collect()} == {
        "   ": "field_count",
        "\t": "field_count",
        "msno,is_churn": "bad_value",
    }
    assert 1 + lines.count("") + accepted_df.count() + rejected_df.count() == len(lines)
    with pytest.raises(RejectedLineError, match="field_count"):
        load("msno,is_churn\na,1\n \n", strict=True)
    assert sorted(path.name for path in (tmp_path / "tables").iterdir()) == [
        "cohort.parquet",
        "rejected",
    ]


def test_strict_ingestion_reads_source_once(spark, load):
    def get_bytes_read() -> int:
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    text = "msno,is_churn\n" + f"{'a' * 100},1\n" * 30_000
    bytes_before = get_bytes_read()
    load(text, strict=True)
    assert len(text) <= get_bytes_read() - bytes_before < 1.5 * len(text)


def test_read_csv_casts_integers_once_and_validates_without_array_filter(
    spark, tmp_path
):
    path = tmp_path / "billing.csv"
    schema = SOURCE_TABLES["billing_events"]
    path.write_text(",".join(schema) + "\n")
    plan = get_physical_plan(read_csv(spark, str(path), schema))
    assert plan.count("try_cast(") == list(schema.values()).count("bigint")
    assert "filter(" not in plan


def test_validate_lines_looks_up_each_field_once(spark):
    schema = SOURCE_TABLES["members"]
    lines_df = project(spark.range(1), line="string(id)", names="array(string(id))")
    assert get_physical_plan(validate_lines(lines_df, "names", schema)).count(
        "array_position("
    ) == len(schema)


def test_field_validation_is_consistent_between_files_and_deliveries(spark, tmp_path):
    fields = [
        "",
        " ",
        "0",
        "007",
        "-1",
        "+1",
        " 1 ",
        "\t1",
        "1\x01",
        "-",
        "--1",
        "1-",
        ".",
        "-.5",
        "1.",
        "1.5",
        "1e3",
    ]
    fields += [
        "1e999",
        "9" * 400,
        str(2**63),
        str(-(2**63)),
        "1d",
        "NaN",
        "\u0661",
        "x",
        '"1"',
        '""',
        '"a,""b"',
        '"',
    ]
    lines = [
        f"{secs},{key},{plays}"
        for secs in fields
        for key in ("a", "", '"b,c"', "d,e")
        for plays in fields
    ]
    header = ["secs", "msno", "plays"]
    schema = {"msno": "string", "plays": "bigint", "secs": "double"}
    path = tmp_path / "plays.csv"
    path.write_text("\n".join([",".join(header), *lines, "1,a"]))
    expected_df = validate_lines(
        make_df(spark, "line string", [*zip(lines), ("1,a",)]), literal(header), schema
    )
    actual_df = (
        read_csv(spark, str(path), schema)
        .filter("reason IS DISTINCT FROM 'header'")
        .drop("file_name")
    )
    assert (
        actual_df.columns == expected_df.columns
        and actual_df.collect() == expected_df.collect()
    )


def test_header_only_file_produces_empty_table(load):
    load("msno,is_churn\na,1\n")
    assert [df.count() for df in load("msno,is_churn\n")] == [0, 0]


def test_delivery_scan_count_is_independent_of_header_count(spark):
    def make_delivery(num_files: int):
        line_expr = "IF(id % 2 = 0, concat('msno, Column', id div 2), 'a,x')"
        columns = {
            "source_name": "'cohort'",
            "file_name": "string(id div 2)",
            "line_no": "id % 2 + 1",
            "line": line_expr,
        }
        return project(spark.range(2 * num_files), line_id="id", **columns)

    small_df, large_df = (
        get_rejected_delivery_lines(make_delivery(num_files))
        for num_files in (2, 11_000)
    )
    assert (
        get_physical_plan(small_df).count("Range (")
        == get_physical_plan(large_df).count("Range (")
        == 2
    )
    assert (
        large_df.filter("column_name = concat('column', file_name)").count() == 11_000
    )
    with pytest.raises(HeaderError, match="column0"):
        get_accepted_delivery_rows(make_delivery(2), "cohort")


def test_rerun_overwrites_accepted_and_rejected_rows(load):
    load("msno,is_churn\na,1\nb,x\n")
    accepted_df, rejected_df = load("msno,is_churn\nc,0\n")
    assert accepted_df.collect() == [("c", 0)] and rejected_df.isEmpty()


def test_strict_ingestion_failure_preserves_existing_table(load):
    accepted_df, _ = load("msno,is_churn\na,1\n", strict=True)
    with pytest.raises(RejectedLineError, match="bad_value .* b,x"):
        load("msno,is_churn\nb,x\n", strict=True)
    assert accepted_df.collect() == [("a", 1)]


@pytest.mark.parametrize(
    "header", ["msno", "msno,is_churn,city", "msno,label", "msno,MSNO ,is_churn", "a,1"]
)
def test_invalid_header_raises_header_error(load, header):
    with pytest.raises(HeaderError):
        load(f"{header}\na,1\n")


def test_missing_source_fails_before_any_write(spark, tmp_path):
    (tmp_path / "cohort.csv").write_text("msno,is_churn\na,1\n")
    sources = {name: str(tmp_path / f"{name}.csv") for name in ("cohort", "members")}
    with pytest.raises(FileNotFoundError, match="members.csv"):
        ingest(spark, sources, str(tmp_path / "tables"))
    assert not (tmp_path / "tables").exists()


def test_ingest_supports_per_file_column_order_and_compression(spark, tmp_path):
    (tmp_path / "cohort [1].csv").write_text("msno,is_churn\na,1\n")
    (tmp_path / "cohort 2.csv.gz").write_bytes(
        gzip.compress(b'"is_churn","msno"\n0,b\n')
    )
    accepted_df, _ = ingest(
        spark, {"cohort": str(tmp_path / "cohort*")}, str(tmp_path / "tables")
    )["cohort"]
    assert sorted(accepted_df.collect()) == [("a", 1), ("b", 0)]


def test_date_partitioned_tables_support_pruning_and_full_overwrite(spark, tmp_path):
    source_path = tmp_path / "logs.csv"
    tables_dir = str(tmp_path / "tables")
    for days in (["20170101"], ["20170220", "20170301", "20160101", ""]):
        source_path.write_text(
            "\n".join(
                [
                    ",".join(SOURCE_TABLES["user_logs"]),
                    *(f"a,{d},1,1,1,1,1,1,2.5" for d in days),
                ]
            )
        )
        ingest(spark, {"user_logs": str(source_path)}, tables_dir, by_day=True)
    logs_df = read_table(spark, tables_dir, "user_logs")
    assert {row.date for row in logs_df.collect()} == {
        20170220,
        20170301,
        20160101,
        None,
    }
    assert activity_windows(logs_df).first()[:3] == ("a", 2.5, 1)
    assert "PartitionFilters: [isnotnull(date" in get_physical_plan(
        activity_windows(logs_df)
    )


def test_infer_schema_keeps_keys_as_strings(spark, tmp_path):
    path = tmp_path / "plays.csv"
    path.write_text("MSNO, Plays ,Secs,Note\n007,3,1.5,x\n")
    schema = infer_schema(spark, str(path))
    assert schema == {
        "msno": "string",
        "plays": "bigint",
        "secs": "double",
        "note": "string",
    }
    assert select_accepted_rows(
        read_csv(spark, str(path), schema), schema
    ).collect() == [("007", 3, 1.5, "x")]


def test_ingest_does_not_overwrite_directory_with_unrelated_files(load, tmp_path):
    unrelated_file = tmp_path / "tables" / "cohort.parquet" / "notes.txt"
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        load("msno,is_churn\na,1\n")
    assert unrelated_file.exists()


def test_unpack_delivery_splits_file_into_parts_with_headers(spark, tmp_path):
    lines = ["msno,is_churn", *(f"u{i},0" for i in range(9))]
    rows = [
        (line_no, "cohort", "one.csv", line_no, line)
        for line_no, line in enumerate(lines, start=1)
    ]
    delivery_df = make_df(spark, CAPTURE_TABLES["csv_lines"], rows[::-1])
    unpack_delivery(delivery_df, str(tmp_path / "raw"), lines_per_part=4)
    parts = [
        part.read_text().splitlines()
        for part in sorted((tmp_path / "raw").rglob("part-*"))
    ]
    assert parts == [lines[:4], [lines[0], *lines[4:8]], [lines[0], *lines[8:]]]
