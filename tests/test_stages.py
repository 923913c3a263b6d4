from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest

from holdfast.cli import main
from holdfast.jobs import features as feature_jobs
from holdfast.jobs.models import load_run_history
from holdfast.jobs.stages import Workspace
from holdfast.operators.features import build_features
from holdfast.operators.training import TrainingSettings
from holdfast.schemas import SOURCE_TABLES
from holdfast.sources.model_store import ModelStore
from holdfast.sources.tables import read_histories, read_table, write_table
from tests.support import assert_same_rows

TRAINING_SETTINGS = TrainingSettings(trees=1, max_depth=1, folds=2)
COHORT_LINES = [f"u{i},{i % 2}" for i in range(8)]


def write_delivery_file(directory: Path, table_name: str, lines: list[str]) -> str:
    path = directory / f"{table_name}.csv"
    path.write_text("\n".join([",".join(SOURCE_TABLES[table_name]), *lines]))
    return str(path)


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    lines_by_table = {
        "cohort": COHORT_LINES,
        "billing_events": ["u1,3,30,149,149,1,20170210,20170312,0"],
    }
    sources = {
        name: write_delivery_file(tmp_path, name, lines_by_table.get(name, []))
        for name in SOURCE_TABLES
    }
    return Workspace(
        spark, str(tmp_path / "workspace"), sources, training=TRAINING_SETTINGS
    )


def outcomes(workspace: Workspace, stage: str = "train") -> list[tuple]:
    return [result[1:] for result in workspace.run(stage)]


def assert_features_match_tables(workspace: Workspace) -> None:
    spark = workspace.spark
    tables_dir = workspace.tables
    outcome = outcomes(workspace, "features")[-1]
    expected_df = build_features(
        read_table(spark, tables_dir, "cohort"),
        read_histories(spark, tables_dir),
        workspace.snapshot,
    )
    actual = spark.read.parquet(workspace.features).toArrow()
    assert_same_rows(actual, expected_df)
    assert outcome == ("done", actual.num_rows)


def test_failed_validation_blocks_training_until_data_is_fixed(
    spark, workspace, tmp_path
):
    write_delivery_file(tmp_path, "cohort", [*COHORT_LINES, "unlabelled,"])
    assert outcomes(workspace) == [
        ("done", 10),
        ("done", 9),
        ("failed", 1),
        ("blocked", None),
    ]
    assert outcomes(workspace) == [
        ("skipped", None),
        ("skipped", None),
        ("failed", 1),
        ("blocked", None),
    ]
    assert not Path(workspace.models).exists()
    billing_files = set(Path(workspace.tables, "billing_events.parquet").iterdir())

    write_delivery_file(tmp_path, "cohort", COHORT_LINES)
    assert outcomes(workspace) == [("done", 9), ("done", 8), ("done", 0), ("done", 8)]
    assert (
        set(Path(workspace.tables, "billing_events.parquet").iterdir()) == billing_files
    )
    assert outcomes(workspace) == [("skipped", None)] * 4
    assert outcomes(
        replace(workspace, training=replace(TRAINING_SETTINGS, seed=1))
    ) == [("skipped", None)] * 3 + [("done", 8)]
    assert [
        (run.version, run.input_rows)
        for run in load_run_history(spark, workspace.models).collect()
    ] == [(1, 8), (2, 8)]
    assert ModelStore(spark, workspace.models).load().stages[-1].getNumTrees == 1


def test_stage_reruns_when_output_is_corrupt_or_settings_change(workspace):
    assert outcomes(workspace, "features") == [("done", 9), ("done", 8)]
    next(Path(workspace.features).glob("part-*")).write_bytes(b"")
    assert outcomes(workspace, "features") == [("skipped", None), ("done", 8)]
    assert outcomes(replace(workspace, snapshot=date(2017, 1, 31)), "features") == [
        ("skipped", None),
        ("done", 8),
    ]


def test_new_cohort_or_members_file_does_not_rescan_events(workspace, tmp_path):
    write_delivery_file(tmp_path, "cohort", COHORT_LINES[2:])
    workspace.run("features")
    totals_files = set(Path(workspace.totals).iterdir())

    write_delivery_file(tmp_path, "cohort", COHORT_LINES[:4])
    write_delivery_file(tmp_path, "members", ["u1,5,30,female,7,20150101"])
    with patch.object(feature_jobs, "write_table", wraps=write_table) as write_spy:
        assert_features_match_tables(workspace)
    input_tables = {
        Path(file).parent.stem for file in write_spy.call_args.args[0].inputFiles()
    }
    assert (
        input_tables == {"cohort", "members", "event_totals"}
        and set(Path(workspace.totals).iterdir()) == totals_files
    )


def test_event_totals_refresh_on_event_or_snapshot_change_with_dirty_data(
    workspace, tmp_path
):
    workspace.run("features")
    # Synthetic data with duplicate and null keys, empty fields and invalid dates.
    write_delivery_file(tmp_path, "cohort", [*COHORT_LINES, "u1,0", ",1", "u9,"])
    write_delivery_file(
        tmp_path, "members", ["u1,5,30,,7,20150101", "u1,,,,,", ",1,20,male,3,20150231"]
    )
    log_lines = ["u2,20170120,1,0,0,0,4,5,900.5"] * 2 + [
        "u1,20170227,,,,,,,",
        "u3,20161399,1,1,1,1,1,1,-5",
        ",,,,,,,,1",
    ]
    write_delivery_file(tmp_path, "user_logs", log_lines)
    assert_features_match_tables(workspace)

    january_workspace = replace(workspace, snapshot=date(2017, 1, 31))
    assert_features_match_tables(january_workspace)
    next(Path(january_workspace.totals).glob("part-*")).write_bytes(b"")
    write_delivery_file(tmp_path, "cohort", COHORT_LINES)
    assert_features_match_tables(january_workspace)


@pytest.mark.parametrize("by_day", [False, True])
def test_rows_are_counted_without_extra_scan(
    spark, workspace, tmp_path, monkeypatch, by_day
):
    workspace = replace(workspace, by_day=by_day)
    monkeypatch.setattr(
        type(spark.range(0)),
        "count",
        lambda _: pytest.fail("A table was read only to count it"),
    )
    # Synthetic data: both duplicate u1 rows violate two rules, and the last line is rejected.
    write_delivery_file(tmp_path, "cohort", ["u0,0", "u1,7", "u1,7", ",1", "u2,maybe"])
    write_delivery_file(
        tmp_path, "billing_events", ["u1,3,30,149,-149,1,20170210,20170312,0"]
    )
    assert outcomes(workspace, "validate") == [("done", 5), ("done", 4), ("failed", 3)]

    for name in ("cohort", "billing_events"):
        write_delivery_file(tmp_path, name, [])
    assert outcomes(workspace, "validate") == [("done", 0)] * 3


def test_cli_exits_nonzero_on_validation_failure(spark, workspace, tmp_path, capsys):
    write_delivery_file(tmp_path, "cohort", ["a,7"])
    source_args = [
        f"--{name.replace('_', '-')}={path}" for name, path in workspace.sources.items()
    ]
    assert (
        main(
            ["run", *source_args, "--output", workspace.folder, "--stage", "features"],
            spark,
        )
        == 0
    )
    assert (
        main(["run", *source_args, "--output", workspace.folder, "--trees", "1"], spark)
        == 1
    )
    assert "validate: failed (1 rows)\ntrain: blocked" in capsys.readouterr().out
    assert (
        main(
            [
                "validate",
                "--features",
                workspace.features,
                "--output",
                str(tmp_path / "report"),
            ],
            spark,
        )
        == 1
    )
