import pytest

from holdfast.cli import JOBS, main
from holdfast.sources.keyed_table import KeyedTable


@pytest.mark.parametrize("job", JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([job, "--help"])
    assert exc_info.value.code == 0 and f"holdfast {job}" in capsys.readouterr().out


def test_pipeline_runs_end_to_end(spark, small_tables, tmp_path):
    table_args = ["--tables", small_tables]
    feature_args = ["--features", str(tmp_path / "build-features")]
    model_args = ["--models", str(tmp_path / "models")]
    log_args = ["--log", str(tmp_path / "stream-scores" / "prediction_log")]

    def run_job(job: str, *options: str) -> str:
        assert main([job, *options, "--output", str(tmp_path / job)], spark) == 0
        return str(tmp_path / job)

    run_job("build-features", *table_args, "--snapshot", "2017-02-28")
    assert (
        main(
            [
                "train",
                *feature_args,
                *model_args,
                "--for-requests",
                "--trees=1",
                "--folds=2",
            ],
            spark,
        )
        == 0
    )
    assert main(["inspect-model", *model_args], spark) == 0
    assert (
        spark.read.parquet(run_job("score", *feature_args, *model_args)).count() == 200
    )

    logged_count = spark.read.text(
        f"{run_job('stream-scores', *table_args, *model_args)}/prediction_log"
    ).count()
    traffic_df = KeyedTable(
        spark, f"{run_job('stream-traffic', *log_args)}/metrics", ["window_start"]
    ).read()
    report_df = spark.read.csv(
        f"{run_job('check-drift', *feature_args, *log_args)}/drift_report.csv",
        header=True,
    )
    assert sum(row.request_count for row in traffic_df.collect()) == logged_count > 0
    assert {int(row.current_count) for row in report_df.collect()} == {logged_count}


def test_advance_billing_runs_initial_and_incremental_loads(
    spark, small_tables, tmp_path
):
    for snapshot in ("2017-01-31", "2017-02-28"):
        args = [
            "advance-billing",
            "--tables",
            small_tables,
            "--output",
            str(tmp_path),
            "--snapshot",
            snapshot,
        ]
        assert main(args, spark) == 0
    stored_df = KeyedTable(spark, str(tmp_path), ["msno"]).read()
    assert {row.outcome for row in stored_df.collect()} == {
        "inserted",
        "updated",
        "carried",
    }


def test_runs_query_by_name(spark, small_tables, capsys):
    assert (
        main(["query", "--name", "class_balance", "--tables", small_tables], spark) == 0
    )
    assert "class_weight" in capsys.readouterr().out
