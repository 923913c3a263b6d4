"""Tests that streaming results match batch results regardless of arrival order, micro-batch boundaries or restarts."""

import json
import math
import os
import time
from collections import Counter
from datetime import UTC, datetime
from functools import partial
from unittest.mock import MagicMock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from holdfast.jobs import models
from holdfast.operators import binned_drift
from holdfast.operators.training import TrainingSettings
from holdfast.plans.definitions import load_sql_definition
from holdfast.plans.features import queries as feature_queries
from holdfast.plans.inputs import materialize_feature_table, publish_model
from holdfast.plans.serving.queries import score_request_stream
from holdfast.schemas import REQUEST_FIELDS, SOURCE_TABLES
from holdfast.session import build_session
from holdfast.sources.log_files import stream_log_lines
from holdfast.sources.model_store import ModelStore
from holdfast.sources.tables import read_table, stream_table, write_table
from holdfast.streaming import drift, metrics, runner, scoring, usage
from tests.awkward import make_log_line
from tests.conftest import TEST_SETTINGS
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    make_df,
    stopped_before_commit,
)


@pytest.fixture(scope="module")
def features(spark, small_tables) -> str:
    return materialize_feature_table(spark, small_tables)


@pytest.fixture
def arrive(spark, small_tables, tmp_path):
    """Return a function that writes every other row of a table to a source directory and streams it.

    The second batch simulates late data: both its event times and its file modification time are old.
    """

    def write_batch_and_stream(table_name: str, batch_index: int):
        table = pq.read_table(f"{small_tables}/{table_name}.parquet")
        path = tmp_path / f"{table_name}.parquet" / f"{batch_index}.parquet"
        path.parent.mkdir(exist_ok=True)
        pq.write_table(table[batch_index::2], path)
        mtime = time.time() - batch_index * 30 * 86_400
        os.utime(path, (mtime, mtime))
        return stream_table(spark, str(tmp_path), table_name)

    return write_batch_and_stream


def run_sql_definition(name: str, tables_dir: str):
    with connect_duckdb(tables_dir) as conn:
        return conn.sql(load_sql_definition(name)).to_arrow_table()


@pytest.mark.parametrize(
    ("name", "source", "start"),
    [
        ("usage_features_stream", "user_logs", usage.start_usage_features),
        ("traffic_metrics_stream", "prediction_log", metrics.start_traffic_metrics),
        (
            "sliding_throughput_stream",
            "score_requests",
            metrics.start_sliding_throughput,
        ),
        ("request_outcomes_stream", "score_requests", metrics.start_request_outcomes),
    ],
)
def test_stream_handles_late_data_and_recovers_from_crash(
    spark, small_tables, arrive, tmp_path, name, source, start
):
    job_dir = str(tmp_path / "job")
    start(arrive(source, 0), job_dir).wait()
    stream_df = arrive(source, 1)
    with stopped_before_commit(StreamingQueryException):
        start(stream_df, job_dir).wait()
    for _ in range(2):
        assert_same_rows(
            start(stream_df, job_dir).result(), run_sql_definition(name, small_tables)
        )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


@pytest.mark.parametrize(
    ("name", "start"),
    [
        ("windowed_drift_stream", drift.start_windowed_drift),
        ("hourly_drift_monitor", drift.start_drift_monitor),
    ],
)
def test_late_data_updates_drift_against_frozen_baseline(
    spark, small_tables, features, arrive, tmp_path, name, start
):
    baseline_df = spark.read.parquet(features)
    job_dir = str(tmp_path / "job")
    start(arrive("prediction_log", 0), baseline_df, job_dir).wait()
    log_df = arrive("prediction_log", 1)
    with stopped_before_commit(StreamingQueryException, after=1):
        start(log_df, baseline_df.limit(0), job_dir).wait()
    assert_same_rows(
        start(log_df, baseline_df.limit(0), job_dir).result(),
        run_sql_definition(name, small_tables),
    )


def test_monitor_alerts_when_drift_is_detected(spark, tmp_path):
    baseline_df = make_df(spark, "total_payment double", zip(range(100)))
    log_dir = tmp_path / "log"
    alerts = []
    log_dir.mkdir()
    log_df = stream_log_lines(spark, str(log_dir))
    monitor = drift.start_drift_monitor(
        log_df,
        baseline_df,
        str(tmp_path / "job"),
        0.1,
        seconds=1_800,
        alert=alerts.append,
    )
    try:
        for minute, shift, alert_count in (("00", 0, 0), ("45", 80, 1)):
            # Synthetic log lines. Write the file first, then hard-link it so the stream never reads a partial file.
            text = "\n".join(
                make_log_line(f"2017-03-01T10:{minute}:00Z", total_payment=i + shift)
                for i in range(100)
            )
            (tmp_path / minute).write_text(text)
            (log_dir / minute).hardlink_to(tmp_path / minute)
            monitor.query.processAllAvailable()
            assert len(alerts) == alert_count
    finally:
        monitor.query.stop()
    drift_checks = sorted(
        (row.checked_at.astimezone(UTC), row.line_count)
        for row in monitor.table.read().collect()
    )
    assert drift_checks == [
        (datetime(2017, 3, 1, 10, 30, tzinfo=UTC), 100),
        (datetime(2017, 3, 1, 11, tzinfo=UTC), 200),
    ]


def test_monitor_recomputes_only_from_earliest_changed_hour(
    spark, monkeypatch, tmp_path
):
    baseline_df = make_df(spark, "total_payment double", [(1,)])
    window_counts = []
    original_cumulative_verdicts = binned_drift.cumulative_verdicts

    def cumulative_verdicts_spy(counts_df, bins):
        window_counts.append(counts_df.select("window_end").distinct().count())
        return original_cumulative_verdicts(counts_df, bins)

    monkeypatch.setattr(binned_drift, "cumulative_verdicts", cumulative_verdicts_spy)
    (tmp_path / "log").mkdir()
    for batch, hours in enumerate([range(10, 15), [13]]):
        # Synthetic log lines.
        (tmp_path / "log" / str(batch)).write_text(
            "\n".join(make_log_line(f"2017-03-01T{hour}:00:00Z") for hour in hours)
        )
        log_df = stream_log_lines(spark, str(tmp_path / "log"))
        result_df = drift.start_drift_monitor(
            log_df, baseline_df, str(tmp_path / "job")
        ).result()
    assert window_counts == [5, 2] and sorted(
        row.line_count for row in result_df.collect()
    ) == [1, 2, 3, 5, 6]


def test_usage_stream_scales_state_partitions_with_subscriber_count(
    spark, small_tables, monkeypatch
):
    mock_start = MagicMock()
    monkeypatch.setattr(feature_queries, "start_usage_features", mock_start)
    monkeypatch.setattr(feature_queries, "SUBSCRIBERS_PER_STORE", 10)
    feature_queries.usage_features_stream(spark, small_tables)
    subscriber_count = len(
        pq.read_table(f"{small_tables}/user_logs.parquet")["msno"].unique()
    )
    assert mock_start.call_args.kwargs["state_partitions"] == pytest.approx(
        subscriber_count / 10, rel=0.2
    )


@pytest.mark.parametrize("broadcast_rows", [10, 0])
def test_unseen_categories_share_one_bin_regardless_of_baseline_size(
    spark, monkeypatch, tmp_path, broadcast_rows
):
    monkeypatch.setattr(drift, "MAX_BROADCAST_ROWS", broadcast_rows)
    (tmp_path / "log").mkdir()
    # Synthetic log lines.
    categories = [*["unseen"] * 50, *(f"junk {i}" for i in range(50))]
    (tmp_path / "log" / "lines").write_text(
        "\n".join(make_log_line(gender=category) for category in categories)
    )
    log_df = stream_log_lines(spark, str(tmp_path / "log"))
    baseline_df = make_df(spark, "gender string", [("unseen",)])
    stream = drift.start_windowed_drift(log_df, baseline_df, str(tmp_path / "job"))
    assert stream.result().first().score == pytest.approx(
        math.sqrt(0.75 * math.log(4 / 3))
    )
    assert stream.query.lastProgress.stateOperators[0].numRowsTotal == 2


@pytest.mark.parametrize("job", ["traffic", "drift"])
def test_rows_older_than_watermark_are_dropped(spark, tmp_path, job):
    start_drift = partial(
        drift.start_windowed_drift,
        baseline=make_df(spark, "total_payment double", [(1,)]),
    )
    start = {"traffic": metrics.start_traffic_metrics, "drift": start_drift}[job]
    (tmp_path / "log").mkdir()
    for day in ("10", "01"):
        # Synthetic log line.
        (tmp_path / "log" / day).write_text(make_log_line(f"2017-03-{day}T10:00:00Z"))
        log_df = stream_log_lines(spark, str(tmp_path / "log"))
        hourly_df = start(
            log_df, folder=str(tmp_path / "job"), lateness="2 days"
        ).result()
    assert [row.window_start.astimezone(UTC).day for row in hourly_df.collect()] == [10]


def test_date_partitioned_table_can_be_streamed(spark, tmp_path):
    rows = [
        {"msno": "a", "date": day, "total_secs": 2.5}
        for day in (20161201, 20170220, 20170301, None)
    ]
    write_table(
        make_df(spark, SOURCE_TABLES["user_logs"], rows),
        str(tmp_path / "user_logs.parquet"),
        "date",
    )
    log_df = stream_table(spark, str(tmp_path), "user_logs")
    (row,) = (
        usage.start_usage_features(log_df, str(tmp_path / "job"), state_partitions=2)
        .result()
        .collect()
    )
    assert (row.active_days, row.total_secs_played, row.recent_30_secs) == (2, 5, 2.5)


def test_stream_does_not_modify_caller_session_config(
    spark, arrive, monkeypatch, tmp_path
):
    observed_partitions = []
    original_start = runner.start

    def start_spy(*args):
        observed_partitions.append(spark.conf.get("spark.sql.shuffle.partitions"))
        return original_start(*args)

    monkeypatch.setattr(runner, "start", start_spy)
    build_session("holdfast tests", {**TEST_SETTINGS, "spark.executor.memory": "3g"})
    stream = metrics.start_sliding_throughput(
        arrive("score_requests", 0), str(tmp_path / "job")
    )
    stream.wait()
    assert (
        observed_partitions == ["8"]
        and stream.query.lastProgress.stateOperators[0].numShufflePartitions == 4
    )


def test_resuming_job_with_different_settings_raises(spark, arrive, tmp_path):
    requests_df = arrive("score_requests", 0)
    job_dir = str(tmp_path / "job")
    metrics.start_sliding_throughput(requests_df, job_dir).wait()
    with pytest.raises(ValueError, match="Use a new folder"):
        metrics.start_sliding_throughput(requests_df, job_dir, seconds=600)


def test_requests_are_scored_and_logged_exactly_once(
    spark, small_tables, features, arrive, tmp_path
):
    job_dir = tmp_path / "job"
    inputs = models.get_request_inputs(spark)
    with pytest.raises(FileNotFoundError, match="No model"):
        scoring.start_scoring(
            arrive("score_requests", 0), str(tmp_path / "no models"), str(job_dir)
        )
    models_dir = publish_model(spark, features, TrainingSettings(trees=1), inputs)
    for query in scoring.start_scoring(
        arrive("score_requests", 0), models_dir, str(job_dir), interval=0.1
    ).queries:
        query.processAllAvailable()
        query.stop()
    new_settings = TrainingSettings(trees=2, max_depth=1, validation_share=0)
    new_version = models.train(
        spark, features, models_dir, new_settings, inputs, cross_validate=False
    )
    for _ in range(2):
        responses_df = scoring.start_scoring(
            arrive("score_requests", 1), models_dir, str(job_dir)
        ).result()
    with pytest.raises(ValueError, match="Use a new folder"):
        scoring.start_scoring(
            arrive("score_requests", 1), models_dir, str(job_dir), version=new_version
        )

    model = ModelStore(spark, models_dir).load(new_version - 1)
    batch_scored_df = scoring.score_requests(
        read_table(spark, small_tables, "score_requests"), model
    )
    accepted_requests = run_sql_definition("conform_requests", small_tables)
    assert len(inputs) == 23
    assert_same_rows(responses_df, scoring.select_responses(batch_scored_df))
    assert_same_rows(
        responses_df.select("request_id", "msno"),
        accepted_requests.select(["request_id", "msno"]),
    )

    log_records = [
        json.loads(row.value)
        for row in spark.read.text(str(job_dir / "prediction_log")).collect()
    ]
    assert {tuple(record) for record in log_records} == {
        ("timestamp", "input", "prediction_prob", "prediction_class")
    }
    assert Counter(
        (datetime.fromisoformat(record["timestamp"]), *record["input"].values())
        for record in log_records
    ) == Counter(
        tuple(row.values())
        for row in accepted_requests.select(
            ["received_at", *REQUEST_FIELDS]
        ).to_pylist()
    )
    rejected_df = spark.read.json(str(job_dir / "rejected")).selectExpr(
        "request_id", "inline(errors)"
    )
    assert_same_rows(
        rejected_df.select("request_id", "field_name", "error"),
        run_sql_definition("request_errors", small_tables),
    )


def test_score_request_stream_scores_every_accepted_request(spark, small_tables):
    responses_df = score_request_stream(spark, small_tables).filter(
        "churn_probability BETWEEN 0 AND 1"
    )
    assert_same_rows(
        responses_df.select("request_id"),
        run_sql_definition("conform_requests", small_tables).select(["request_id"]),
    )
