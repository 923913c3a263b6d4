import numpy as np
import pandas as pd
import pytest

from holdfast.jobs.reports import check_drift
from holdfast.operators import distances, drift, drift_sketch
from holdfast.operators.frames import derive, project
from holdfast.plans.drift import queries
from tests.awkward import make_log_line
from tests.support import index_by_key, make_df, get_physical_plan


def make_numeric_df(spark, values):
    return make_df(spark, "x double", zip(values))


def make_population_df(spark, size: int):
    return project(
        spark.range(size),
        msno="string(id)",
        amount="pmod(hash(id), 1000) / 7",
        plan="id % 4",
        flag="id % 2",
        city="string(id % 9)",
    )


def test_ks_and_wasserstein_on_shifted_distribution(spark):
    samples = make_numeric_df(spark, [1, 2, 3, 4, None]), make_numeric_df(
        spark, [3, 4, 5, 6]
    )
    assert drift.ks_drift(*samples, ["x"]).first().statistic == 0.5
    assert drift.wasserstein_drift(*samples, ["x"]).first().distance == 2


def test_per_period_distances_match_numpy_reference(spark, like_a_cluster):
    rng = np.random.default_rng(5)
    baseline = np.concatenate([np.zeros(100), np.rint(rng.normal(0, 20, 200))])
    values_by_day = {
        "same": baseline,
        "crossing often": rng.choice(baseline, 150) + rng.normal(0, 0.3, 150),
        "with ties": rng.choice(baseline, 60),
        "narrow": rng.normal(0, 1, 50),
        "all above": rng.normal(500, 1, 5),
        "all below": rng.normal(-500, 1, 5),
        "single": np.array([0.0]),
    }
    current_df = make_df(
        spark,
        "day string, x double",
        [(day, x) for day, values in values_by_day.items() for x in values],
    )
    actual = index_by_key(
        distances.compare_distributions_by_period(
            make_numeric_df(spark, baseline), current_df, "day", ["x"]
        ),
        "day",
    )
    for day, values in values_by_day.items():
        support = np.unique([*baseline, *values])
        cdf_diffs = np.abs(
            (baseline <= support[:, None]).mean(axis=1)
            - (values <= support[:, None]).mean(axis=1)
        )
        assert actual[day].ks_statistic == pytest.approx(
            cdf_diffs.max(), rel=1e-12, abs=0
        )
        assert actual[day].wasserstein == pytest.approx(
            cdf_diffs[:-1] @ np.diff(support), rel=1e-9, abs=0
        )
        assert actual[day].baseline_deviation == pytest.approx(baseline.std())


@pytest.mark.parametrize(
    ("size", "methods"),
    [
        (
            1_000,
            {
                "amount": "ks",
                "plan": "chi_square",
                "flag": "z_test",
                "city": "chi_square",
            },
        ),
        (
            1_001,
            {
                "amount": "wasserstein",
                **dict.fromkeys(["plan", "flag", "city"], "jensen_shannon"),
            },
        ),
    ],
)
def test_selects_method_per_column_and_detects_injected_drift(spark, size, methods):
    baseline_df = make_population_df(spark, size)
    current_df = derive(
        baseline_df, amount="amount + 40", flag="int(plan > 0)", unknown="1"
    )
    report = index_by_key(drift.column_drift(baseline_df, current_df), "column_name")
    assert {name: row.method for name, row in report.items()} == methods
    assert {name for name, row in report.items() if row.drifted} == {"amount", "flag"}
    assert report["city"].score == (1 if size == 1_000 else 0)
    assert (report["city"].drift_share, report["city"].dataset_drift) == (0.5, True)


def test_sketches_estimate_ks_statistic_within_tolerance(spark, medium_tables):
    exact = index_by_key(queries.ks_drift(spark, medium_tables), "column_name")
    estimated = index_by_key(
        queries.ks_drift_approx(spark, medium_tables), "column_name"
    )
    assert {name: row[1:4] for name, row in exact.items()} == {
        name: pytest.approx(row[1:4], abs=0.01) for name, row in estimated.items()
    }


def test_sketches_have_fixed_size_and_handle_skewed_values(spark):
    def build_skewed_sketch(zero_percent: int):
        values_df = project(
            spark.range(100_000),
            x=f"IF(id % 100 < {zero_percent}, 0, id)",
            absent="double(NULL)",
        )
        return drift_sketch.build_quantile_sketch(values_df, ["x", "absent"])

    assert (
        len(index_by_key(build_skewed_sketch(90), "column_name")["x"].quantiles)
        == drift_sketch.NUM_QUANTILES
    )
    actual = index_by_key(
        drift_sketch.estimate_ks_from_sketches(
            build_skewed_sketch(90), build_skewed_sketch(83)
        ),
        "column_name",
    )
    assert (actual["x"].statistic, actual["absent"].statistic) == (
        pytest.approx(0.07, abs=0.01),
        None,
    )


def test_drift_job_alerts_and_tolerates_missing_log(spark, tmp_path):
    features_path = tmp_path / "features.parquet"
    log_path = tmp_path / "log.jsonl"
    alerts = []
    pd.DataFrame(
        {"msno": "a", "is_churn": 0, "total_payment": np.arange(100.0)}
    ).to_parquet(features_path)

    def run_drift_check():
        return check_drift(
            spark,
            str(features_path),
            str(log_path),
            str(tmp_path / "monitoring"),
            alerts.append,
        ).collect()

    assert run_drift_check() == []
    # These log lines, including the truncated one, are synthetic.
    log_path.write_text(make_log_line()[:30] + "\n")
    assert run_drift_check() == [] and not (tmp_path / "monitoring").exists()

    log_path.write_text(
        "\n".join(make_log_line(total_payment=payment) for payment in range(100))
    )
    assert [row.drifted for row in run_drift_check()] == [False] and not alerts
    log_path.write_text(
        "\n".join(make_log_line(total_payment=payment + 60) for payment in range(100))
    )
    assert [row.drifted for row in run_drift_check()] == [True] and len(alerts) == 1


def test_log_read_once_is_not_checkpointed(spark, small_tables, monkeypatch):
    monkeypatch.delattr(queries, "checkpoint")
    assert (
        get_physical_plan(queries.proportion_drift(spark, small_tables)).count(
            "from_json"
        )
        == 1
    )
