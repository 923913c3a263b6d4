"""Test that every query with a SQL definition returns the same rows as that definition run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from holdfast.plans.catalog import all_queries
from holdfast.plans.definitions import find_definition_files, load_sql_definition
from tests.awkward import generate_edge_case_rows
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_same_rows,
    connect_duckdb,
    write_tables,
)

QUERIES = all_queries()
QUERIES_WITH_DEFINITIONS = [name for name in QUERIES if name in find_definition_files()]

CASES = {
    "realistic": QUERIES_WITH_DEFINITIONS,
    "awkward": QUERIES_WITH_DEFINITIONS,
    "large_baseline": ["drift_report", "daily_drift_verdict"],
    "only_a_cohort": [
        "business_insights_report",
        "chi_square_drift",
        "churn_by_promo_ratio_bins",
        "churn_by_recency_quintile",
        "daily_drift_verdict",
        "drift_report",
        "feature_auc",
        "feature_correlations",
        "hourly_drift_monitor",
        "ks_drift",
        "merge_late_logs",
        "merge_member_delivery",
        "prediction_score_drift",
        "proportion_drift",
        "rank_by_payment",
        "raw_data_audit",
        "recency_histogram",
        "rfm_profile",
        "standardize_features",
        "training_serving_skew",
        "wasserstein_drift",
    ],
}


@pytest.fixture(scope="module")
def comparisons(request, spark, small_tables, medium_tables, tmp_path_factory) -> dict:
    """Submit all selected cases to a thread pool, since each query uses only one core on inputs this small."""
    dataset_dirs = {
        "realistic": small_tables,
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows()
        ),
        "large_baseline": medium_tables,
        "only_a_cohort": write_tables(
            tmp_path_factory.mktemp("ghosts"), cohort=[("a", 0), ("b", 0), ("c", None)]
        ),
    }

    def compare(tables: str, name: str) -> None:
        session = spark.newSession()
        for key, value in CLUSTER_LIKE_CONF.items() if tables == "awkward" else ():
            session.conf.set(key, value)
        with connect_duckdb(dataset_dirs[tables]) as connection:
            assert_same_rows(
                QUERIES[name](session, dataset_dirs[tables]),
                connection.sql(load_sql_definition(name)).to_arrow_table(),
            )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["tables"], case["name"]): pool.submit(compare, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("tables", "name"),
    [(tables, name) for tables, names in CASES.items() for name in names],
)
def test_query_matches_sql_definition(comparisons, tables, name):
    comparisons[tables, name].result()
