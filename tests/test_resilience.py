"""Tests that query results do not depend on data stored only on an executor."""

import pytest

from holdfast.plans.catalog import all_queries
from tests.support import assert_same_rows


def simulate_executor_loss(spark) -> None:
    """Discard all shuffle outputs and cached blocks, as Spark does when an executor is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "name", ["rank_by_payment", "churn_by_recency_quintile", "kmeans_clusters"]
)
def test_executor_loss_after_each_action_does_not_change_results(
    spark, like_a_cluster, monkeypatch, small_tables, name
):
    query = all_queries()[name]
    baseline_df = query(spark, small_tables)
    expected = baseline_df.toArrow()

    def with_executor_loss(action):
        def wrapper(*args):
            result = action(*args)
            simulate_executor_loss(spark)
            return result

        return wrapper

    for action in ("checkpoint", "collect"):
        monkeypatch.setattr(
            type(baseline_df),
            action,
            with_executor_loss(getattr(type(baseline_df), action)),
        )
    assert_same_rows(query(spark, small_tables), expected)
