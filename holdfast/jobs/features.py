"""Build, backfill and validate the stored feature table."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession

from holdfast import files
from holdfast.operators import validation
from holdfast.operators.features import (
    build_feature_snapshots,
    build_features,
    build_features_from_totals,
    look_up,
)
from holdfast.operators.frames import create_literal_df, observe, summarize
from holdfast.schemas import DEFAULT_SNAPSHOT, KEY
from holdfast.session import run_concurrently
from holdfast.sources.tables import (
    COMPRESSION,
    read_histories,
    read_output_table,
    read_table,
    write_table,
)

# More snapshots per scan would make the aggregation too wide for Spark's code generation.
SNAPSHOTS_PER_SCAN = 4


def write_features(
    spark: SparkSession,
    tables: str,
    output: str,
    snapshot: date = DEFAULT_SNAPSHOT,
    totals: DataFrame | None = None,
    written: Observation | None = None,
) -> DataFrame:
    """Build features for the cohort in the ``tables`` directory and overwrite the table at ``output``.

    Pass precomputed event ``totals`` for this snapshot to skip scanning the events.
    If given, the ``written`` observation records the output row count as ``rows``.
    """
    cohort_df = read_table(spark, tables, "cohort")
    histories = read_histories(spark, tables)
    if totals is None:
        features = build_features(cohort_df, histories, snapshot)
    else:
        features = build_features_from_totals(
            cohort_df, histories.members, totals, snapshot
        )
    return write_table(
        observe(features, written, rows="count(*)") if written else features, output
    )


def backfill_features(
    spark: SparkSession, tables: str, output: str, snapshots: Sequence[date]
) -> DataFrame:
    """Write the cohort's features, without labels, partitioned by snapshot date.

    Only the partitions for the given snapshots are overwritten. Returns the full output table.
    """
    if not snapshots:
        raise ValueError("Name at least one snapshot to backfill")
    cohort_df = read_table(spark, tables, "cohort").select(KEY)
    histories = read_histories(spark, tables)
    snapshot_dates = sorted(set(snapshots))
    for start in range(0, len(snapshot_dates), SNAPSHOTS_PER_SCAN):
        features = build_feature_snapshots(
            cohort_df, histories, snapshot_dates[start : start + SNAPSHOTS_PER_SCAN]
        )
        writer = features.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(
            output,
            mode="overwrite",
            partitionBy="snapshot_date",
            compression=COMPRESSION,
        )
    return (
        spark.read.schema(features.schema)
        .parquet(output)
        .selectExpr("snapshot_date", "* EXCEPT (snapshot_date)")
    )


def lookup_features(
    spark: SparkSession, features: str, keys: Sequence[str], fall_back: bool = True
) -> DataFrame:
    """Fetch features for a few subscribers using :func:`look_up`. The key filter is pushed down to the Parquet scan."""
    features_df = read_output_table(spark, features)
    fallback_keys = (
        summarize(features_df, first_key=f"min({KEY})").first() if fall_back else ()
    )
    keys_df = create_literal_df(spark, {KEY: "string"}, zip(keys))
    return look_up(
        features_df.filter(features_df[KEY].isin(*keys, *fallback_keys)),
        keys_df,
        fall_back,
    )


class ValidationResult(NamedTuple):
    """The validated table, persisted per-rule failure counts and failure cases, and the invalid row count."""

    features: DataFrame
    report: DataFrame
    failures: DataFrame
    broken_rows: int

    def passed(self) -> bool:
        return self.report.first().table_passed


def validate_features(
    spark: SparkSession,
    features: str,
    output: str,
    rules: Sequence[validation.Rule] = validation.FEATURE_RULES,
) -> ValidationResult:
    """Validate the stored feature table, and write the report and all failure cases to ``output``."""
    df = read_output_table(spark, features)
    observation = Observation()
    observed_df = observe(
        df,
        observation,
        broken_rows=f"count_if({validation.violates_any_rule(df, rules)})",
    )
    report_df, failures_df = run_concurrently(
        spark,
        [
            lambda: write_table(
                validation.validate(df, rules), files.join(output, "report.parquet")
            ),
            lambda: write_table(
                validation.failure_cases(observed_df, rules),
                files.join(output, "failures.parquet"),
            ),
        ],
    )
    return ValidationResult(df, report_df, failures_df, observation.get["broken_rows"])
