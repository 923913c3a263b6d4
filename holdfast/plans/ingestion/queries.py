"""Queries that ingest a delivery of CSV files and audit the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.sql import literal
from holdfast.jobs import incremental
from holdfast.jobs.ingest import ingest
from holdfast.operators import audits
from holdfast.operators.frames import union_by_name
from holdfast.operators.profiling import control_totals
from holdfast.plans.inputs import scratch_path
from holdfast.sources import deliveries
from holdfast.sources.tables import read_histories, read_table


def ingest_csv_files(spark: SparkSession, tables: str) -> DataFrame:
    """Convert the delivered CSV files into typed Parquet tables and return their control totals."""
    sources = deliveries.unpack_delivery(
        read_table(spark, tables, "csv_lines"), scratch_path(spark, "delivery")
    )
    return union_by_name(
        control_totals(ingested.table).selectExpr(
            f"{literal(name)} AS source_name", "*"
        )
        for name, ingested in ingest(
            spark, sources, scratch_path(spark, "tables")
        ).items()
    )


def rejected_csv_lines(spark: SparkSession, tables: str) -> DataFrame:
    """List the CSV lines rejected during ingestion so the sender can fix them."""
    return deliveries.get_rejected_delivery_lines(
        read_table(spark, tables, "csv_lines")
    )


def merge_member_delivery(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the delivered members into a stored copy of the member table."""
    folder = scratch_path(spark, "members")
    incremental.store_members(read_table(spark, tables, "members"), folder)
    updates_df = deliveries.get_accepted_delivery_rows(
        read_table(spark, tables, "csv_lines"), "members"
    )
    return incremental.merge_members(updates_df, folder)


def merge_late_logs(spark: SparkSession, tables: str) -> DataFrame:
    """Merge late-arriving listening logs into stored usage features without reprocessing the history."""
    folder = scratch_path(spark, "usage")
    incremental.init_usage_table(read_table(spark, tables, "user_logs"), folder)
    late_logs_df = deliveries.get_accepted_delivery_rows(
        read_table(spark, tables, "csv_lines"), "user_logs"
    )
    return incremental.merge_late_logs(late_logs_df, folder)


def raw_data_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count raw rows that have invalid dates, fall after the cutoff, or are dropped or clamped by the feature job."""
    return audits.raw_data_audit(
        read_table(spark, tables, "cohort"), read_histories(spark, tables)
    )


def impossible_listening_accounts(spark: SparkSession, tables: str) -> DataFrame:
    """Find accounts that report over 24 hours of listening in a day, which are likely bots or shared accounts."""
    return audits.impossible_listening_accounts(read_table(spark, tables, "user_logs"))
