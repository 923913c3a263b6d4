"""Queries that derive cohorts and labels from billing and reconcile them with the supplied ones."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import memberships, survival
from holdfast.sources.tables import read_table


def expiring_cohort(spark: SparkSession, tables: str) -> DataFrame:
    """Find subscribers whose membership, as of the snapshot date, expires in the following month."""
    return memberships.expiring_cohort(read_table(spark, tables, "billing_events"))


def label_churn(spark: SparkSession, tables: str) -> DataFrame:
    """Label expiring subscribers as churned if they make no purchase within 30 days after expiry."""
    return memberships.label_churn(read_table(spark, tables, "billing_events"))


def label_agreement(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile the supplied cohort and labels with those derived from billing."""
    return memberships.label_agreement(
        read_table(spark, tables, "cohort"), label_churn(spark, tables)
    )


def monthly_churn_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the expiring cohort and its churn rate for every historical month whose labels are final."""
    return memberships.monthly_churn_rates(read_table(spark, tables, "billing_events"))


def cancellation_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Distinguish plan changes from churn using the next purchase after each cancellation."""
    return memberships.cancellation_outcomes(
        read_table(spark, tables, "billing_events")
    )


def promo_run_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Determine whether each run of consecutive free promotions ended in a paid conversion or churn."""
    return memberships.promotion_runs(read_table(spark, tables, "billing_events"))


def membership_spells(spark: SparkSession, tables: str) -> DataFrame:
    """Split each billing history into continuous membership spells and flag those that ended in churn."""
    return memberships.membership_spells(read_table(spark, tables, "billing_events"))


def retention_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate membership survival curves by duration in days, with and without auto-renewal."""
    return survival.retention_curve(
        membership_spells(spark, tables), ["began_with_auto_renew"]
    )
