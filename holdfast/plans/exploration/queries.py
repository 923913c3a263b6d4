"""Exploratory queries for churn rates and feature distributions."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.churn import IS_LABELLED
from holdfast.jobs import reports
from holdfast.operators import churn_rates, evaluation, moments, profiling, rfm
from holdfast.operators.features import build_features
from holdfast.operators.frames import derive, numeric_columns, project
from holdfast.operators.preprocessing import CATEGORICAL_COLUMNS, prepare_features
from holdfast.operators.sampling import sample_fixed_size
from holdfast.plans.inputs import (
    cohort_features,
    build_model_input,
    scratch_path,
    materialize_cohort_features,
)
from holdfast.schemas import BILLING_FEATURES, DEFAULT_SEED, KEY, LABEL, MEMBER_FEATURES
from holdfast.sources.tables import read_histories, read_table

RECENCY = "days_since_last_transaction"


def business_insights_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report churn overall, for subscribers with and without transactions, and by promotion and auto-renewal use."""
    return churn_rates.business_insights(
        cohort_features(spark, tables, BILLING_FEATURES)
    )


def detailed_eda_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report churn by promotion use, by past cancellation and by RFM segment."""
    risk_columns = ["promo_transaction_count", "promo_ratio", "cancel_rate"]
    features = materialize_cohort_features(
        spark, tables, [*rfm.MEASURES, *risk_columns]
    )
    return reports.write_eda_reports(features, scratch_path(spark, "exploration"))[
        "risk_flags"
    ]


def churn_by_promo_band(spark: SparkSession, tables: str) -> DataFrame:
    """Compare churn across low, medium and high promotion use."""
    features = cohort_features(spark, tables, ["promo_ratio"])
    return churn_rates.churn_by_bands(
        features, "promo_ratio", churn_rates.PROMO_BAND_EDGES, churn_rates.PROMO_BANDS
    )


def churn_by_promo_ratio_bins(spark: SparkSession, tables: str) -> DataFrame:
    """Report churn across five equal-width bins of the promotion ratio."""
    return churn_rates.churn_by_equal_width(
        materialize_cohort_features(spark, tables, ["promo_ratio"]), "promo_ratio"
    )


def churn_by_recency_quintile(spark: SparkSession, tables: str) -> DataFrame:
    """Report churn by quintile of days since the last transaction, for subscribers with transactions."""
    features = materialize_cohort_features(spark, tables, [RECENCY])
    return churn_rates.churn_by_quantile(features.filter(f"{RECENCY} >= 0"), RECENCY)


def recency_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Count subscribers per label in 60 bins of the days since their last transaction."""
    return churn_rates.histogram(
        materialize_cohort_features(spark, tables, [RECENCY]), RECENCY
    )


def churn_by_member_category(spark: SparkSession, tables: str) -> DataFrame:
    """Report churn by city, gender, sign-up channel and age group."""
    members = prepare_features(cohort_features(spark, tables, MEMBER_FEATURES))
    report = churn_rates.churn_by_groupings(
        members, {name: name for name in CATEGORICAL_COLUMNS}
    )
    return report.withColumnsRenamed({"section": "feature", "group_name": "category"})


def churn_by_activity_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Compare churn between subscribers with declining listening activity and the rest."""
    activity_columns = ["recent_30_active_days", "previous_30_active_days"]
    return churn_rates.churn_by_activity_trend(
        cohort_features(spark, tables, activity_columns)
    )


def top_payment_methods(spark: SparkSession, tables: str) -> DataFrame:
    """Return the three most used payment methods and the total amount paid with each."""
    billing = read_table(spark, tables, "billing_events")
    return profiling.top_values(
        billing, "payment_method_id", amount_paid="coalesce(sum(actual_amount_paid), 0)"
    )


def sample_subscribers(
    spark: SparkSession, tables: str, size: int = 10_000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw a reproducible uniform sample of the cohort for previews. Billing is aggregated only for the sample."""
    sample_df = sample_fixed_size(read_table(spark, tables, "cohort"), size, seed)
    billing = read_histories(spark, tables, rfm.MEASURES).only_of(sample_df, size)
    return project(build_features(sample_df, billing), KEY, LABEL, *rfm.MEASURES)


def feature_box_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Compute exact box plot quartiles and whiskers for every numeric model input, per label."""
    prepared_df = build_model_input(spark, tables)
    return profiling.box_stats(
        prepared_df, numeric_columns(prepared_df, exclude=[LABEL])
    )


def feature_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the correlation matrix of all numeric model inputs and the label."""
    prepared_df = derive(
        build_model_input(spark, tables), **{LABEL: f"IF({IS_LABELLED}, {LABEL}, NULL)"}
    )
    return moments.correlation_matrix(prepared_df, numeric_columns(prepared_df))


def feature_profile_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Profile every numeric model input in one pass, with approximate quantiles and distinct counts."""
    prepared_df = build_model_input(spark, tables)
    return profiling.approximate_profile(
        prepared_df, numeric_columns(prepared_df, exclude=[LABEL])
    )


def feature_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the univariate AUC of each numeric input, which also helps detect target leakage."""
    prepared_df = build_model_input(spark, tables)
    return evaluation.feature_auc(
        prepared_df, numeric_columns(prepared_df, exclude=[LABEL])
    )
