"""Queries for churn model training, evaluation and scoring. Each query that needs a model trains its own."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.dates import month_end
from holdfast.jobs import models
from holdfast.operators import (
    churn_model,
    churn_rates,
    evaluation,
    memberships,
    rfm,
    sampling,
)
from holdfast.operators.churn_model import PROBABILITY, with_probability
from holdfast.operators.features import build_features, look_up
from holdfast.operators.frames import project
from holdfast.operators.training import TrainingSet, TrainingSettings
from holdfast.plans.inputs import (
    materialize_feature_table,
    read_logged_predictions,
    publish_model,
    scratch_path,
    materialize_cohort_features,
)
from holdfast.schemas import DEFAULT_SNAPSHOT, KEY, LABEL
from holdfast.scratch import checkpoint
from holdfast.session import run_concurrently
from holdfast.sources.model_store import ModelStore
from holdfast.sources.tables import (
    read_histories,
    read_output_table,
    read_table,
    write_table,
)

_DEFAULT_SETTINGS = TrainingSettings()


def class_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Return the cohort's label distribution and the class weights used in training."""
    return churn_rates.class_balance(read_table(spark, tables, "cohort"))


def stratified_folds(spark: SparkSession, tables: str) -> DataFrame:
    """Split the labelled cohort into five shuffled folds, stratified by label."""
    return sampling.stratified_folds(read_table(spark, tables, "cohort"))


def train_churn_model(
    spark: SparkSession, tables: str, settings: TrainingSettings = _DEFAULT_SETTINGS
) -> DataFrame:
    """Cross-validate class-weighted boosted trees, publish the final model, and report per-fold metrics."""
    folder = scratch_path(spark, "models")
    return models.load_training_report(
        spark,
        folder,
        models.train(spark, materialize_feature_table(spark, tables), folder, settings),
    )


def out_of_fold_predictions(
    spark: SparkSession, tables: str, settings: TrainingSettings = _DEFAULT_SETTINGS
) -> DataFrame:
    """Predict each labelled subscriber's churn probability with a model trained on the other folds."""
    return TrainingSet.of(
        materialize_cohort_features(spark, tables), settings, folded=True
    ).out_of_fold_predictions()


def churn_gains(
    spark: SparkSession, tables: str, settings: TrainingSettings = _DEFAULT_SETTINGS
) -> DataFrame:
    """Build a gains table of churners captured per out-of-fold score decile, to size a retention campaign."""
    return evaluation.gains_table(
        out_of_fold_predictions(spark, tables, settings), PROBABILITY
    )


def out_of_time_predictions(
    spark: SparkSession, tables: str, settings: TrainingSettings = _DEFAULT_SETTINGS
) -> DataFrame:
    """Backtest by training on the billing-derived cohort from two months earlier and scoring the current one."""
    histories = read_histories(spark, tables)

    def build_labelled_features(snapshot: date) -> DataFrame:
        labels_df = project(
            memberships.label_churn(histories.billing_events, snapshot), KEY, LABEL
        )
        return build_features(labels_df, histories, snapshot)

    model = TrainingSet.of(
        checkpoint(build_labelled_features(month_end(DEFAULT_SNAPSHOT, -2))), settings
    ).fit()
    return project(
        with_probability(build_labelled_features(DEFAULT_SNAPSHOT), model),
        KEY,
        LABEL,
        PROBABILITY,
    )


def score_subscribers(
    spark: SparkSession, tables: str, settings: TrainingSettings = _DEFAULT_SETTINGS
) -> DataFrame:
    """Score the whole feature table with the published model."""
    features_path = materialize_feature_table(spark, tables)
    return models.score_table(
        spark, features_path, publish_model(spark, features_path, settings)
    )


def score_requested_subscribers(
    spark: SparkSession, tables: str, settings: TrainingSettings = _DEFAULT_SETTINGS
) -> DataFrame:
    """Score each requested key from its stored features, using the fallback row for unknown keys."""
    features_path = materialize_feature_table(spark, tables)
    model = ModelStore(spark, publish_model(spark, features_path, settings)).load()
    features_df = look_up(
        read_output_table(spark, features_path),
        read_logged_predictions(spark, tables, [KEY]),
    )
    return churn_model.format_predictions(
        with_probability(features_df, model), "requested_msno", "is_known", KEY
    )


def score_next_cohort(
    spark: SparkSession, tables: str, settings: TrainingSettings = _DEFAULT_SETTINGS
) -> DataFrame:
    """Select the expiring cohort for next month's snapshot, build its features, and score it."""
    folder = publish_model(spark, materialize_feature_table(spark, tables), settings)
    return models.score_expiring(
        spark, tables, folder, month_end(DEFAULT_SNAPSHOT, 1)
    ).drop("model_version")


def model_health_check(
    spark: SparkSession, tables: str, settings: TrainingSettings = _DEFAULT_SETTINGS
) -> DataFrame:
    """Report the published model's ten most important features and whether the key is used as an input."""
    folder = publish_model(spark, materialize_feature_table(spark, tables), settings)
    return churn_model.check_model_health(spark, ModelStore(spark, folder).load())


def saved_model_signature(
    spark: SparkSession, tables: str, settings: TrainingSettings = _DEFAULT_SETTINGS
) -> DataFrame:
    """Load the published model's signature: input columns, their types and an example row."""
    return models.load_model_signature(
        spark, publish_model(spark, materialize_feature_table(spark, tables), settings)
    )


def segment_retention_targets(
    spark: SparkSession,
    tables: str,
    settings: TrainingSettings = _DEFAULT_SETTINGS,
    limit: int = 50,
) -> DataFrame:
    """Write all subscriber scores and return the top subscribers by churn probability in each RFM segment."""
    features_path = materialize_feature_table(spark, tables)
    segmented_df, model = run_concurrently(
        spark,
        [
            lambda: rfm.with_segments(read_output_table(spark, features_path)),
            lambda: ModelStore(
                spark, publish_model(spark, features_path, settings)
            ).load(),
        ],
    )
    output_columns = [KEY, PROBABILITY, "total_payment"]
    scores_df = project(
        with_probability(segmented_df, model), rfm.SEGMENT, *output_columns
    )
    stored_scores_df = write_table(scores_df, scratch_path(spark, "scores.parquet"))
    targets_df = rfm.top_per_segment(
        stored_scores_df, f"{PROBABILITY} DESC, {KEY}", limit, "target_rank"
    )
    return project(
        targets_df, rfm.SEGMENT, "target_rank", "segment_size", *output_columns
    )
