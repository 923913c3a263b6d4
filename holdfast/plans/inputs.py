"""Input helpers shared across queries."""

from collections.abc import Collection, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast import files
from holdfast.jobs.features import write_features
from holdfast.jobs.models import train
from holdfast.operators import prediction_log
from holdfast.operators.features import build_features
from holdfast.operators.frames import project
from holdfast.operators.preprocessing import (
    FeaturePreparer,
    FeaturePreparerModel,
    input_columns,
    prepare_features,
)
from holdfast.operators.training import TrainingSettings
from holdfast.schemas import (
    DEFAULT_SNAPSHOT,
    FEATURE_TABLE,
    KEY,
    LABEL,
    MEMBER_FEATURES,
    REQUEST_FIELDS,
)
from holdfast.scratch import checkpoint, scratch_folder
from holdfast.sources.tables import read_capture, read_histories, read_table


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return an unused path for temporary output that is deleted when the application exits."""
    return files.join(scratch_folder(spark), name)


def cohort_features(
    spark: SparkSession,
    tables: str,
    feature_names: Collection[str] = FEATURE_TABLE,
    snapshot: date = DEFAULT_SNAPSHOT,
) -> DataFrame:
    """Return the cohort's key, label and requested features, reading only the required source tables."""
    features_df = build_features(
        read_table(spark, tables, "cohort"),
        read_histories(spark, tables, feature_names),
        snapshot,
    )
    return project(features_df, *dict.fromkeys([KEY, LABEL, *feature_names]))


def materialize_cohort_features(
    spark: SparkSession,
    tables: str,
    feature_names: Collection[str] = FEATURE_TABLE,
    snapshot: date = DEFAULT_SNAPSHOT,
) -> DataFrame:
    """Checkpoint the result of :func:`cohort_features` so it is computed only once.

    Use this for queries that reuse the features or shuffle by their values: a sum of doubles can
    differ in its last digit when a lost task is retried, sending the row to a different partition.
    """
    return checkpoint(cohort_features(spark, tables, feature_names, snapshot))


def materialize_feature_table(spark: SparkSession, tables: str) -> str:
    """Write the feature table and return its path for downstream jobs."""
    path = scratch_path(spark, "features.parquet")
    write_features(spark, tables, path)
    return path


def publish_model(
    spark: SparkSession,
    features_path: str,
    settings: TrainingSettings,
    inputs: Sequence[str] | None = None,
) -> str:
    """Fit and publish the final model from the stored features, and return the model store folder."""
    folder = scratch_path(spark, "models")
    train(spark, features_path, folder, settings, inputs, cross_validate=False)
    return folder


def fit_cohort_preparer(spark: SparkSession, tables: str) -> FeaturePreparerModel:
    """Fit the feature preparer on the cohort. Its imputation medians need no billing or listening history."""
    return FeaturePreparer().fit(cohort_features(spark, tables, MEMBER_FEATURES))


def build_model_input(spark: SparkSession, tables: str) -> DataFrame:
    """Return the key, label and 36 preprocessed model inputs for each cohort subscriber."""
    prepared_df = prepare_features(materialize_cohort_features(spark, tables))
    return project(prepared_df, KEY, LABEL, *input_columns(prepared_df.columns))


def read_logged_predictions(
    spark: SparkSession, tables: str, fields: Iterable[str] = REQUEST_FIELDS
) -> DataFrame:
    """Read the valid prediction log records with the given request fields."""
    return prediction_log.flatten(read_capture(spark, tables, "prediction_log"), fields)
