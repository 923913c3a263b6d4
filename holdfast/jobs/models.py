"""Train and publish the churn model, and score tables with it."""

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date
from operator import itemgetter
from statistics import fmean
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from holdfast.jobs.features import lookup_features
from holdfast.operators.churn_model import (
    PROBABILITY,
    format_predictions,
    with_probability,
)
from holdfast.operators.evaluation import roc_auc
from holdfast.operators.features import build_features
from holdfast.operators.frames import create_literal_df, project
from holdfast.operators.memberships import expiring_cohort
from holdfast.operators.profiling import preview
from holdfast.operators.training import TrainingSet, TrainingSettings, available_inputs
from holdfast.schemas import KEY, REQUEST_FIELDS
from holdfast.session import run_concurrently
from holdfast.sources.model_store import ModelStore
from holdfast.sources.tables import read_histories, read_output_table

_FOLD_METRICS_SCHEMA = {
    "fold": "int",
    "test_rows": "bigint",
    "test_positives": "bigint",
    "auc": "double",
}
_RUN_METRICS_SCHEMA = {
    "mean_auc": "double",
    "input_rows": "bigint",
    "positive_rate": "double",
    "positive_weight": "double",
    "feature_count": "int",
    "trees": "int",
}
_SIGNATURE_SCHEMA = {
    "column_name": "string",
    "ordinal": "int",
    "data_type": "string",
    "example_number": "double",
    "example_text": "string",
}


def get_request_inputs(spark: SparkSession) -> list[str]:
    """Return the model inputs that can be derived from a scoring request alone."""
    return available_inputs(create_literal_df(spark, REQUEST_FIELDS, []))


def train(
    spark: SparkSession,
    features_path: str,
    models_dir: str,
    settings: TrainingSettings = TrainingSettings(),
    input_columns: Sequence[str] | None = None,
    cross_validate: bool = True,
) -> int:
    """Cross-validate on the stored feature table, fit on all labelled rows, and publish the model.

    The final fit does not depend on the cross-validation results, so the two run concurrently. The model
    is published, with the run's settings, metrics and an input example, only after both succeed.
    Returns the published model version.
    """
    training_set = TrainingSet.of(
        read_output_table(spark, features_path),
        settings,
        input_columns,
        folded=cross_validate,
    )
    if cross_validate:
        model, fold_metrics = run_concurrently(
            spark, [training_set.fit, lambda: _fold_scores(training_set)]
        )
    else:
        model, fold_metrics = training_set.fit(), []
    auc_scores = [fold["auc"] for fold in fold_metrics if fold["auc"] is not None]
    metadata = {
        **asdict(settings),
        "max_trees": settings.trees,
        "trees": model.stages[-1].getNumTrees,
        **_infer_signature(training_set),
        "inputs": training_set.inputs,
        "feature_count": len(training_set.inputs),
        "input_rows": training_set.size,
        "positive_rate": training_set.positives / training_set.size,
        "positive_weight": training_set.positive_weight,
        "fold_scores": fold_metrics,
        "mean_auc": fmean(auc_scores) if auc_scores else None,
    }
    return ModelStore(spark, models_dir).publish(model, metadata)


def _infer_signature(training_set: TrainingSet) -> dict[str, Any]:
    """Return the types of the required input columns, with example values from the first training row."""
    example_df = project(
        preview(training_set.rows, 1),
        *(name for name in training_set.inputs if name in training_set.rows.columns),
    )
    return {
        "input_types": dict(example_df.dtypes),
        "input_example": example_df.first().asDict(),
    }


def _fold_scores(training_set: TrainingSet) -> list[dict[str, Any]]:
    metrics_by_fold = {
        fold: (fold, 0, 0, None) for fold in range(1, training_set.settings.folds + 1)
    }
    for row in roc_auc(
        training_set.out_of_fold_predictions(), PROBABILITY, ["fold"]
    ).collect():
        metrics_by_fold[row.fold] = (
            row.fold,
            row.positives + row.negatives,
            row.positives,
            row.auc,
        )
    return [
        dict(zip(_FOLD_METRICS_SCHEMA, metrics)) for metrics in metrics_by_fold.values()
    ]


def load_training_report(
    spark: SparkSession, models_dir: str, version: int | None = None
) -> DataFrame:
    """Load a published model's training metrics, one row per fold. Defaults to the latest version."""
    metadata = ModelStore(spark, models_dir).record(version)
    schema = {**_FOLD_METRICS_SCHEMA, **_RUN_METRICS_SCHEMA}
    rows = (
        [{**metadata, **fold}[name] for name in schema]
        for fold in metadata["fold_scores"]
    )
    return create_literal_df(spark, schema, rows)


def load_run_history(spark: SparkSession, models_dir: str) -> DataFrame:
    """Load the training run metrics, one row per published ``version``."""
    store = ModelStore(spark, models_dir)
    get_metrics = itemgetter(*_RUN_METRICS_SCHEMA)
    rows = (
        (version, *get_metrics(store.record(version))) for version in store.versions()
    )
    return create_literal_df(spark, {"version": "int", **_RUN_METRICS_SCHEMA}, rows)


def load_model_signature(
    spark: SparkSession, models_dir: str, version: int | None = None
) -> DataFrame:
    """Return one row per model input column, with its example value. Raises if the example cannot be scored."""
    store = ModelStore(spark, models_dir)
    version = store.resolve(version)
    input_types, example = itemgetter("input_types", "input_example")(
        store.record(version)
    )
    prediction = with_probability(
        create_literal_df(spark, input_types, [example.values()]), store.load(version)
    ).first()
    if not 0 <= prediction[PROBABILITY] <= 1:
        raise ValueError(
            f"Model version {version} in {models_dir} cannot score its own example"
        )
    rows = (
        (
            name,
            ordinal,
            data_type,
            *(
                (None, example[name])
                if data_type == "string"
                else (example[name], None)
            ),
        )
        for ordinal, (name, data_type) in enumerate(input_types.items(), start=1)
    )
    return create_literal_df(spark, _SIGNATURE_SCHEMA, rows)


def score_keys(
    spark: SparkSession,
    features_path: str,
    models_dir: str,
    keys: Sequence[str],
    version: int | None = None,
) -> DataFrame:
    """Score the given subscribers from their stored features. Unknown keys are scored with fallback features."""
    model = ModelStore(spark, models_dir).load(version)
    return format_predictions(
        with_probability(lookup_features(spark, features_path, keys), model),
        "requested_msno",
        "is_known",
        KEY,
    )


def score_table(
    spark: SparkSession, features_path: str, models_dir: str, version: int | None = None
) -> DataFrame:
    """Return the churn probability and predicted label for every row of the stored feature table."""
    model = ModelStore(spark, models_dir).load(version)
    return format_predictions(
        with_probability(read_output_table(spark, features_path), model), KEY
    )


def score_expiring(
    spark: SparkSession,
    tables_dir: str,
    models_dir: str,
    snapshot: date,
    version: int | None = None,
) -> DataFrame:
    """Score the subscribers whose membership expires in the month after the snapshot.

    Features are built as of the snapshot; the model's medians and categories are not refitted.
    """
    model = ModelStore(spark, models_dir).load(version)
    histories = read_histories(spark, tables_dir)
    cohort_df = expiring_cohort(histories.billing_events, snapshot)
    return format_predictions(
        with_probability(build_features(cohort_df, histories, snapshot), model),
        KEY,
        "expiry_date",
    )
