"""Churn model training and cross-validation."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, Observation

from holdfast.functions.churn import IS_LABELLED
from holdfast.functions.sql import literal
from holdfast.operators.churn_model import (
    CLASS_PROBABILITIES,
    INPUT_VECTOR,
    PROBABILITY,
    InputEncoder,
    max_category_cardinality,
    with_probability,
)
from holdfast.operators.frames import union_by_name, derive, observe, project, summarize
from holdfast.operators.preprocessing import (
    FeaturePreparer,
    FeaturePreparerModel,
    input_columns,
)
from holdfast.operators.sampling import uniform_hash, stratified_folds
from holdfast.schemas import DEFAULT_SEED, FEATURE_TABLE, KEY, LABEL
from holdfast.scratch import brief_checkpoint, checkpoint
from holdfast.session import run_concurrently

_WEIGHT_COLUMN = "_weight"
_VALIDATION_COLUMN = "_judges"

# Oversubscribe cores so they stay busy while some fits are between tree levels.
_TASKS_PER_CORE = 4


@dataclass(frozen=True)
class TrainingSettings:
    """Cross-validation settings, random seed and tree hyperparameters.

    MLlib grows trees depth-wise (depth 5 gives at most 32 leaves), samples columns per node, and has no
    L1 or L2 regularization on leaves. ``trees`` is an upper bound: boosting stops at the first tree whose
    relative loss improvement on a ``validation_share`` holdout is below ``tolerance``. With only a few
    hundred rows, noise can trigger early stopping, so ``min_trees`` sets a lower bound. A
    ``validation_share`` of 0 disables early stopping.
    """

    trees: int = 1000
    min_trees: int = 8
    validation_share: float = 0.2
    tolerance: float = 0.001
    learning_rate: float = 0.05
    max_depth: int = 5
    min_rows_per_leaf: int = 20
    min_rows_per_category: int = 1
    row_sample: float = 0.8
    column_sample: float = 0.8
    max_bins: int = 64
    # Each level of each tree is one Spark job, and every task in it sends its own histograms. For much
    # smaller tasks, that overhead outweighs the extra parallelism.
    rows_per_task: int = 100_000
    folds: int = 5
    seed: int = DEFAULT_SEED


class EarlyStoppingGBT(Estimator):
    """MLlib gradient-boosted trees with early stopping on a validation split chosen by key hash.

    If ``refit`` is set or boosting stops before ``min_trees``, the model is refitted on all rows,
    including the validation split.
    """

    def __init__(self, settings: TrainingSettings, refit: bool):
        super().__init__()
        self.settings, self.refit = settings, refit

    def _fit(self, dataset: DataFrame) -> GBTClassificationModel:
        is_validation = f"{uniform_hash(KEY, self.settings.seed, 'convergence')} < {literal(self.settings.validation_share)}"
        encoded_df = project(
            dataset,
            INPUT_VECTOR,
            LABEL,
            _WEIGHT_COLUMN,
            **{_VALIDATION_COLUMN: is_validation},
        )
        observation = Observation()
        # Checkpoint because MLlib scans its input several times per fit and sends its plan with every task of every tree level.
        with brief_checkpoint(
            observe(
                encoded_df,
                observation,
                has_both_sides=f"min({_VALIDATION_COLUMN}) != max({_VALIDATION_COLUMN})",
            )
        ) as rows:
            return self._grow(rows, observation.get["has_both_sides"])

    def _grow(self, rows: DataFrame, has_both_sides: bool) -> GBTClassificationModel:
        settings = self.settings
        gbt = GBTClassifier(
            featuresCol=INPUT_VECTOR,
            labelCol=LABEL,
            weightCol=_WEIGHT_COLUMN,
            predictionCol="",
            maxIter=settings.trees,
            stepSize=settings.learning_rate,
            maxDepth=settings.max_depth,
            minInstancesPerNode=settings.min_rows_per_leaf,
            subsamplingRate=settings.row_sample,
            featureSubsetStrategy=str(float(settings.column_sample)),
            maxBins=max(settings.max_bins, max_category_cardinality(rows)),
            validationTol=settings.tolerance,
            seed=settings.seed,
        )
        gbt.setRawPredictionCol("").setProbabilityCol(CLASS_PROBABILITIES)
        if not settings.validation_share:
            return gbt.fit(rows)
        # On tiny datasets the training or validation split may be empty. In that case, use all rows for both.
        split_df = (
            rows
            if has_both_sides
            else union_by_name(
                [
                    rows,
                    derive(rows, **{_VALIDATION_COLUMN: f"NOT {_VALIDATION_COLUMN}"}),
                ]
            )
        )
        model = gbt.fit(split_df, {gbt.validationIndicatorCol: _VALIDATION_COLUMN})
        num_trees = max(model.getNumTrees, min(settings.min_trees, settings.trees))
        return (
            gbt.setMaxIter(num_trees).fit(rows)
            if self.refit or num_trees > model.getNumTrees
            else model
        )


def build_churn_pipeline(
    inputs: Sequence[str], settings: TrainingSettings, refit: bool = True
) -> Pipeline:
    """Combine preprocessing, encoding and the classifier in one pipeline to prevent training-serving skew."""
    encoder = InputEncoder(inputs, settings.min_rows_per_category)
    return Pipeline(
        stages=[FeaturePreparer(), encoder, EarlyStoppingGBT(settings, refit)]
    )


def available_inputs(df: DataFrame) -> list[str]:
    """Return the model inputs that preprocessing can derive from the feature columns in ``df``."""
    features = project(df, *(name for name in FEATURE_TABLE if name in df.columns))
    return input_columns(FeaturePreparerModel().transform(features).columns)


@dataclass(frozen=True)
class TrainingSet:
    """Labelled feature rows, deterministically partitioned and sorted by key, then checkpointed.

    Row subsampling depends on this layout, so the same data and settings produce the same model on any cluster.
    """

    rows: DataFrame
    inputs: list[str]
    positives: int
    negatives: int
    settings: TrainingSettings

    @classmethod
    def of(
        cls,
        features: DataFrame,
        settings: TrainingSettings,
        inputs: Sequence[str] | None = None,
        folded: bool = False,
    ) -> "TrainingSet":
        """Build a training set from the materialized feature rows labelled 0 or 1.

        Uses all available inputs by default. Set ``folded`` to assign cross-validation folds.
        """
        labelled_df = features.filter(IS_LABELLED)
        row_count, positives = summarize(
            labelled_df, size="count(*)", positives=f"count_if({LABEL} = 1)"
        ).first()
        if not row_count:
            raise ValueError(f"There are no rows with {LABEL} 0 or 1 to train on")
        if folded:
            folds_df = stratified_folds(
                project(labelled_df, KEY, LABEL), settings.folds, settings.seed
            )
            labelled_df = labelled_df.join(folds_df.drop(LABEL), KEY)
        rows = checkpoint(
            labelled_df.repartition(
                math.ceil(row_count / settings.rows_per_task), KEY
            ).sortWithinPartitions(KEY)
        )
        return cls(
            rows,
            list(inputs or available_inputs(features)),
            positives,
            row_count - positives,
            settings,
        )

    @property
    def size(self) -> int:
        return self.positives + self.negatives

    @property
    def positive_weight(self) -> float:
        """The positive-class weight that gives both classes the same total weight."""
        return self.negatives / max(self.positives, 1)

    def fit(self, without_fold: int | None = None) -> PipelineModel:
        """Fit imputation medians, category encodings and trees, excluding ``without_fold`` from every stage if set."""
        train_df = (
            self.rows
            if without_fold is None
            else self.rows.filter(f"fold != {without_fold}")
        )
        weighted_df = derive(
            train_df,
            **{
                _WEIGHT_COLUMN: f"IF({LABEL} = 1, {literal(self.positive_weight or 1.0)}, 1)"
            },
        )
        return build_churn_pipeline(
            self.inputs, self.settings, refit=without_fold is None
        ).fit(weighted_df)

    def out_of_fold_predictions(self) -> DataFrame:
        """Score each fold with a model that was fitted on the other folds.

        Each running fit caches its own copy of the rows, so concurrency is capped at what keeps the cores busy.
        """
        if self.size < 2:
            raise ValueError("Cross-validation needs at least two labelled rows")

        def score_fold(fold: int) -> DataFrame:
            scored_df = with_probability(
                self.rows.filter(f"fold = {fold}"), self.fit(without_fold=fold)
            )
            return project(scored_df, KEY, LABEL, "fold", PROBABILITY)

        spark = self.rows.sparkSession
        folds = range(1, self.settings.folds + 1)
        max_concurrency = math.ceil(
            _TASKS_PER_CORE
            * spark.sparkContext.defaultParallelism
            / self.rows.rdd.getNumPartitions()
        )
        return union_by_name(
            run_concurrently(
                spark, [partial(score_fold, fold) for fold in folds], max_concurrency
            )
        )
