"""Spark ML pipeline stages and scoring utilities for the churn model."""

import logging
from collections.abc import Sequence

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.churn import CHURN_THRESHOLD, churn_decision
from holdfast.functions.numbers import to_number
from holdfast.functions.sql import array, literal, quote
from holdfast.operators.categories import count_categories
from holdfast.operators.frames import (
    derive_without_pushdown,
    break_codegen_stage,
    create_literal_df,
    project,
)
from holdfast.schemas import KEY

log = logging.getLogger(__name__)

# Model version reported with each prediction.
MODEL_VERSION = "v3-pipeline"

PROBABILITY = "churn_probability"
INPUT_VECTOR = "_inputs"
CLASS_PROBABILITIES = "_probabilities"

# Cap the total vocabulary size: it ships to every task with the model, and each value adds a bin per tree node.
MAX_VOCABULARY = 100_000


class InputEncoderModel(
    Model, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Assembles the input columns, by name, into the feature vector for the tree model.

    Strings are encoded as their vocabulary index. Unseen categories share one extra index, and
    missing numeric values are imputed with 0, so every row can be scored.
    """

    vocabularies = Param(
        Params._dummy(), "vocabularies", "the known values of each text input"
    )

    def __init__(
        self,
        inputCols: Sequence[str] = (),
        vocabularies: dict[str, list[str]] | None = None,
    ):
        super().__init__()
        self._set(inputCols=list(inputCols), vocabularies=vocabularies or {})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        input_cols = self.getInputCols()
        vocabularies = self.getOrDefault(self.vocabularies)
        missing_cols = [name for name in input_cols if name not in dataset.columns]
        if missing_cols:
            raise ValueError(
                f"The model needs columns that the data lacks: {', '.join(missing_cols)}"
            )

        feature_exprs = {name: to_number(quote(name), 0) for name in input_cols}
        for name, vocab in vocabularies.items():
            feature_exprs[name] = (
                f"double(coalesce(array_position({literal(vocab)}, string({quote(name)})), 0))"
            )
        vector = array_to_vector(F.expr(array(feature_exprs.values())))
        max_cardinality = max(map(len, vocabularies.values()), default=0) + 1
        metadata = {
            "ml_attr": {"num_attrs": len(input_cols)},
            "widest_category": max_cardinality,
        }
        return break_codegen_stage(dataset).select(
            "*", vector.alias(INPUT_VECTOR, metadata=metadata)
        )


class InputEncoder(
    Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits the vocabularies of an :class:`InputEncoderModel`, assigning each category its own index.

    Categories are indexed by ascending frequency, and the trees treat the index as ordinal. Allowing
    arbitrary category splits at every node would overfit the rare categories.
    Increase ``minRows`` to map rare categories to the same index as unseen ones.
    """

    minRows = Param(
        Params._dummy(),
        "minRows",
        "the rows that a value needs for its own code",
        TypeConverters.toInt,
    )

    def __init__(self, inputCols: Sequence[str] = (), minRows: int = 1):
        super().__init__()
        self._set(inputCols=list(inputCols), minRows=minRows)

    def _fit(self, dataset: DataFrame) -> InputEncoderModel:
        input_cols = self.getInputCols()
        dtypes = dict(dataset.dtypes)
        string_cols = [name for name in input_cols if dtypes.get(name) == "string"]
        vocabularies = {name: [] for name in string_cols}
        if string_cols:
            counts = count_categories(dataset, string_cols).filter(
                f"occurrences >= {self.getOrDefault(self.minRows)}"
            )
            category_rows = counts.orderBy("occurrences", "category").take(
                MAX_VOCABULARY + 1
            )
            if len(category_rows) > MAX_VOCABULARY:
                raise ValueError(
                    f"{string_cols} have over {MAX_VOCABULARY} values. Raise min_rows_per_category."
                )
            for row in category_rows:
                vocabularies[string_cols[row.column_no]].append(row.category)
        return InputEncoderModel(input_cols, vocabularies)


def max_category_cardinality(encoded_df: DataFrame) -> int:
    """Return the highest cardinality of any encoded input, including the index for unseen categories."""
    return encoded_df.schema[INPUT_VECTOR].metadata["widest_category"]


def get_model_inputs(model: PipelineModel) -> list[str]:
    """Return the input column names of a fitted churn model."""
    return model.stages[-2].getInputCols()


def with_probability(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Apply the same preprocessing as in training and add the unrounded ``churn_probability``."""
    scored_df = model.transform(df).withColumn(
        CLASS_PROBABILITIES, vector_to_array(CLASS_PROBABILITIES)
    )
    return derive_without_pushdown(
        scored_df, **{PROBABILITY: f"{CLASS_PROBABILITIES}[1]"}
    ).drop(INPUT_VECTOR, CLASS_PROBABILITIES)


def format_predictions(
    scored_df: DataFrame,
    *passthrough_cols: str,
    threshold: float = CHURN_THRESHOLD,
    version: str = MODEL_VERSION,
) -> DataFrame:
    """Select the passthrough columns, rounded probability, predicted label and model version."""
    return project(
        scored_df,
        *passthrough_cols,
        churn_probability=f"bround({PROBABILITY}, 4)",
        prediction=churn_decision(PROBABILITY, threshold),
        model_version=literal(version),
    )


def check_model_health(
    spark: SparkSession, model: PipelineModel, top: int = 10, key_col: str = KEY
) -> DataFrame:
    """Return the top features by gain-based importance, and warn if the key column is used as a feature."""
    input_cols = get_model_inputs(model)
    if key_col in input_cols:
        log.warning(
            "The model learns from %s, so it memorizes subscribers. Train it without.",
            key_col,
        )
    importances = model.stages[-1].featureImportances.toArray().tolist()
    ranked = sorted(zip(input_cols, importances), key=lambda pair: (-pair[1], pair[0]))[
        :top
    ]
    return create_literal_df(
        spark,
        {
            "importance_rank": "int",
            "feature": "string",
            "importance": "double",
            "key_is_input": "boolean",
        },
        [
            (rank, name, importance, key_col in input_cols)
            for rank, (name, importance) in enumerate(ranked, start=1)
        ],
    )
