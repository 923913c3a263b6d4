"""Versioned storage for published churn models."""

from dataclasses import dataclass
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import SparkSession

from holdfast import files
from holdfast.operators.churn_model import InputEncoderModel
from holdfast.operators.preprocessing import FeaturePreparerModel


@dataclass(frozen=True)
class ModelStore:
    """Stores each model version's classifier, preprocessing parameters and run metadata in its own subdirectory.

    The run metadata is written last, so a partially written version is never loaded. Existing
    versions are never modified.
    """

    spark: SparkSession
    folder: str

    def path(self, version: int, *parts: str) -> str:
        return files.join(self.folder, f"{version:06d}", *parts)

    def versions(self) -> list[int]:
        """List the complete versions, oldest first."""
        return list(filter(self._is_complete, self._numbers()))

    def publish(self, model: PipelineModel, run_metadata: dict[str, Any]) -> int:
        """Save a model with its training run metadata and return the new version number."""
        version = max(self._numbers(), default=0) + 1
        *preprocessors, classifier = model.stages
        stage_params = [
            {param.name: value for param, value in stage.extractParamMap().items()}
            for stage in preprocessors
        ]
        classifier.save(self.path(version, "trees"))
        files.write_document(
            self.spark, self.path(version, "preparation.json"), stage_params
        )
        files.write_document(self.spark, self.path(version, "run.json"), run_metadata)
        return version

    def load(self, version: int | None = None) -> PipelineModel:
        """Load a version's preprocessing stages and classifier. Defaults to the latest version."""
        version = self.resolve(version)
        preparer_params, encoder_params = files.read_json(
            self.spark, self.path(version, "preparation.json")
        )
        classifier = GBTClassificationModel.load(self.path(version, "trees"))
        return PipelineModel(
            [
                FeaturePreparerModel(**preparer_params),
                InputEncoderModel(**encoder_params),
                classifier,
            ]
        )

    def record(self, version: int | None = None) -> dict[str, Any]:
        """Return the parameters and metrics of a version's training run. Defaults to the latest version."""
        return files.read_json(self.spark, self.path(self.resolve(version), "run.json"))

    def resolve(self, version: int | None = None) -> int:
        """Check that a version is complete and return its number. Defaults to the latest complete version."""
        candidates = reversed(self._numbers()) if version is None else [version]
        resolved_version = next(filter(self._is_complete, candidates), None)
        if resolved_version is None:
            description = "model" if version is None else f"model version {version}"
            raise FileNotFoundError(
                f"No {description} has been published in {self.folder}. Train one first."
            )
        return resolved_version

    def _numbers(self) -> list[int]:
        return sorted(
            int(name)
            for name in files.list_child_names(self.spark, self.folder)
            if name.isdecimal()
        )

    def _is_complete(self, version: int) -> bool:
        return files.exists(self.spark, self.path(version, "run.json"))
