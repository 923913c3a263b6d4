"""Run the pipeline from raw CSV files to a published model in resumable stages."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Observation, SparkSession

from holdfast import files
from holdfast.jobs.features import validate_features, write_features
from holdfast.jobs.ingest import ingest
from holdfast.jobs.models import train
from holdfast.operators.features import event_totals
from holdfast.operators.training import TrainingSettings
from holdfast.operators.validation import FEATURE_RULES
from holdfast.schemas import DEFAULT_SNAPSHOT, SOURCE_TABLES
from holdfast.session import run_concurrently
from holdfast.sources.model_store import ModelStore
from holdfast.sources.tables import (
    read_histories,
    read_output_table,
    table_path,
    write_table,
)

log = logging.getLogger(__name__)

STAGES = ("ingest", "features", "validate", "train")


class StageResult(NamedTuple):
    """The result of a pipeline stage. ``status`` is done, skipped, failed or blocked.

    ``row_count`` is set only for done and failed stages, and counts ingested, feature, invalid or training rows.
    """

    stage: str
    status: str
    row_count: int | None = None


class _Outcome(NamedTuple):
    row_count: int
    output: str
    succeeded: bool = True


class _Step(NamedTuple):
    name: str
    inputs: Sequence[str]
    settings: Any
    run: Callable[[], _Outcome]


@dataclass(frozen=True)
class Workspace:
    """A working directory for the pipeline's intermediate tables and step checkpoints.

    A step is checkpointed only after it succeeds, with fingerprints of its input and output files.
    It is skipped while those fingerprints and its settings are unchanged, so a missing or partial output
    triggers a rerun. Each source is ingested in a separate step. With ``by_day``, the event tables
    are partitioned by date, so the feature build can prune partitions after the snapshot.
    Event aggregation is also a separate step, so a new cohort or member file does not rescan the events.
    """

    spark: SparkSession
    folder: str
    sources: Mapping[str, str]
    snapshot: date = DEFAULT_SNAPSHOT
    training: TrainingSettings = TrainingSettings()
    by_day: bool = False

    @property
    def tables(self) -> str:
        return files.join(self.folder, "tables")

    @property
    def totals(self) -> str:
        return files.join(self.folder, "event_totals.parquet")

    @property
    def features(self) -> str:
        return files.join(self.folder, "features.parquet")

    @property
    def validation(self) -> str:
        return files.join(self.folder, "validation")

    @property
    def models(self) -> str:
        return files.join(self.folder, "models")

    def run(self, stage: str = STAGES[-1]) -> list[StageResult]:
        """Run the pipeline through ``stage``, skipping up-to-date stages. A failure blocks downstream stages."""
        results = []
        for name in STAGES[: STAGES.index(stage) + 1]:
            is_blocked = any(result.status == "failed" for result in results)
            results.append(
                StageResult(name, "blocked") if is_blocked else self._run_stage(name)
            )
            log.info("Stage %s: %s", name, results[-1].status)
        return results

    def _steps(self, stage: str) -> list[_Step]:
        table_paths = [table_path(self.tables, name) for name in SOURCE_TABLES]
        return {
            "ingest": [
                _Step(
                    f"ingest_{name}",
                    [self.sources[name]],
                    [schema, self.by_day],
                    partial(self._ingest, name),
                )
                for name, schema in SOURCE_TABLES.items()
            ],
            "features": [
                _Step(
                    "features",
                    table_paths,
                    self.snapshot.isoformat(),
                    self._build_features,
                )
            ],
            "validate": [
                _Step("validate", [self.features], FEATURE_RULES, self._validate)
            ],
            "train": [
                _Step("train", [self.features], asdict(self.training), self._train)
            ],
        }[stage]

    def _run_stage(self, stage: str) -> StageResult:
        step_results = run_concurrently(
            self.spark, [partial(self._run_step, step) for step in self._steps(stage)]
        )
        if not any(has_run for has_run, _ in step_results):
            return StageResult(stage, "skipped")
        status = (
            "done"
            if all(outcome.succeeded for _, outcome in step_results)
            else "failed"
        )
        return StageResult(
            stage, status, sum(outcome.row_count for _, outcome in step_results)
        )

    def _run_step(self, step: _Step) -> tuple[bool, _Outcome]:
        """Run the step unless it is up to date. Return whether it ran, and its new or cached outcome."""
        checkpoint_path = files.join(self.folder, "finished", f"{step.name}.json")
        fingerprint = partial(files.fingerprint, self.spark)
        input_fingerprint = fingerprint(step.inputs, step.settings)
        if files.exists(self.spark, checkpoint_path):
            checkpoint = files.read_json(self.spark, checkpoint_path)
            cached_outcome = _Outcome(**checkpoint["outcome"])
            if (checkpoint["inputs"], checkpoint["output"]) == (
                input_fingerprint,
                fingerprint([cached_outcome.output]),
            ):
                return False, cached_outcome
        outcome = step.run()
        if outcome.succeeded:
            checkpoint = {
                "inputs": input_fingerprint,
                "output": fingerprint([outcome.output]),
                "outcome": outcome._asdict(),
            }
            files.write_document(self.spark, checkpoint_path, checkpoint)
        return True, outcome

    def _ingest(self, name: str) -> _Outcome:
        observation = Observation()
        ingest(
            self.spark,
            {name: self.sources[name]},
            self.tables,
            by_day=self.by_day,
            written={name: observation},
        )
        return _Outcome(observation.get["rows"], table_path(self.tables, name))

    def _total_events(self) -> _Outcome:
        write_table(
            event_totals(read_histories(self.spark, self.tables), self.snapshot),
            self.totals,
        )
        return _Outcome(0, self.totals)

    def _build_features(self) -> _Outcome:
        event_paths = [
            table_path(self.tables, name) for name in ("billing_events", "user_logs")
        ]
        self._run_step(
            _Step(
                "event_totals",
                event_paths,
                self.snapshot.isoformat(),
                self._total_events,
            )
        )
        totals_df = read_output_table(self.spark, self.totals)
        observation = Observation()
        write_features(
            self.spark,
            self.tables,
            self.features,
            self.snapshot,
            totals_df,
            observation,
        )
        return _Outcome(observation.get["rows"], self.features)

    def _validate(self) -> _Outcome:
        result = validate_features(self.spark, self.features, self.validation)
        return _Outcome(result.broken_rows, self.validation, succeeded=result.passed())

    def _train(self) -> _Outcome:
        version = train(self.spark, self.features, self.models, self.training)
        store = ModelStore(self.spark, self.models)
        return _Outcome(store.record(version)["input_rows"], store.path(version))
