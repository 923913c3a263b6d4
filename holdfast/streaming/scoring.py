"""Score requests as they arrive, and log every prediction exactly once."""

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from holdfast import files
from holdfast.functions.sql import quote_all
from holdfast.operators import prediction_log
from holdfast.operators.churn_model import (
    PROBABILITY,
    format_predictions,
    with_probability,
)
from holdfast.operators.frames import derive, project
from holdfast.operators.requests import BODY_COLUMN, IS_ACCEPTED, validate_requests
from holdfast.schemas import KEY, REQUEST_FIELDS
from holdfast.sources.model_store import ModelStore
from holdfast.streaming.runner import pin_settings, read_pinned_settings, start

OUTCOMES = "outcomes"
PREDICTION_LOG = "prediction_log"
REJECTED = "rejected"


def score_requests(requests: DataFrame, model: PipelineModel) -> DataFrame:
    """Validate and score requests. Return each body and its errors, plus the normalized ``input`` and probability if accepted."""
    validated_df = derive(
        validate_requests(requests), input=f"struct({quote_all(REQUEST_FIELDS)})"
    )
    return project(
        with_probability(validated_df, model),
        "request_id",
        "received_at",
        BODY_COLUMN,
        "errors",
        **{name: f"IF({IS_ACCEPTED}, {name}, NULL)" for name in ("input", PROBABILITY)},
    )


def select_responses(outcomes: DataFrame) -> DataFrame:
    """Return the response for each accepted request."""
    return format_predictions(
        derive(outcomes.filter(IS_ACCEPTED), **{KEY: f"input.{KEY}"}), "request_id", KEY
    )


class ScoringStream(NamedTuple):
    """A scoring job's streaming queries: scoring, the prediction log and rejected requests."""

    queries: list[StreamingQuery]
    outcomes: DataFrame
    folder: str

    def wait(self) -> None:
        """Wait for all queries to terminate. If one fails, stop the others."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                continue
        finally:
            for query in self.queries:
                query.stop()

    def result(self) -> DataFrame:
        """Wait for all queries to terminate and return the responses."""
        self.wait()
        reader = self.outcomes.sparkSession.read.schema(self.outcomes.schema)
        return select_responses(reader.parquet(files.join(self.folder, OUTCOMES)))


def start_scoring(
    requests: DataFrame,
    model_store_path: str,
    folder: str,
    interval: float | None = None,
    version: int | None = None,
) -> ScoringStream:
    """Validate and score a stream of requests with a published model. Raise if none is available.

    Each request is parsed and scored once, then written to the ``outcomes`` table. Downstream queries
    stream that table to the JSON Lines directories ``prediction_log`` and ``rejected``. All three are
    Spark file sinks, whose commit logs guarantee exactly-once output, including for streaming readers.

    The first run pins the model ``version``, which defaults to the latest. Restarts reuse it, so
    identical requests always get the same score. Use a new ``folder`` for a new model.
    """
    spark = requests.sparkSession
    store = ModelStore(spark, model_store_path)
    version = store.resolve(
        version or read_pinned_settings(spark, folder).get("version")
    )
    pin_settings(spark, folder, models=files.join(model_store_path), version=version)
    outcomes = score_requests(requests, store.load(version))

    def start_sink(df: DataFrame, file_format: str, name: str) -> StreamingQuery:
        writer = df.writeStream.format(file_format).option(
            "path", files.join(folder, name)
        )
        return start(writer, files.join(folder, "checkpoint", name), interval)

    scoring_query = start_sink(outcomes, "parquet", OUTCOMES)
    if interval is None:
        scoring_query.awaitTermination()
    stored_outcomes = spark.readStream.schema(outcomes.schema).parquet(
        files.join(folder, OUTCOMES)
    )
    lines = prediction_log.to_log_lines(
        stored_outcomes.filter(IS_ACCEPTED), "received_at", "input", PROBABILITY
    )
    rejected_df = stored_outcomes.filter(f"NOT {IS_ACCEPTED}").drop(
        "input", PROBABILITY
    )
    downstream_queries = [
        start_sink(lines, "text", PREDICTION_LOG),
        start_sink(rejected_df, "json", REJECTED),
    ]
    return ScoringStream([scoring_query, *downstream_queries], outcomes, folder)
