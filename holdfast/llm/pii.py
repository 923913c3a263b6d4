"""Personal data found by weak supervision (Ratner et al., NeurIPS 2016), with no labelled examples.

Patterns propose spans, and regex, gazetteer and context labelers vote on them. From how the labelers
agree across the whole corpus, expectation-maximization estimates how reliable each one is. The
weighted votes are then the soft labels of a logistic regression, which decides on each span.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from holdfast.llm.frames import map_texts, unnest_columns, nest_columns
from holdfast.llm.pii_labelers import LABELERS, describe
from holdfast.llm.pii_patterns import find_candidates
from holdfast.operators.frames import derive, summarize
from holdfast.operators.sampling import sample_fixed_size
from holdfast.scratch import checkpoint

MAX_EXAMPLES = 100_000

_CANDIDATE_FEATURES_SCHEMA = (
    "array<struct<votes: array<tinyint>, features: array<string>>>"
)
_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, is_base: boolean, probability: double>>"

# Before any evidence, a labeler counts as right in 8 of 10 votes. It always stays better than chance.
_PRIOR_RIGHT, _PRIOR_VOTES = 8, 10
_RELIABILITY_RANGE = (0.6, 0.99)
_MAX_EM_STEPS = 1000
_GRADIENT_STEPS = 300
_REG_PARAM = 0.1


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    is_base: bool
    probability: float


@dataclass(frozen=True)
class SpanModel:
    """The estimated share of right votes of each labeler, and the classifier's weight for each feature."""

    reliabilities: Mapping[str, float]
    weights: Mapping[str, float]
    threshold: float = 0.5

    def spans(self, text: str) -> list[Span]:
        found = []
        for candidate in find_candidates(text):
            _, features = describe(text, candidate)
            probability = 0.5 + 0.5 * math.tanh(
                sum(self.weights.get(feature, 0.0) for feature in features) / 2
            )
            if candidate.is_base or probability > self.threshold:
                found.append(Span(*candidate, probability))
        return found

    def redacted(self, text: str) -> str | None:
        """The text with its spans replaced, or None if it has none."""
        parts, done = [], 0
        for span in self.spans(text):
            if span.start >= done:
                parts += [text[done : span.start], f"[{span.kind.upper()}]"]
            done = max(done, span.end)
        return "".join([*parts, text[done:]]) if parts else None


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start``, ``end``, ``is_base`` and ``probability`` of each in the whole text.

    Well-formed emails, IPv4 addresses, card numbers and international phone numbers are the base
    spans, which stay whatever the classifier says. It adds names, street addresses, birth dates,
    national and bank numbers, secrets, and other ways to write the base kinds. Spans are ordered by
    start, then by kind, and may overlap. A null or empty text has none. Rows are independent.
    Earlier ``spans`` are replaced, and no documents give no rows.
    """
    return docs.withColumn("spans", map_texts(model.spans, _SPANS_SCHEMA, "text"))


def redact_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each span of :func:`find_personal_data` in ``text`` by its kind, such as ``[EMAIL]``.

    Overlapping spans become one, named after the first. ``n_chars``, if there is such a column,
    follows a changed text. All rows stay, and those without spans, null texts included, are untouched.
    """
    rows = nest_columns(docs, text="text").withColumn(
        "redacted", map_texts(model.redacted, "string", "text")
    )
    changes = {
        "text": "coalesce(redacted, row.text)",
        "n_chars": "coalesce(char_length(redacted), row.n_chars)",
    }
    changes = {
        name: change
        for name, change in changes.items()
        if name in map(str.lower, docs.columns)
    }
    return unnest_columns(rows, **changes).to(docs.schema.toNullable())


def fit_span_model(docs: DataFrame, max_examples: int = MAX_EXAMPLES) -> SpanModel:
    """Estimate the labelers' reliabilities and train the span classifier, in one pass over the texts.

    The reliabilities come from the votes on all candidates, of which there are at most 3 ** 9
    patterns. The classifier learns from at most ``max_examples`` distinct examples, drawn by hash.
    Without any example, the model finds the base spans alone.
    """

    def described(text: str) -> list[tuple[list[int], list[str]]]:
        return [describe(text, candidate) for candidate in find_candidates(text)]

    candidates = docs.select(
        map_texts(described, _CANDIDATE_FEATURES_SCHEMA, "text").alias("all")
    ).selectExpr("inline_outer(`all`)")
    voted = candidates.filter("exists(votes, vote -> vote != 0)")
    examples = checkpoint(summarize(voted, ["votes", "features"], spans="count(*)"))

    patterns = sorted(summarize(examples, ["votes"], spans="sum(spans)").collect())
    votes = np.array([pattern.votes for pattern in patterns]).reshape(-1, len(LABELERS))
    reliabilities = estimate_reliabilities(
        votes, np.array([pattern.spans for pattern in patterns])
    )

    drawn = checkpoint(sample_fixed_size(examples, max_examples, key="features"))
    sample = derive(drawn, place="xxhash64(features)").toArrow().sort_by("place")
    labels = soft_labels(
        pc.list_flatten(sample["votes"]).to_numpy().reshape(-1, len(LABELERS)),
        reliabilities,
    )
    # Copies of one passage add little to what the first one teaches.
    weights = _logistic_regression(
        sample["features"].combine_chunks(),
        labels,
        1 + np.log(sample["spans"].to_numpy()),
    )
    return SpanModel(
        {
            labeler.__name__: float(each)
            for labeler, each in zip(LABELERS, reliabilities)
        },
        weights,
    )


def soft_labels(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """The probability of personal data behind each row of votes, if labelers err independently."""
    return 0.5 + 0.5 * np.tanh(votes @ np.log(reliabilities / (1 - reliabilities)) / 2)


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each labeler's share of right votes, by expectation-maximization over vote patterns (Dawid and Skene, 1979)."""
    reliabilities = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    for _ in range(_MAX_EM_STEPS):
        labels = soft_labels(votes, reliabilities)
        right = (counts * labels) @ (votes > 0) + (counts * (1 - labels)) @ (votes < 0)
        earlier = reliabilities
        reliabilities = (
            (right + _PRIOR_RIGHT) / (counts @ (votes != 0) + _PRIOR_VOTES)
        ).clip(*_RELIABILITY_RANGE)
        if np.abs(reliabilities - earlier).max() < 1e-7:
            break
    return reliabilities


def _logistic_regression(
    features: pa.ListArray, labels: np.ndarray, emphasis: np.ndarray
) -> dict[str, float]:
    """Minimize the penalized log loss with AdaGrad, whose steps suit rare and frequent features alike."""
    encoded = features.flatten().dictionary_encode()
    rows = features.value_parent_indices().to_numpy()
    columns = encoded.indices.to_numpy()
    weights, squares = np.zeros((2, len(encoded.dictionary)))
    for _ in range(_GRADIENT_STEPS):
        errors = emphasis * (
            0.5
            + 0.5 * np.tanh(np.bincount(rows, weights[columns], len(labels)) / 2)
            - labels
        )
        gradient = (
            np.bincount(columns, errors[rows], len(weights)) + _REG_PARAM * weights
        )
        squares += gradient**2
        weights -= 0.5 * gradient / np.sqrt(squares + 1)
    return dict(zip(encoded.dictionary.to_pylist(), weights.tolist()))
