"""Document quality scoring with a byte-level convolutional network.

A text's UTF-8 bytes are split into overlapping chunks. Learned filters are convolved over each chunk and
max-pooled over each third of it. The hidden layer takes each filter's maximum response and the fraction of
maxima that occur in all thirds, which captures repetition too long-range for a short filter. The network
outputs log-odds per chunk, and their mean gives the document's probability. All parts of a text are
therefore weighted equally, and the model needs no language-specific tokenizer or vocabulary.
"""

from dataclasses import dataclass, fields, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import files
from holdfast.llm.frames import (
    map_texts,
    texts_of,
    unnest_columns,
    sanitize_utf8,
    nest_columns,
)
from holdfast.operators.frames import project, summarize
from holdfast.operators.sampling import sample_fixed_size
from holdfast.scratch import checkpoint

THRESHOLD = 0.3

CHUNK_BYTES = 128
FILTER_BYTES = 6
# Chunks overlap by more than the filter width, so every filter window fits entirely in some chunk.
_STRIDE = CHUNK_BYTES - 8
_CONV_POSITIONS = CHUNK_BYTES - FILTER_BYTES + 1
_NUM_POOLS = 3
_POOL_SIZE = _CONV_POSITIONS // _NUM_POOLS
# Scale up the repetition feature so that it is learned before the filters memorize the repeated words.
_REPETITION_SCALE = 200
# Pads text shorter than one chunk. This byte never occurs in UTF-8.
_PADDING = b"\xff"
_CHUNK_BATCH_SIZE = 1024


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Training hyperparameters. The first two settings limit the sample size, to 82 MB by default."""

    max_documents: int = 10_000
    # Longer texts are downsampled to this many chunks, evenly spaced from start to end.
    max_chunks: int = 64
    filters: int = 32
    hidden_units: int = 16
    steps: int = 400
    documents_per_step: int = 64
    chunks_per_document: int = 3
    learning_rate: float = 0.01
    seed: int = 42


@dataclass(frozen=True)
class QualityModel:
    # Convolution weights over one-hot bytes, indexed by (position in filter, byte value, filter).
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, documents: list[np.ndarray]) -> np.ndarray:
        """Return one probability per document, given each document as an array of chunks."""
        if not documents:
            return np.zeros(0)
        # Precompute the responses for every byte pair to halve the number of lookups.
        tables = [
            (a[:, None] + b[None, :]).reshape(2**16, -1)
            for a, b in zip(self.filters[::2], self.filters[1::2])
        ]
        chunks = np.concatenate(documents)
        log_odds = np.zeros(len(chunks))
        for start in range(0, len(chunks), _CHUNK_BATCH_SIZE):
            batch = slice(start, start + _CHUNK_BATCH_SIZE)
            activations = self.activations(
                _chunk_features(_max_pool(tables, chunks[batch]))
            )
            log_odds[batch] = activations @ self.output + self.output_bias
        counts = np.array([len(document) for document in documents])
        return _sigmoid(np.add.reduceat(log_odds, np.cumsum(counts) - counts) / counts)

    def activations(self, features: np.ndarray) -> np.ndarray:
        return np.maximum(features @ self.hidden + self.hidden_bias, 0)

    def weights(self) -> dict[str, np.ndarray]:
        return {field.name: getattr(self, field.name) for field in fields(self)}


def save_model(spark: SparkSession, model: QualityModel, path: str) -> None:
    files.write_document(
        spark, path, {name: values.tolist() for name, values in model.weights().items()}
    )


def load_model(spark: SparkSession, path: str) -> QualityModel:
    model = QualityModel(
        **{
            name: np.array(values)
            for name, values in files.read_json(spark, path).items()
        }
    )
    return replace(model, filters=model.filters.astype(np.float32))


def chunk_text(text: str) -> np.ndarray:
    """Split text into overlapping rows of ``CHUNK_BYTES`` bytes. The last row is aligned to the end of the text."""
    data = text.encode().ljust(CHUNK_BYTES, _PADDING)
    last_start = len(data) - CHUNK_BYTES
    chunks = b"".join(
        [
            data[start : start + CHUNK_BYTES]
            for start in (*range(0, last_start, _STRIDE), last_start)
        ]
    )
    return np.frombuffer(chunks, np.uint8).reshape(-1, CHUNK_BYTES)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that a document is high quality, based only on its full text.

    Null text is scored as an empty string, which is one chunk of padding. Identical texts get the same
    score. An existing ``score`` column is overwritten, and empty input returns no rows.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        # Round off floating-point differences in matrix products, which depend on the batch size.
        return pa.array(
            model.probabilities([chunk_text(text) for text in texts_of(texts)]).round(
                10
            )
        )

    return docs.withColumn(
        "score", F.arrow_udf(score_batch, "double")(sanitize_utf8("text"))
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score at least ``threshold``, with their original columns."""
    return unnest_columns(
        score_quality(nest_columns(docs, text="text"), model).filter(
            F.col("score") >= threshold
        )
    )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Train the network on a bounded, deterministic sample of the documents with a ``quality`` label of 0 or 1.

    Other labels and null ids are ignored. Multiple labels for an id are averaged, and if an id has
    multiple texts, only one is used. With no labels or only one class, every text gets the same
    score: the fraction of positive labels, with add-one smoothing.
    """
    doc_labels_df = summarize(
        labels.filter("quality IN (0, 1)"), ["doc_id"], label="avg(quality)"
    )
    doc_labels_df = checkpoint(
        doc_labels_df.join(project(docs, "doc_id").distinct(), "doc_id")
    )
    sampled_labels_df = checkpoint(
        sample_fixed_size(doc_labels_df, config.max_documents, config.seed, "doc_id")
    )

    def sample_chunks(text: str) -> bytes:
        chunks = chunk_text(text)
        indices = np.linspace(0, len(chunks) - 1, min(len(chunks), config.max_chunks))
        return chunks[indices.round().astype(int)].tobytes()

    texts_df = project(docs, "doc_id", "text").join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    chunked_df = texts_df.withColumn(
        "chunks", map_texts(sample_chunks, "binary", "text")
    )
    sample = (
        summarize(chunked_df, ["doc_id", "label"], chunks="min(chunks)")
        .toArrow()
        .sort_by("doc_id")
    )
    documents = [
        np.frombuffer(value.as_buffer(), np.uint8).reshape(-1, CHUNK_BYTES)
        for value in sample["chunks"]
    ]
    return train(documents, sample["label"].to_numpy(), config)


def train(
    documents: list[np.ndarray], labels: np.ndarray, config: QualityTrainingConfig
) -> QualityModel:
    """Minimize the log loss with Adam (Kingma and Ba, 2015) on mini-batches of sampled documents and chunks."""
    rng = np.random.default_rng(config.seed)
    model = QualityModel(
        filters=rng.normal(0, 0.02, (FILTER_BYTES, 256, config.filters)).astype(
            np.float32
        ),
        hidden=rng.normal(0, 0.02, (config.filters + 1, config.hidden_units)),
        hidden_bias=np.zeros(config.hidden_units),
        output=np.zeros(config.hidden_units),
        output_bias=np.zeros(1),
    )
    classes = [np.flatnonzero(labels >= 0.5), np.flatnonzero(labels < 0.5)]
    moments = {
        name: np.zeros((2, *values.shape), values.dtype)
        for name, values in model.weights().items()
    }
    for step in range(1, config.steps + 1 if all(map(len, classes)) else 0):
        batch_idx = np.concatenate(
            [rng.choice(indices, config.documents_per_step // 2) for indices in classes]
        )
        positions = rng.random((len(batch_idx), config.chunks_per_document))
        chunks = np.stack(
            [
                documents[i][(pos * len(documents[i])).astype(int)]
                for i, pos in zip(batch_idx, positions)
            ]
        )
        lr = config.learning_rate * (1 - step / (config.steps + 1))
        for name, gradient in (
            compute_gradients(model, chunks, labels[batch_idx]).weights().items()
        ):
            mean, mean_square = moments[name]
            mean += 0.1 * (gradient - mean)
            mean_square += 0.01 * (gradient**2 - mean_square)
            model.weights()[name] -= (
                lr
                * mean
                / (1 - 0.9**step)
                / (np.sqrt(mean_square / (1 - 0.99**step)) + 1e-4)
            )
    # Batches are class-balanced, so add the prior log-odds to the bias to recalibrate the probabilities.
    return replace(
        model,
        output_bias=model.output_bias
        + np.log((len(classes[0]) + 1) / (len(classes[1]) + 1)),
    )


def compute_gradients(
    model: QualityModel, chunks: np.ndarray, labels: np.ndarray
) -> QualityModel:
    """Return the gradient of the mean log loss. ``chunks`` holds bytes indexed by (document, chunk, position)."""
    num_docs, chunks_per_doc, _ = chunks.shape
    by_position = np.ascontiguousarray(chunks.reshape(-1, CHUNK_BYTES).T)
    responses = model.filters[0].take(by_position[:_CONV_POSITIONS], axis=0)
    for offset in range(1, FILTER_BYTES):
        responses += model.filters[offset].take(
            by_position[offset : offset + _CONV_POSITIONS], axis=0
        )
    pooled = responses.reshape(_NUM_POOLS, _POOL_SIZE, *responses.shape[1:]).max(axis=1)
    features = _chunk_features(pooled)
    activations = model.activations(features)
    log_odds = (
        (activations @ model.output + model.output_bias)
        .reshape(num_docs, chunks_per_doc)
        .mean(axis=1)
    )

    d_logits = np.repeat(_sigmoid(log_odds) - labels, chunks_per_doc) / len(features)
    d_hidden = np.outer(d_logits, model.output) * (activations > 0)
    d_maxima = d_hidden @ model.hidden[:-1].T
    # Max pooling only propagates the gradient to the window with each filter's maximum response.
    max_positions = (responses == pooled.max(axis=0)).argmax(axis=0)
    chunk_idx, filter_idx = np.indices(max_positions.shape)
    d_filters = np.zeros_like(model.filters)
    for offset, table in enumerate(d_filters):
        flat_idx = (
            by_position[max_positions + offset, chunk_idx].astype(int) * table.shape[1]
            + filter_idx
        )
        table += np.bincount(flat_idx.ravel(), d_maxima.ravel(), table.size).reshape(
            table.shape
        )
    return QualityModel(
        d_filters,
        features.T @ d_hidden,
        d_hidden.sum(axis=0),
        activations.T @ d_logits,
        d_logits.sum(keepdims=True),
    )


def _max_pool(tables: list[np.ndarray], chunks: np.ndarray) -> np.ndarray:
    """Return the maximum response per (pool, chunk, filter), iterating by position for cache locality."""
    by_position = np.ascontiguousarray(chunks.T).astype(np.intp)
    byte_pairs = by_position[:-1] << 8 | by_position[1:]
    pooled = np.full(
        (_NUM_POOLS, len(chunks), tables[0].shape[1]), -np.inf, tables[0].dtype
    )
    for position in range(_CONV_POSITIONS):
        responses = tables[0].take(byte_pairs[position], axis=0)
        for pair_idx in range(1, len(tables)):
            responses += tables[pair_idx].take(
                byte_pairs[position + 2 * pair_idx], axis=0
            )
        pool = pooled[position // _POOL_SIZE]
        np.maximum(pool, responses, out=pool)
    return pooled


def _chunk_features(pooled: np.ndarray) -> np.ndarray:
    """Return each chunk's filter maxima and a repetition feature, large only if nearly all recur in every pool."""
    repeated_fraction = (np.ptp(pooled, axis=0) == 0).mean(axis=1)
    return np.column_stack(
        [pooled.max(axis=0), _REPETITION_SCALE * repeated_fraction**4]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
