"""A byte-level text quality classifier, implemented as a small convolutional network in numpy.

Each text is split into overlapping chunks. Every chunk passes through a 1D convolution, global
max pooling and a hidden layer. The hidden activations are averaged over the text's chunks, and a
sigmoid output unit maps the average to a probability.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, xxhash64

from placebook.llm.arrays import (
    get_bytes_and_offsets,
    ragged_indices,
    lengths_to_offsets,
    text_slices,
)
from placebook.llm.rows import text_or_empty

CHUNK_BYTES = 128
FILTER_BYTES = 4

# Chunks overlap just enough that every window of FILTER_BYTES bytes falls entirely within a chunk.
_STRIDE = CHUNK_BYTES - FILTER_BYTES + 1
# Pad short texts with a byte that never occurs in valid UTF-8.
_PADDING = 0xFF
_CHUNKS_PER_BATCH = 16
_UNTRAINED_SCORE = 0.9


@dataclass(frozen=True)
class TrainingConfig:
    """Network dimensions and training hyperparameters.

    Training uses at most `max_documents` labelled documents and does not truncate their text.
    """

    max_documents: int = 8000
    filters: int = 32
    hidden_units: int = 16
    steps: int = 500
    batch_size: int = 32
    learning_rate: float = 0.02
    seed: int = 0


class QualityNetwork(NamedTuple):
    """Model parameters. `filters[i, b]` holds each filter's weight for byte b at kernel offset i."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def train_classifier(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityNetwork:
    """Train a classifier on the `text` of documents whose `quality` in `labels` is 0 or 1.

    Documents are sampled by a hash of `doc_id`, so the model is independent of input partitioning.
    Null ids, null labels and extra columns are ignored. Duplicate ids are resolved by taking the
    minimum label and a single text. With no training examples, every text scores 0.9.
    """
    sampled_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64(lit(config.seed), "doc_id"))
        .limit(config.max_documents)
    )
    sample = (
        documents.select("doc_id", text_or_empty())
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .toArrow()
        .sort_by("doc_id")
    )
    chunks, chunk_counts = split_into_chunks(sample["text"].combine_chunks())
    return fit(chunks, chunk_counts, sample["label"].to_numpy(), config)


def quality_score(text: Column, network: QualityNetwork) -> Column:
    """Return the probability that a text is high quality, based solely on its full byte content.

    Null is scored as the empty string, which is a single chunk of padding. Identical texts get
    identical scores, and empty input produces no scores.
    """

    def score(texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for span in text_slices(texts, per_row=CHUNK_BYTES):
            chunks, chunk_counts = split_into_chunks(texts[span])
            scores[span] = _forward_head(
                network, _max_pool(network, chunks), chunk_counts
            )[-1]
        return pa.array(scores)

    return arrow_udf(score, "double")(text)


def split_into_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of evenly spaced chunks covering each text, and the chunk count per text."""
    data, offsets = get_bytes_and_offsets(texts)
    lengths = np.diff(offsets)
    last_starts = np.maximum(lengths - CHUNK_BYTES, 0)
    chunk_counts = 1 + (last_starts + _STRIDE - 1) // _STRIDE
    rows, chunk_indices = ragged_indices(chunk_counts)
    starts = offsets[rows] + last_starts[rows] * chunk_indices // np.maximum(
        chunk_counts[rows] - 1, 1
    )
    padded = np.concatenate([data, np.zeros(CHUNK_BYTES, np.uint8)])
    chunks = np.lib.stride_tricks.sliding_window_view(padded, CHUNK_BYTES)[starts]
    short_indices = np.flatnonzero(lengths[rows] < CHUNK_BYTES)
    is_text = np.arange(CHUNK_BYTES) < lengths[rows[short_indices], None]
    chunks[short_indices] = np.where(is_text, chunks[short_indices], _PADDING)
    return chunks, chunk_counts


def fit(
    chunks: np.ndarray,
    chunk_counts: np.ndarray,
    labels: np.ndarray,
    config: TrainingConfig,
) -> QualityNetwork:
    """Minimise the cross-entropy loss using Adam with linear learning rate decay."""
    rng = np.random.default_rng(config.seed)
    initial_params = (
        rng.normal(0, 0.1, (FILTER_BYTES, 256, config.filters)),
        rng.normal(0, config.filters**-0.5, (config.filters, config.hidden_units)),
        np.zeros(config.hidden_units),
        np.zeros(config.hidden_units),
        np.array([math.log(_UNTRAINED_SCORE / (1 - _UNTRAINED_SCORE))]),
    )
    network = QualityNetwork(*(param.astype(np.float32) for param in initial_params))
    if not len(labels):
        return network

    # Centre the max-pooled activations: they start well above 0 and would saturate the hidden units.
    pooled_mean = _max_pool(network, chunks[rng.integers(len(chunks), size=1024)]).mean(
        axis=0
    )
    network.filters[0] -= pooled_mean

    chunk_offsets = lengths_to_offsets(chunk_counts)
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in network]
    for step in range(1, config.steps + 1):
        batch = rng.integers(len(labels), size=config.batch_size)
        rows, chunk_indices = ragged_indices(chunk_counts[batch])
        batch_chunks = chunks[chunk_offsets[batch][rows] + chunk_indices]
        grads = compute_gradients(
            network, batch_chunks, chunk_counts[batch], labels[batch]
        )
        learning_rate = config.learning_rate * (1 - (step - 1) / config.steps)
        learning_rate *= math.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        for param, grad, (first_moment, second_moment) in zip(network, grads, moments):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
    return network


def compute_gradients(
    network: QualityNetwork,
    chunks: np.ndarray,
    chunk_counts: np.ndarray,
    labels: np.ndarray,
) -> QualityNetwork:
    """Compute the gradient of the mean cross-entropy loss with respect to each parameter."""
    pooled, max_indices = map(
        np.concatenate,
        zip(
            *(_max_pool_with_indices(network, batch) for batch in _batch_chunks(chunks))
        ),
    )
    hidden, hidden_mean, probabilities = _forward_head(network, pooled, chunk_counts)

    grad_logits = (probabilities - labels) / len(labels)
    grad_hidden = np.outer(
        (grad_logits / chunk_counts).repeat(chunk_counts), network.output
    ) * (1 - hidden**2)
    grad_pooled = grad_hidden @ network.hidden.T
    # Gradients flow only through the window selected by max pooling.
    grad_filters = np.zeros(network.filters.shape)
    for offset, grad in enumerate(grad_filters):
        selected_bytes = np.take_along_axis(chunks, max_indices + offset, axis=1)
        flat_indices = selected_bytes.astype(np.intp) * pooled.shape[1] + np.arange(
            pooled.shape[1]
        )
        grad.flat = np.bincount(flat_indices.ravel(), grad_pooled.ravel(), grad.size)
    return QualityNetwork(
        grad_filters,
        pooled.T @ grad_hidden,
        grad_hidden.sum(axis=0),
        grad_logits @ hidden_mean,
        grad_logits.sum(keepdims=True),
    )


def _compute_activations(network: QualityNetwork, chunks: np.ndarray) -> np.ndarray:
    """Return the convolution activations, with shape (positions, chunks, filters)."""
    bytes_by_position = np.ascontiguousarray(chunks.T, np.intp)
    activations = network.filters[0].take(bytes_by_position[:_STRIDE], axis=0)
    for offset in range(1, FILTER_BYTES):
        activations += network.filters[offset].take(
            bytes_by_position[offset : offset + _STRIDE], axis=0
        )
    return activations


def _max_pool(network: QualityNetwork, chunks: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            _compute_activations(network, batch).max(axis=0)
            for batch in _batch_chunks(chunks)
        ]
    )


def _max_pool_with_indices(
    network: QualityNetwork, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each filter's maximum activation per chunk and the index of its first occurrence."""
    activations = _compute_activations(network, chunks)
    pooled = activations.max(axis=0)
    distance_from_end = np.arange(_STRIDE, 0, -1, np.uint8)[:, None, None]
    return pooled, _STRIDE - ((activations == pooled) * distance_from_end).max(
        axis=0
    ).astype(np.intp)


def _batch_chunks(chunks: np.ndarray) -> list[np.ndarray]:
    """Split chunks into small batches, since activations need over 100x the memory of the input."""
    return np.split(chunks, range(_CHUNKS_PER_BATCH, len(chunks), _CHUNKS_PER_BATCH))


def _forward_head(
    network: QualityNetwork, pooled: np.ndarray, chunk_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hidden activations per chunk, their mean per text, and each text's probability."""
    # Unlike matmul, einsum rounds a row the same way regardless of its position in the batch.
    hidden = np.tanh(
        np.einsum("cf,fh->ch", pooled, network.hidden) + network.hidden_bias
    )
    hidden_mean = (
        np.add.reduceat(hidden, lengths_to_offsets(chunk_counts)[:-1], dtype=float)
        / chunk_counts[:, None]
    )
    logits = (hidden_mean * network.output).sum(axis=1) + network.output_bias
    return hidden, hidden_mean, (1 + np.tanh(logits / 2)) / 2
