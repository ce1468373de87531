"""A byte-level convolutional network that predicts the probability that a document is of good quality.

Each text is split into overlapping chunks. Learned filters are convolved over the bytes of each chunk and
max-pooled. The pooled features are aggregated across chunks by mean (how much of the text shows a pattern)
and by maximum (whether any of it does), then fed to a single logistic unit.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from hoopframe.llm.columns import sanitize_text, with_kernel
from hoopframe.llm.flat import flatten_bytes, counts_to_offsets, segment_ids, places
from hoopframe.llm.training import labelled_sample, sigmoid

CHUNK_BYTES = 256
# Chunks overlap by more than the filter width, so every filter window is fully contained in some chunk.
CHUNK_STRIDE = 240
FILTER_WIDTH = 4
# Padding token for texts shorter than one chunk.
PADDING = 256
# Sized so that a batch's activations fit in the CPU cache.
CHUNK_BATCH_SIZE = 16


class ByteConvNet(NamedTuple):
    """Parameters of the byte-level convolutional classifier.

    ``filters[tap, byte, feature]`` is the kernel over one-hot bytes. ``head`` holds the output weights for the
    mean-pooled features, followed by those for the max-pooled features.
    """

    filters: np.ndarray
    filter_bias: np.ndarray
    head: np.ndarray
    head_bias: np.ndarray

    @property
    def is_trained(self) -> bool:
        return bool(self.head.any())

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        chunks, offsets = chunk_texts(texts)
        max_activations = np.concatenate(
            [activations.max(axis=0) for activations in self._activations(chunks)]
        )
        text_features = _pool_features(
            np.maximum(max_activations + self.filter_bias, 0), offsets
        )
        return sigmoid((text_features * self.head).sum(axis=1) + self.head_bias)

    def gradients(self, texts: pa.Array, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each parameter, in field order."""
        chunks, offsets = chunk_texts(texts)
        pooled = [
            (activations.max(axis=0), activations.argmax(axis=0))
            for activations in self._activations(chunks)
        ]
        max_activations, max_positions = map(np.concatenate, zip(*pooled))
        features = np.maximum(max_activations + self.filter_bias, 0)
        text_features = _pool_features(features, offsets)
        grad_logits = (
            sigmoid(text_features @ self.head + self.head_bias) - labels
        ) / len(labels)

        text_indices = segment_ids(offsets)
        n_features = features.shape[1]
        is_max = features == text_features[text_indices, n_features:]
        grad_mean_pool = self.head[:n_features] / np.diff(offsets)[text_indices, None]
        grad_max_pool = (
            self.head[n_features:]
            * is_max
            / np.add.reduceat(is_max, offsets[:-1], dtype=int)[text_indices]
        )
        grad_activations = (
            grad_logits[text_indices, None]
            * (grad_mean_pool + grad_max_pool)
            * (features > 0)
        )
        grad_filters = np.zeros(self.filters.shape)
        for tap in range(FILTER_WIDTH):
            np.add.at(
                grad_filters[tap],
                (
                    np.take_along_axis(chunks, max_positions + tap, 1),
                    np.arange(n_features),
                ),
                grad_activations,
            )
        return [
            grad_filters,
            grad_activations.sum(axis=0),
            grad_logits @ text_features,
            grad_logits.sum(keepdims=True),
        ]

    def _activations(self, chunks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the convolution output for each batch of chunks, indexed by position, chunk and feature."""
        n_positions = CHUNK_BYTES - FILTER_WIDTH + 1
        for batch_start in range(0, len(chunks), CHUNK_BATCH_SIZE):
            tokens = np.ascontiguousarray(
                chunks[batch_start : batch_start + CHUNK_BATCH_SIZE].T, np.intp
            )
            activations = self.filters[0].take(tokens[:n_positions], axis=0)
            for tap in range(1, FILTER_WIDTH):
                activations += self.filters[tap].take(
                    tokens[tap : tap + n_positions], axis=0
                )
            yield activations


def chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of tokens per chunk and each text's row offsets. The last chunk is aligned to its text's end."""
    data, offsets = flatten_bytes(texts)
    lengths = np.diff(offsets)
    last_start = np.maximum(lengths - CHUNK_BYTES, 0)
    counts = -(-last_start // CHUNK_STRIDE) + 1
    text_indices = segment_ids(counts_to_offsets(counts))
    starts = offsets[text_indices] + np.minimum(
        places(counts) * CHUNK_STRIDE, last_start[text_indices]
    )
    windows = sliding_window_view(
        np.frombuffer(data + bytes(CHUNK_BYTES), np.uint8), CHUNK_BYTES
    )
    chunks = windows[starts].astype(np.uint16)
    chunks[np.arange(CHUNK_BYTES) >= lengths[text_indices, None]] = PADDING
    return chunks, counts_to_offsets(counts)


def _pool_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    means = (
        np.add.reduceat(features, offsets[:-1], dtype=float) / np.diff(offsets)[:, None]
    )
    return np.hstack([means, np.maximum.reduceat(features, offsets[:-1])])


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8_000,
    max_bytes: int = 32 << 20,
    n_filters: int = 32,
    steps: int = 400,
    batch_size: int = 24,
    learning_rate: float = 0.03,
    seed: int = 0,
) -> ByteConvNet:
    """Fit the network with Adam. ``labels`` has ``doc_id`` and ``label``, which is 1 for good quality.

    Training uses a sample of full texts, limited by ``max_rows`` and ``max_bytes``; see ``labelled_sample``.
    Both classes are weighted equally. If either has no labelled document, the model scores everything 0.5.
    """
    texts, targets = labelled_sample(docs, labels, max_rows, max_bytes)
    rng = np.random.default_rng(seed)
    filters = rng.normal(0, 0.1, (FILTER_WIDTH, PADDING + 1, n_filters)).astype(
        np.float32
    )
    model = ByteConvNet(
        filters, np.zeros(n_filters), np.zeros(2 * n_filters), np.zeros(1)
    )
    if not len(texts):
        return model
    sample_weights = 1 / np.bincount(targets)[targets]
    batches = rng.choice(
        len(texts), (steps, batch_size), p=sample_weights / sample_weights.sum()
    )
    first_moments, second_moments = (
        [np.zeros(param.shape) for param in model] for _ in range(2)
    )
    for step, batch in enumerate(batches, start=1):
        current_lr = learning_rate * min(1, 2 * (steps + 1 - step) / steps)
        gradients = model.gradients(texts.take(batch), targets[batch])
        for param, gradient, first_moment, second_moment in zip(
            model, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= (
                current_lr
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
            )
    return model


def score_quality(docs: DataFrame, model: ByteConvNet) -> DataFrame:
    """Add ``quality_score``, from 0 to 1, computed from the full ``text`` and no other column.

    A null text is scored as an empty string, which is one chunk of padding. Rows are scored independently without
    a shuffle, so duplicate rows are preserved and empty input produces empty output.
    Each text is loaded in full and must fit in a task's memory.
    """
    return with_kernel(
        docs,
        sanitize_text(),
        lambda texts: [model.probabilities(texts)],
        "quality_score double",
    )
