"""Toxicity classifier: logistic regression over hashed word n-grams and skip-grams, trained with FTRL-proximal.

Each feature has its own learning rate, so rare insults are learned as fast as common words, and the L1
penalty leaves most weights at exactly zero (McMahan et al., "Ad click prediction: a view from the
trenches", 2013). Only nonzero weights are sent to the executors.

During training, each feature is scaled by its log-count ratio between the two classes (Wang and Manning, "Baselines
and bigrams", 2012). This keeps the model from attributing a long text's toxicity to its many non-toxic words.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hoopframe.llm.columns import sanitize_text, with_kernel
from hoopframe.llm.flat import (
    GOLDEN,
    NOT_ALPHANUMERIC,
    find_words,
    flatten_bytes,
    mix64,
    segment_ids,
    iter_slices,
    span_hashes,
)
from hoopframe.llm.training import labelled_sample, sigmoid

HASH_BITS = 22
# Distances between paired words: 1 produces bigrams, while 2 and 3 produce skip-grams.
PAIR_DISTANCES = (1, 2, 3)
# Byte lengths of the word prefixes used as stem features, so that inflected forms of an insult share weights.
STEM_BYTES = range(4, 9)
# Additive smoothing for both class counts, so that a rare feature cannot appear predictive by chance.
PRIOR_COUNT = 10
OTHER_SEPARATORS = r"[^\x00-\x7F\pL\pM\pN\p{So}]"


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse logistic regression model storing only features with nonzero weights, at most ``2 ** HASH_BITS``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        text_ids, feature_ids = hashed_features(texts)
        has_weight = self._has_weight[feature_ids]
        text_ids, feature_ids = _deduplicate_features(
            text_ids[has_weight], feature_ids[has_weight]
        )
        weights = self.weights[np.searchsorted(self.features, feature_ids)]
        return sigmoid(self.bias + np.bincount(text_ids, weights, len(texts)))

    @cached_property
    def _has_weight(self) -> np.ndarray:
        mask = np.zeros(1 << HASH_BITS, bool)
        mask[self.features] = True
        return mask


def hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hashed feature index of every lowercased word, stem and word pair."""
    data, offsets = flatten_bytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), OTHER_SEPARATORS, " ")
    )
    words = find_words(data, offsets, NOT_ALPHANUMERIC)
    hashes = span_hashes(data, words.starts, words.ends)
    text_ids = segment_ids(words.offsets)
    feature_groups = [(text_ids, hashes)]
    for stem_length in STEM_BYTES:
        long_enough = words.ends - words.starts >= stem_length
        starts = words.starts[long_enough]
        feature_groups.append(
            (
                text_ids[long_enough],
                mix64(span_hashes(data, starts, starts + stem_length)),
            )
        )
    for distance in PAIR_DISTANCES:
        same_text = text_ids[distance:] == text_ids[:-distance]
        pair_hashes = mix64(
            hashes[:-distance] * GOLDEN + hashes[distance:] + (distance > 1)
        )
        feature_groups.append((text_ids[distance:][same_text], pair_hashes[same_text]))
    text_ids, hashes = map(np.concatenate, zip(*feature_groups))
    return text_ids, (hashes >> (64 - HASH_BITS)).view(np.int64)


def _deduplicate_features(
    text_ids: np.ndarray, feature_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate features within each text so that a long, otherwise non-toxic text cannot dilute one insult."""
    pairs = np.sort(text_ids << HASH_BITS | feature_ids)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> HASH_BITS, pairs & ((1 << HASH_BITS) - 1)


def _log_count_ratios(examples: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Return each feature's absolute log-count ratio between the two classes, normalized for class size."""
    counts = np.zeros((2, 1 << HASH_BITS), np.float32)
    for features, label in zip(examples, labels):
        counts[label, features] += 1
    totals = counts.sum(axis=1, keepdims=True) + 1
    non_toxic, toxic = counts * (totals.sum() / totals) + PRIOR_COUNT
    return np.abs(np.log(toxic / non_toxic))


def fit_ftrl(
    examples: list[np.ndarray],
    labels: np.ndarray,
    epochs: int,
    alpha: float,
    beta: float,
    l1: float,
    l2: float,
) -> ToxicityModel:
    """Fit a model with FTRL-proximal. Each example is an array of distinct feature indices.

    The penalties grow by ``l1`` and ``l2`` per epoch so that additional epochs do not weaken regularization.
    The bias is a separate, unregularized coordinate.
    """
    scales = _log_count_ratios(examples, labels)
    linear_acc, sq_grad_acc = np.zeros((2, 1 << HASH_BITS), np.float32)
    bias = bias_sq_grad = 0.0

    def compute_weights(
        linear: np.ndarray, sq_grad: np.ndarray, n_epochs: float
    ) -> np.ndarray:
        thresholded = np.clip(linear, -l1 * n_epochs, l1 * n_epochs) - linear
        return thresholded / ((beta + np.sqrt(sq_grad)) / alpha + l2 * n_epochs)

    rng = np.random.default_rng(0)
    for epoch in range(1, epochs + 1):
        for example_idx in rng.permutation(len(examples)):
            features = examples[example_idx].astype(np.intp)
            linear, sq_grad, values = (
                linear_acc[features],
                sq_grad_acc[features],
                scales[features],
            )
            weights = compute_weights(linear, sq_grad, epoch)
            error = float(
                sigmoid(bias + (weights * values).sum()) - labels[example_idx]
            )
            gradient = error * values
            new_sq_grad = sq_grad + gradient**2
            linear_acc[features] = (
                linear
                + gradient
                - (np.sqrt(new_sq_grad) - np.sqrt(sq_grad)) / alpha * weights
            )
            sq_grad_acc[features] = new_sq_grad
            bias_sq_grad += error**2
            bias -= alpha * error / (beta + bias_sq_grad**0.5)
    nonzero = np.flatnonzero(np.abs(linear_acc) > l1 * epochs)
    return ToxicityModel(
        nonzero,
        compute_weights(linear_acc[nonzero], sq_grad_acc[nonzero], epochs)
        * scales[nonzero],
        bias,
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8_000,
    max_bytes: int = 24 << 20,
    epochs: int = 10,
    alpha: float = 1.0,
    beta: float = 1.0,
    l1: float = 1.0,
    l2: float = 0.001,
) -> ToxicityModel:
    """Train the toxicity model. ``labels`` has columns ``doc_id`` and ``label`` (1 for a toxic document).

    Training uses a sample of untruncated texts, capped at ``max_rows`` and ``max_bytes``. Toxic texts may make up
    half of the sample however rare they are; see ``labelled_sample``. If either class has no labelled documents,
    the model scores everything 0.5.
    """
    texts, targets = labelled_sample(docs, labels, max_rows, max_bytes)
    return fit_ftrl(_build_examples(texts), targets, epochs, alpha, beta, l1, l2)


def _build_examples(texts: pa.Array) -> list[np.ndarray]:
    examples = []
    for batch in iter_slices(texts, 1 << 20):
        text_ids, feature_ids = _deduplicate_features(*hashed_features(batch))
        examples += np.split(
            feature_ids.astype(np.int32),
            np.searchsorted(text_ids, np.arange(1, len(batch))),
        )
    return examples


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity_score`` column between 0 and 1, computed solely from the words of the full ``text``.

    Null texts and texts without words are scored using only the bias. Rows are scored independently without a
    shuffle, so duplicate rows are preserved and an empty input produces an empty output.
    Texts are not truncated, so each one must fit in a task's memory.
    """
    return with_kernel(
        docs,
        sanitize_text(),
        lambda texts: [model.probabilities(texts)],
        "toxicity_score double",
    )
