"""Language identification using one interpolated Kneser-Ney character model per language.

Spark counts the 4-grams in a bounded sample of labelled texts and derives the lower-order continuation
counts (Chen and Goodman, "An empirical study of smoothing techniques for language modeling", 1998). N-grams and
contexts are stored in sorted arrays, keyed by 60-bit hashes of their full code points. Model size is bounded by
the sample, regardless of corpus or alphabet size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64

from hoopframe.llm.columns import sanitize_text, with_kernel
from hoopframe.llm.flat import (
    GOLDEN,
    code_points,
    unflatten_lists,
    flatten_bytes,
    mix64,
    counts_to_offsets,
    iter_slices,
)
from hoopframe.operators.joins import broadcast_if_small
from hoopframe.operators.ranking import top_n_per_group
from hoopframe.sources.workspace import materialize

UNDETERMINED = "und"
ORDER = 4
# A symbol is a code point plus 1. Symbol 0 is start-of-text padding.
N_SYMBOLS = 0x110000
# One in this many labelled texts is held out to calibrate the rejection threshold.
CALIBRATION_FOLDS = 10
MIN_CALIBRATION_TEXTS = 8
# Minimum relative standard deviation of cross-entropy for languages with too few calibration texts.
MIN_POOLED_SPREAD = 0.1
# Text length at which sampling noise affects cross-entropy as much as the topic does.
NOISY_LENGTH = 200
# Each order has one n-gram table and one context table.
N_TABLES = 2 * ORDER
# Buckets per table, chosen so that the keys of all tables fit in a signed 64-bit integer.
WIDE_BUCKETS = 1 << 60
SLICE_BYTES = 2 << 20
NGRAM_COUNTS_SCHEMA = "lang string, held_back boolean, keys array<long>, n long"
PREDICTION_SCHEMA = (
    "language string, confidence double, cross_entropy double, rejected boolean"
)


@dataclass(frozen=True)
class CharacterModel:
    """A character n-gram model: sorted n-gram and context ``keys``, with total and distinct continuation counts."""

    keys: np.ndarray
    counts: np.ndarray
    kinds: np.ndarray
    buckets: int
    discounts: tuple[float, ...]

    @classmethod
    def from_tables(
        cls,
        keys: np.ndarray,
        counts: np.ndarray,
        n_continuations: np.ndarray,
        buckets: int,
    ) -> CharacterModel:
        """Build a model with Ney's discounts, from n-grams seen once and twice. They tend to 0.75 on sparse data."""
        n_singletons, n_doubletons = (
            np.bincount(keys[counts == frequency] // buckets, minlength=N_TABLES)[::2]
            for frequency in (1, 2)
        )
        return cls(
            keys,
            counts,
            n_continuations,
            buckets,
            tuple((n_singletons + 6) / (n_singletons + 2 * n_doubletons + 8)),
        )

    def surprisals(self, keys: np.ndarray) -> np.ndarray:
        """Return the surprisal in bits of each n-gram's last symbol given its context, from its ``table_keys``."""
        probs = np.full(keys.shape[1], 1 / N_SYMBOLS)
        for ngram_keys, context_keys, discount in zip(
            keys[::2], keys[1::2], self.discounts
        ):
            (count, _), (total, n_continuations) = self._look_up(
                ngram_keys
            ), self._look_up(context_keys)
            smoothed_count = (
                np.maximum(count - discount, 0) + discount * n_continuations * probs
            )
            probs = np.where(
                total > 0, np.minimum(smoothed_count / np.maximum(total, 1), 1), probs
            )
        return -np.log2(probs)

    def _look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        found = self.keys[indices] == keys
        return self.counts[indices] * found, self.kinds[indices] * found


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models, with the cross-entropy ``(mean, rejection margin)`` of each calibrated language."""

    models: Mapping[str, CharacterModel]
    calibration: Mapping[str, tuple[float, float]] = field(default_factory=dict)

    def predict(self, texts: pa.Array) -> list:
        """Compute the ``PREDICTION_SCHEMA`` columns for a batch of texts."""
        language = np.full(len(texts), UNDETERMINED, object)
        confidence = np.zeros(len(texts))
        best_entropy = np.zeros(len(texts))
        rejected = np.ones(len(texts), bool)
        is_scorable = np.array(pc.match_substring_regex(texts, r"\pL")) & bool(
            self.models
        )
        if is_scorable.any():
            entropies, lengths = self.cross_entropies(texts.filter(is_scorable))
            best_indices = entropies.argmin(axis=0)
            language[is_scorable], best_entropy[is_scorable] = np.array(
                list(self.models), object
            )[best_indices], entropies.min(axis=0)
            # Neighbouring characters are highly correlated, so scale the evidence by the square root of the length.
            confidence[is_scorable] = 1 / np.exp2(
                (best_entropy[is_scorable] - entropies) * np.sqrt(lengths)
            ).sum(axis=0)
            mean, margin = np.array(
                [self.calibration.get(lang, (0, np.inf)) for lang in self.models]
            )[best_indices].T
            rejected[is_scorable] = best_entropy[is_scorable] > mean + margin * np.sqrt(
                1 + NOISY_LENGTH / lengths
            )
        return [
            language,
            confidence,
            pa.array(best_entropy, mask=~is_scorable),
            rejected,
        ]

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per character by language and text, and the text lengths. Texts must be non-empty."""
        ngrams, ngram_indices, offsets = character_grams(texts)
        keys = table_keys(ngrams, next(iter(self.models.values())).buckets)
        bits = [
            np.add.reduceat(model.surprisals(keys)[ngram_indices], offsets[:-1])
            for model in self.models.values()
        ]
        return np.array(bits) / np.diff(offsets), np.diff(offsets)


def character_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams, the index of the n-gram ending at each character, and the text offsets.

    Texts are lower-cased first and must be non-empty.
    """
    texts = pc.utf8_lower(texts)
    offsets = counts_to_offsets(pc.utf8_length(texts).to_numpy())
    symbols = np.insert(
        code_points(flatten_bytes(texts)[0]) + 1, np.repeat(offsets[:-1], ORDER - 1), 0
    )
    windows = sliding_window_view(symbols, ORDER)
    starts = np.flatnonzero(symbols[ORDER - 1 :])
    encoded = pa.array(_hash_symbols(windows)[starts]).dictionary_encode()
    ngram_indices = encoded.indices.to_numpy().astype(np.intp)
    unique_starts = np.empty(len(encoded.dictionary), np.intp)
    unique_starts[ngram_indices] = starts
    return windows[unique_starts], ngram_indices, offsets


def table_keys(ngrams: np.ndarray, buckets: int) -> np.ndarray:
    """Return the hash keys of each n-gram's suffix and its context at every order, indexed by table and n-gram."""
    parts = (
        ngrams[:, -order:stop]
        for order in range(1, ORDER + 1)
        for stop in (ORDER, ORDER - 1)
    )
    return np.array(
        [
            table * buckets + mix64(_hash_symbols(part)) % buckets
            for table, part in enumerate(parts)
        ],
        np.int64,
    )


def _hash_symbols(symbols: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(symbols), np.uint64)
    for column in symbols.T:
        hashes *= GOLDEN
        hashes += column
    return hashes


def train_language_identifier(
    docs: DataFrame,
    max_rows: int = 1000,
    max_bytes: int = 8 << 20,
    slots: int | None = None,
    tolerance: float = 4.0,
) -> LanguageIdentifier:
    """Train on at most ``max_rows`` full texts per ``lang``, giving each language an equal share of ``max_bytes``.

    Texts are deduplicated and sampled in hash order. Those that are null, empty, missing a ``lang`` or larger
    than the per-language byte budget are skipped. A model uses 16 bytes per distinct n-gram and context
    in its sample. To trade accuracy for a smaller model, set the number of hash ``slots`` shared by
    all languages; the counts of colliding entries are summed.

    A text is rejected if its cross-entropy is more than ``tolerance`` standard deviations above the language's
    holdout mean. Languages with too few holdout texts use the pooled spread and, if needed, the pooled mean.
    """
    texts = materialize(_sample_training_texts(docs, max_rows, max_bytes))
    buckets = (
        max(slots // (N_TABLES * max(texts.select("lang").distinct().count(), 1)), 1)
        if slots
        else WIDE_BUCKETS
    )
    partial_counts = texts.mapInArrow(
        lambda batches: _count_ngrams(batches, buckets), NGRAM_COUNTS_SCHEMA
    )
    counts = materialize(
        partial_counts.groupBy("lang", "held_back", "keys").agg(F.sum("n").alias("n"))
    )
    calibration_identifier = LanguageIdentifier(
        _build_models(counts.filter("NOT held_back"), buckets)
    )
    calibration = _calibrate(
        identify_languages(texts.filter("held_back"), calibration_identifier),
        calibration_identifier.models,
        tolerance,
    )
    return LanguageIdentifier(_build_models(counts, buckets), calibration)


def _sample_training_texts(docs: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Sample ``lang`` and ``text`` rows, flagging a holdout (``held_back``) that starts at each language's second text."""
    texts = docs.select(col("lang").cast("string"), sanitize_text().alias("text"))
    texts = texts.filter("lang IS NOT NULL AND text <> ''").withColumn(
        "draw", xxhash64("text")
    )
    sizes = materialize(
        texts.selectExpr("lang", "draw", "octet_length(text) AS size").distinct()
    )
    bytes_per_lang = max_bytes // max(sizes.select("lang").distinct().count(), 1)
    candidates = top_n_per_group(
        sizes.filter(col("size") <= bytes_per_lang), ["lang"], ["draw"], max_rows
    )
    running_totals = candidates.selectExpr(
        "*", "sum(size) OVER (PARTITION BY lang ORDER BY draw) AS used"
    )
    sampled_keys = running_totals.filter(col("used") <= bytes_per_lang).selectExpr(
        "lang", "draw", f"rank % {CALIBRATION_FOLDS} = 2 held_back"
    )
    return texts.join(
        broadcast_if_small(materialize(sampled_keys)), ["lang", "draw"]
    ).distinct()


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for group in (
            pa.table(batch)
            .group_by(["lang", "held_back"], use_threads=False)
            .aggregate([])
            .to_pylist()
        ):
            in_group = pc.and_(
                *(pc.equal(batch[name], value) for name, value in group.items())
            )
            for ngrams, ngram_indices, _ in map(
                character_grams,
                iter_slices(batch["text"].filter(in_group), SLICE_BYTES),
            ):
                keys = unflatten_lists(
                    table_keys(ngrams, buckets).T.ravel(),
                    N_TABLES * np.arange(len(ngrams) + 1),
                )
                labels = {
                    name: pa.repeat(value, len(ngrams)) for name, value in group.items()
                }
                yield pa.record_batch(
                    labels | {"keys": keys, "n": np.bincount(ngram_indices)}
                )


def _build_models(counts: DataFrame, buckets: int) -> dict[str, CharacterModel]:
    """Build one model per language, using raw counts at the highest order and continuation counts at lower orders."""
    by_order = counts.selectExpr("*", f"explode(sequence(0, {N_TABLES - 2}, 2)) AS at")
    ngram_rows = by_order.selectExpr(
        "lang",
        "keys[at] AS gram",
        "keys[at + 1] AS context",
        "get(keys, at + 2) AS longer",
        "n",
    )
    left_extensions = ngram_rows.groupBy("lang", "gram", "context", "longer").agg(
        F.sum("n").alias("n")
    )
    ngram_counts = left_extensions.groupBy("lang", "gram", "context").agg(
        expr("sum(if(longer IS NULL, n, 1)) AS n")
    )
    entries = ngram_counts.selectExpr(
        "lang", "n", "explode(array(gram, context)) AS key"
    )
    agg_exprs = (expr("float(sum(n)) AS n"), expr("float(count(*)) AS kinds"))
    model_table = (
        entries.groupBy("lang", "key").agg(*agg_exprs).toArrow().sort_by("key")
    )
    models = {}
    for lang in sorted(model_table["lang"].unique().to_pylist()):
        ngram_rows = model_table.filter(pc.equal(model_table["lang"], lang))
        models[lang] = CharacterModel.from_tables(
            *(ngram_rows[name].to_numpy() for name in ("key", "n", "kinds")), buckets
        )
    return models


def _calibrate(
    predictions: DataFrame, languages: Iterable[str], tolerance: float
) -> dict[str, tuple[float, float]]:
    """Estimate each language's mean cross-entropy and rejection margin, down-weighting short texts as noisier."""
    weight = f"length(text) / (length(text) + {NOISY_LENGTH})"
    correct_predictions = predictions.filter(
        "language = lang AND NOT rejected"
    ).selectExpr("lang", "cross_entropy h", f"{weight} w")
    mean = "sum(w * h) / sum(w)"
    stddev = f"sqrt(greatest(sum(w * h * h) - sum(w * h) * {mean}, 0) / count(*))"
    agg_exprs = map(expr, (f"{mean} AS mean", f"{stddev} AS spread", "count(*) AS n"))
    stats_by_lang = {
        row.lang: row
        for row in correct_predictions.rollup("lang").agg(*agg_exprs).collect()
    }
    calibration = {}
    if pooled := stats_by_lang.get(None):
        relative_stddev = max(pooled.spread / pooled.mean, MIN_POOLED_SPREAD)
        for lang in languages:
            stats = stats_by_lang.get(lang, pooled)
            has_enough_texts = (
                lang in stats_by_lang and stats.n >= MIN_CALIBRATION_TEXTS
            )
            calibration[lang] = (
                stats.mean,
                tolerance
                * (stats.spread if has_enough_texts else relative_stddev * stats.mean),
            )
    return calibration


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add the ``language`` whose model gives the full ``text`` the lowest ``cross_entropy`` per character.

    ``confidence`` is its score from 0 to 1, normalised over the known languages; ties are broken by name.
    ``rejected`` flags texts that fit even that language poorly. Texts that are null or have no letters are
    ``und`` and rejected with confidence 0, as are all texts if no language was trained. Rows are scored
    independently without a shuffle, so duplicate rows are preserved and empty input gives empty output.
    Each text is loaded in full and must fit in task memory.
    """
    return with_kernel(
        docs, sanitize_text(), identifier.predict, PREDICTION_SCHEMA, SLICE_BYTES
    )
