"""Text quality filters based on tokeniser fertility.

Public vocabularies are trained on ordinary prose, so low-quality text tokenises differently: few characters per
token, frequent byte fallback, or low token entropy. Normal values vary by language and script, so each
gets its own tolerance bands, fitted to all its documents.
"""

from __future__ import annotations

import base64
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    explode,
    expr,
    greatest,
    lit,
    struct,
    when,
)

from hoopframe.llm.columns import sanitize_text, enrich_by_key, with_kernel
from hoopframe.llm.flat import (
    bytes_isin,
    code_points,
    count_per_segment,
    unflatten_bytes,
    find_words,
    flatten_bytes,
    flatten_lists,
    segment_ids,
)
from hoopframe.llm.text_statistics import STATISTICS_SCHEMA, text_statistics
from hoopframe.llm.word_memo import WordTokenCache
from hoopframe.sources.workspace import materialize

# Pre-tokenisation regex used with byte-level BPE rank files.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SCRIPTS = (
    "Latin",
    "Cyrillic",
    "Greek",
    "Arabic",
    "Hebrew",
    "Devanagari",
    "Thai",
    "Hangul",
    "Hiragana",
    "Han",
)
ASCII_LETTERS = bytes(byte for byte in range(128) if chr(byte).isalpha())
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# Entropy is normalised by its maximum for the token count, capped here because it grows slowly in longer texts.
ENTROPY_HORIZON = 128
# Word count at which sampling noise equals the variation between texts of the same language.
NOISY_WORDS = 100
# The pooled band is the fallback for rare scripts. It fits them poorly, so it is widened by this factor.
POOLED_BAND, POOLED_WIDENING = "all", 2
MEASURES_SCHEMA = "n_tokens long, chars_per_token double, byte_fallback_share double, token_entropy double, script string"


class Rule(NamedTuple):
    """A quality rule: the metric's SQL expression, the bounds to check, and a floor on its interquartile range."""

    measure: str
    sides: tuple[str, ...]
    least_spread: float


RULES = {
    "chars_per_token": Rule("chars_per_token", ("min", "max"), 0.15),
    "byte_fallback_share": Rule("byte_fallback_share", ("max",), 0.02),
    "relative_entropy": Rule(
        f"token_entropy / log2(least(greatest(n_tokens, 2), {ENTROPY_HORIZON}))",
        ("min",),
        0.05,
    ),
}


@dataclass(frozen=True)
class FertilityMeter:
    """Measures token counts and entropy with byte-level BPE, and byte fallback with a SentencePiece model."""

    rank_file: bytes
    piece_model: bytes

    @classmethod
    def from_files(cls, rank_path: str, piece_path: str) -> FertilityMeter:
        """Load a ``.tiktoken`` rank file and a SentencePiece model. Executors do not need access to either file."""
        return cls(Path(rank_path).read_bytes(), Path(piece_path).read_bytes())

    def measure(self, texts: pa.Array) -> list:
        """Compute the ``STATISTICS_SCHEMA`` and ``MEASURES_SCHEMA`` columns for a batch of texts."""
        data, offsets = flatten_bytes(texts)
        words = find_words(data, offsets)
        statistics = text_statistics(data, offsets, words)
        n_words, word_chars = statistics[:2]
        gaps_and_words = unflatten_bytes(
            data, np.append(0, np.column_stack([words.starts, words.ends]))
        )
        encoded_words = gaps_and_words.take(
            np.arange(1, len(gaps_and_words), 2)
        ).dictionary_encode()

        token_ids, word_offsets = flatten_lists(self._ranks.ids(encoded_words))
        n_tokens = np.diff(word_offsets[words.offsets])
        entropy = _token_entropies(token_ids, word_offsets[words.offsets])
        piece_ids, word_offsets = flatten_lists(self._pieces.ids(encoded_words))
        n_pieces = np.diff(word_offsets[words.offsets])
        n_fallbacks = count_per_segment(
            self._is_byte[piece_ids], word_offsets[words.offsets]
        )

        metrics = (
            (word_chars + n_words) / np.maximum(n_tokens, 1),
            n_fallbacks / np.maximum(n_pieces, 1),
            entropy,
        )
        masked_metrics = [pa.array(metric, mask=n_words == 0) for metric in metrics]
        return [*statistics, n_tokens, *masked_metrics, _detect_scripts(data, offsets)]

    @cached_property
    def _ranks(self) -> WordTokenCache:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.rank_file.splitlines())
        }
        encoding = tiktoken.Encoding(
            "fertility",
            pat_str=PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        return WordTokenCache(
            lambda words: _to_id_array(
                [encoding.encode_ordinary(f" {word}") for word in _to_strings(words)]
            )
        )

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.piece_model)

    @cached_property
    def _pieces(self) -> WordTokenCache:
        return WordTokenCache(
            lambda words: _to_id_array(
                self._processor.encode(_to_strings(words), num_threads=1)
            )
        )

    @cached_property
    def _is_byte(self) -> np.ndarray:
        return np.array(self._processor.is_byte(list(range(len(self._processor)))))


def _to_strings(words: pa.Array) -> list[str]:
    return words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()


def _to_id_array(token_ids: list[list[int]]) -> pa.Array:
    return pa.array(token_ids, pa.list_(pa.int32()))


def _token_entropies(token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the entropy, in bits, of each text's token distribution."""
    text_token_keys, counts = np.unique(
        segment_ids(offsets) << 32 | token_ids, return_counts=True
    )
    probs = counts / np.diff(offsets)[text_token_keys >> 32]
    return np.bincount(
        text_token_keys >> 32, -probs * np.log2(probs), len(offsets) - 1
    ).astype(float)


def _detect_scripts(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Return each text's dominant script, or ``Other`` if it is not in ``SCRIPTS`` or the text has no letters."""
    names = np.array(["Other", *SCRIPTS], object)
    raw_bytes = np.frombuffer(data, np.uint8)
    unique_code_points, inverse = np.unique(
        code_points(raw_bytes[raw_bytes > 127].tobytes()), return_inverse=True
    )
    chars = pa.array(map(chr, unique_code_points), pa.string())
    script_masks = [
        np.array(pc.match_substring_regex(chars, rf"\p{{{script}}}"))
        for script in SCRIPTS
    ]
    script_ids = np.select(script_masks, range(1, len(names)), 0)
    is_letter = np.array(pc.utf8_is_alpha(chars))
    text_ids = np.repeat(
        np.arange(len(offsets) - 1), count_per_segment(raw_bytes >= 0xC0, offsets)
    )
    letter_counts = np.bincount(
        text_ids * len(names) + script_ids[inverse],
        is_letter[inverse],
        (len(offsets) - 1) * len(names),
    )
    letter_counts = letter_counts.reshape(-1, len(names))
    letter_counts[:, 1] += count_per_segment(bytes_isin(data, ASCII_LETTERS), offsets)
    return names[letter_counts.argmax(axis=1)]


def measure_texts(docs: DataFrame, meter: FertilityMeter) -> DataFrame:
    """Add text statistics, fertility metrics and ``base_failed`` for the full ``text``, without a shuffle.

    Words are split on ASCII whitespace, and each is tokenised with one leading space.

    - ``word_chars``: code points in words. ``n_symbols``: characters among ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in any five-word window that occurs at least twice.
    - ``base_failed``: fewer than ten words, or more than 20% of them repeated.

    Null or blank texts get zero counts and null ratios, and fail the base rules. Duplicate rows are
    preserved, and empty input gives empty output. Each text is loaded in full and must fit in task memory.
    """
    metrics_df = with_kernel(
        docs,
        sanitize_text(),
        meter.measure,
        f"{STATISTICS_SCHEMA}, {MEASURES_SCHEMA}",
        2 << 20,
    )
    failure_condition = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return metrics_df.withColumn("base_failed", expr(failure_condition))


def fit_bands(
    metrics_df: DataFrame, iqr_multiplier: float = 3.0, min_documents: int = 20
) -> DataFrame:
    """Fit each rule's ``centre`` and half-width (``reach``) per ``band``: a language, a script or ``all``.

    Bounds lie ``iqr_multiplier`` interquartile ranges beyond the quartiles of all documents that pass the base
    rules. Quartiles are exact for metrics rounded to three decimals. Values are pre-aggregated into a histogram
    so that a dominant language does not become a hot key. A language or script needs at least ``min_documents``.
    """
    stack_args = ", ".join(
        f"'{name}', rint({rule.measure} * 1000) / 1000" for name, rule in RULES.items()
    )
    banded = metrics_df.filter("NOT base_failed").withColumn(
        "band", explode(array(*_candidate_bands(metrics_df)))
    )
    unpivoted = banded.filter("band IS NOT NULL").selectExpr(
        "band", f"stack({len(RULES)}, {stack_args}) AS (rule, x)"
    )
    histogram = unpivoted.groupBy("band", "rule", "x").agg(expr("count(*) AS n"))
    quartiles = histogram.groupBy("band", "rule").agg(
        expr("percentile(x, array(0.25, 0.75), n) AS q"), expr("sum(n) AS n")
    )

    def build_band_column(name: str, rule: Rule) -> Column:
        q1, q3 = (F.max(when(col("rule") == name, col("q")[i])) for i in (0, 1))
        half_width = (iqr_multiplier + 0.5) * greatest(q3 - q1, lit(rule.least_spread))
        half_width *= when(col("band") == POOLED_BAND, POOLED_WIDENING).otherwise(1)
        return struct(((q1 + q3) / 2).alias("centre"), half_width.alias("reach")).alias(
            name
        )

    eligible = quartiles.filter(
        (col("n") >= min_documents) | (col("band") == POOLED_BAND)
    )
    return eligible.groupBy("band").agg(
        *(build_band_column(*rule) for rule in RULES.items())
    )


def apply_bands(metrics_df: DataFrame, bands: DataFrame) -> DataFrame:
    """Add the matched ``band``, the ``broken_rules`` and ``kept``, which is true if all base and band rules pass.

    Uses the band for ``lang``. If that column is missing, null or has no band, falls back to the script's band,
    then to the wider pooled band. Bands widen for short texts, and bounds are inclusive.
    """
    # Store the three candidate bands in the output columns, which are overwritten below.
    df = metrics_df
    band_lookup = materialize(bands.select("band", struct("*")))
    temp_cols = ("band", "kept", "broken_rules")
    for temp_col, name in zip(temp_cols, _candidate_bands(metrics_df)):
        df = enrich_by_key(df, name, band_lookup.toDF("name", temp_col))
    matched_band = coalesce(*temp_cols)
    widening = expr(f"sqrt(1 + {NOISY_WORDS} / greatest(n_words, 1))")
    violations = []
    for name, rule in RULES.items():
        deviation = (expr(rule.measure) - matched_band[name]["centre"]) / (
            matched_band[name]["reach"] * widening
        )
        out_of_bounds = {"min": deviation < -1, "max": deviation > 1}
        violations += [
            when(out_of_bounds[side], f"{side}_{name}") for side in rule.sides
        ]
    df = df.withColumns(
        {
            "band": matched_band["band"],
            "broken_rules": array_compact(array(*violations)),
        }
    )
    return df.withColumn("kept", expr("NOT base_failed AND size(broken_rules) = 0"))


def _candidate_bands(metrics_df: DataFrame) -> tuple[Column, Column, Column]:
    """Return a document's candidate band names, most specific first. Texts without words get no pooled band."""
    lang = col("lang") if "lang" in metrics_df.columns else lit(None)
    pooled = when(col("n_words") > 0, POOLED_BAND)
    return concat(lit("lang:"), lang), concat(lit("script:"), "script"), pooled
