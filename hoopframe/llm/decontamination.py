"""Detect benchmark contamination in a corpus with a prefix-filtered set join, using only DataFrame operations.

Each window of a benchmark item is a set of shingles at known offsets. A passage that matches ``needed`` of its
``m`` shingles must match at least one of any ``m - needed + 1``, so only that many, the rarest in the corpus,
are joined to the documents. Each match determines a candidate start position. Candidates are pruned by length
and position filters, then verified against the actual words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    regexp_count,
    when,
    xxhash64,
)

from hoopframe.llm.columns import (
    WORD_PATTERN,
    as_fraction,
    document_key,
    extract_words,
    sanitize_text,
    enrich_by_key,
)
from hoopframe.operators.joins import join_skewed
from hoopframe.sources.workspace import materialize

# Caps the prefilter bitmap at this many rows of two longs, so it can be broadcast regardless of benchmark size.
PREFILTER_SLOTS = 1 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    containment: float = 1.0,
    shingle_words: int = 3,
) -> DataFrame:
    """Annotate each document with its matches against ``benchmark``, which has ``item_id`` and ``text``.

    Words are runs of ASCII alphanumeric and non-ASCII characters, with A-Z lower-cased. A window is
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. It matches a passage of
    the same length that has at least the fraction ``containment`` of its shingles at the same offsets; the
    default requires an exact match.

    Adds ``n_words``; ``n_hit``, the number of words covered by any match; ``hit_spans``, those words as
    half-open ranges of word indices; the sorted ``item_ids``; and ``contaminated``.

    Null text has no words, and an item without words has no windows. An item with a null id still matches but
    is omitted from ``item_ids``. Duplicate items count once, duplicate documents each get the result, and either
    input may be empty. Texts are read whole, so each one must fit in a task's memory.
    """
    item_windows = materialize(_build_windows(benchmark, window_words))
    numerator, denominator = as_fraction(containment).as_integer_ratio()
    windows = (
        item_windows.select("window")
        .distinct()
        .selectExpr("*", f"least(size(window), {int(shingle_words)}) AS width")
    )
    min_overlap = f"(n * {numerator} + {denominator - 1}) DIV {denominator} AS needed"
    windows = windows.selectExpr("*", "size(window) - width + 1 AS n", min_overlap)
    widths = [row.width for row in windows.select("width").distinct().collect()] or [
        shingle_words
    ]

    corpus = docs.select(document_key(), extract_words().alias("words"))
    prefixes = materialize(_rarest_shingles(windows, corpus, widths))
    hits = _find_window_matches(
        _prefilter_shingles(corpus, widths, prefixes), prefixes, window_words
    )
    enriched = enrich_by_key(
        docs, document_key(), _aggregate_hits_by_document(hits, item_windows)
    )
    return enriched.withColumns(
        {
            "n_words": regexp_count(sanitize_text(), lit(WORD_PATTERN)).cast("long"),
            "n_hit": coalesce("n_hit", lit(0)),
            "hit_spans": coalesce("hit_spans", array()),
            "item_ids": coalesce("item_ids", array()),
            "contaminated": isnotnull("n_hit"),
        }
    )


def _build_windows(benchmark: DataFrame, size: int) -> DataFrame:
    items = benchmark.select("item_id", extract_words().alias("words")).filter(
        "size(words) > 0"
    )
    starts = items.selectExpr(
        "*",
        f"explode(sequence(1, greatest(size(words) - {int(size)} + 1, 1))) AS start",
    )
    return starts.selectExpr(
        "item_id", f"slice(words, start, {int(size)}) AS window"
    ).distinct()


def _hash_shingle(words_col: str, position_col: str, width: int) -> Column:
    return xxhash64(
        lit(width),
        *(get(words_col, col(position_col) + offset) for offset in range(width)),
    )


def _rarest_shingles(
    windows: DataFrame, corpus: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Return the ``token`` and ``offset`` of the shingles in each window's prefix.

    The prefix holds just enough of the rarest shingles that any match must contain one.
    """
    token = coalesce(
        *(
            when(col("width") == width, _hash_shingle("window", "offset", width))
            for width in widths
        )
    )
    shingles = windows.selectExpr(
        "*", "explode(sequence(0, n - 1)) AS offset"
    ).withColumn("token", token)
    counts = (
        _prefilter_shingles(corpus, widths, shingles)
        .groupBy("token")
        .agg(expr("count(*) AS frequency"))
    )
    rarity = "row_number() OVER (PARTITION BY window ORDER BY frequency NULLS FIRST, offset) AS rarity"
    ranked = join_skewed(shingles, counts, "token", "left").selectExpr("*", rarity)
    return ranked.filter("rarity <= n - needed + 1 AND frequency > 0").select(
        *shingles.columns
    )


def _prefilter_shingles(
    corpus: DataFrame, widths: Sequence[int], targets: DataFrame
) -> DataFrame:
    """Return the ``position`` and ``token`` of corpus shingles that pass a bitmap filter built from ``targets``.

    The result may contain false positives.
    """
    slot = expr(f"shiftright(token, 6) & {PREFILTER_SLOTS - 1} AS slot")
    bit = expr("shiftleft(1L, int(token & 63))")
    bitmap = broadcast(targets.groupBy(slot).agg(bit_or(bit).alias("bits")))
    positions = corpus.selectExpr(
        "*", "explode(sequence(0, greatest(size(words) - 1, 0))) AS position"
    )
    tokens = positions.withColumn(
        "token",
        explode(
            array(*(_hash_shingle("words", "position", width) for width in widths))
        ),
    )
    return (
        tokens.select("*", slot)
        .join(bitmap, "slot")
        .filter(col("bits").bitwiseAND(bit) != 0)
    )


def _find_window_matches(
    shingles: DataFrame, prefixes: DataFrame, context_words: int
) -> DataFrame:
    """Find every ``start`` of each ``window`` in each ``document``. Only the words around a shingle are shuffled."""
    context_start = f"greatest(position - {int(context_words)}, 0) AS skipped"
    context = f"slice(words, skipped + 1, {2 * int(context_words)}) AS around"
    probes = shingles.selectExpr(
        "document",
        "token",
        "position",
        "size(words) AS n_words",
        context_start,
        context,
    )
    aligned = join_skewed(probes, prefixes, "token").withColumn(
        "start", expr("position - offset")
    )
    candidates = aligned.filter(
        "n_words >= size(window) AND start BETWEEN 0 AND n_words - size(window)"
    )
    shingle_matches = "i -> slice(around, greatest(start - skipped, 0) + i, width) = slice(window, i, width)"
    return candidates.filter(
        f"size(filter(sequence(1, n), {shingle_matches})) >= needed"
    ).select("document", "window", "start")


def _aggregate_hits_by_document(hits: DataFrame, item_windows: DataFrame) -> DataFrame:
    covered = expr(
        "flatten(collect_set(sequence(start, start + size(window) - 1))) AS covered"
    )
    by_item = join_skewed(
        hits.groupBy("document", "window").agg(covered), item_windows, "window"
    )
    by_document = by_item.groupBy("document").agg(
        expr("sort_array(array_distinct(flatten(collect_set(covered)))) AS hit"),
        expr("sort_array(collect_set(item_id)) AS item_ids"),
    )
    span_starts = "filter(hit, (word, i) -> NOT get(hit, i - 1) <=> word - 1)"
    span_ends = "filter(hit, (word, i) -> NOT get(hit, i + 1) <=> word + 1)"
    spans = f"zip_with({span_starts}, {span_ends}, (first, last) -> named_struct('start', first, 'end', last + 1)) AS hit_spans"
    return by_document.selectExpr(
        "document", "bigint(size(hit)) AS n_hit", spans, "item_ids"
    )
