"""Exact substring deduplication across a corpus, using a suffix array over its prefix-free parse.

Suffixes with a common prefix of ``min_bytes`` have the same first complete phrase, so the suffix array can be
partitioned into independent buckets, one per dictionary phrase. A ``context`` represents all suffixes that reach one
occurrence of their bucket's phrase: it covers the preceding phrase and as much following text as a match needs.

1. Tasks parse the texts, and Spark counts the phrases. A phrase that occurs only once needs no sorting.
2. Identical contexts are deduplicated by hash. All their suffixes are repeats, so duplicate documents and common
   passages cost only a few numbers per phrase, however often they occur.
3. Bytes are fetched only for buckets with several distinct contexts. For those, the suffix arrays of the dictionary
   and the parse are combined, and comparing adjacent suffixes gives the exact byte ranges of the repeats.
4. A large bucket is sorted in shards, and each shard's distinct strings are then counted across shards.

Every intermediate table grows with the corpus, so none is broadcast and the query plan is the same at any scale.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    expr,
    first,
    length,
    lit,
    md5,
    transform,
    unhex,
    zip_with,
)

from hoopframe.llm.columns import document_key, materialize_and_cleanup, enrich_by_key
from hoopframe.llm.flat import GOLDEN, flatten_bytes, iter_slices
from hoopframe.llm.prefix_free_parse import (
    NGRAM_BYTES,
    as_binary,
    byte_rows,
    parse,
    rolling_hashes,
    suffix_array,
    max_phrase_gap,
)
from hoopframe.operators.joins import join_skewed

# Texts are parsed in overlapping chunks of this size, regardless of their lengths.
CHUNK_BYTES = 1 << 18
SHARD_CONTEXTS = 256
CONTEXTS_AT_ONCE = 2048
PLACE = ("doc_id", "text_hash", "start", "end")
DOCUMENT = "struct(doc_id, text_hash) AS document"


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 200, shard_contexts: int = SHARD_CONTEXTS
) -> DataFrame:
    """Add ``removed_spans``, the maximal runs of repeated bytes as half-open ranges, and the remaining content.

    A byte is repeated if it lies in a substring of ``min_bytes`` that also occurs elsewhere in any ``text``, including
    the same one, with or without overlap. All occurrences are removed, and matches never cross text boundaries.
    ``kept_bytes`` is the exact remainder; in ``kept_text``, a partially removed character becomes a replacement
    character. Contexts are identified by two 64-bit hashes. ``shard_contexts`` does not affect the result.

    A null text is treated as empty and gets a null ``kept_text``. Texts shorter than ``min_bytes`` are unchanged.
    Duplicate rows count as repeats regardless of their ids. Empty input produces empty output. Each text must fit
    in a task's memory.
    """
    if max_phrase_gap(min_bytes) < 1:
        raise ValueError(f"min_bytes must be at least {NGRAM_BYTES + 2}.")
    texts = docs.select(document_key(), _text_as_binary().alias("data")).filter(
        length("data") >= min_bytes
    )
    phrase_counts = (
        _extract_contexts(texts, min_bytes, ["phrase"]).groupBy("phrase").count()
    )
    repeated_phrases = materialize_and_cleanup(
        phrase_counts.filter("count > 1").drop("count")
    ).hint("merge")

    key_columns = ["phrase", "context"]
    occurrences = materialize_and_cleanup(
        _extract_contexts(texts, min_bytes, [*key_columns, *PLACE]).join(
            repeated_phrases, "phrase", "left_semi"
        )
    )
    first_location = (first(name).alias(name) for name in PLACE)
    distinct_contexts = materialize_and_cleanup(
        occurrences.groupBy(*key_columns).agg(
            expr("count(*) AS copies"), *first_location
        )
    )
    duplicate_spans = occurrences.join(
        distinct_contexts.filter("copies > 1").hint("merge"), key_columns, "left_semi"
    ).select(*PLACE)

    spans = duplicate_spans.union(
        _find_repeated_spans(
            _build_shards(distinct_contexts, texts, shard_contexts),
            duplicate_spans,
            min_bytes,
        )
    )
    return _remove_spans(
        enrich_by_key(docs, document_key(), _merge_spans(spans), may_broadcast=False)
    )


def _text_as_binary() -> Column:
    return coalesce("text", lit("")).cast("binary")


def _extract_contexts(
    texts: DataFrame, min_bytes: int, columns: Sequence[str]
) -> DataFrame:
    """Return one row per context, with ``columns`` chosen from ``PLACE`` and the ``context`` and ``phrase`` hashes."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = np.cumprod(np.full(CHUNK_BYTES + min_bytes, GOLDEN))
        for batch in batches:
            data, offsets = flatten_bytes(batch["data"])
            for chunk_start in range(0, len(data), CHUNK_BYTES):
                chunk = data[chunk_start : chunk_start + CHUNK_BYTES + min_bytes - 1]
                chunk_offsets = np.unique(np.clip(offsets - chunk_start, 0, len(chunk)))
                phrase_hashes, context_hashes, starts, ends = _hash_contexts(
                    chunk, chunk_offsets, min_bytes, powers
                )
                text_indices = (
                    np.searchsorted(offsets, chunk_start + starts, "right") - 1
                )
                doc_starts, doc_ends = (
                    (chunk_start + positions - offsets[text_indices]).astype(np.int32)
                    for positions in (starts, ends)
                )
                locations = dict(
                    zip(
                        PLACE,
                        [
                            *batch["document"].take(text_indices).flatten(),
                            doc_starts,
                            doc_ends,
                        ],
                    )
                )
                yield pa.record_batch(
                    locations | {"phrase": phrase_hashes, "context": context_hashes}
                ).select(columns)

    column_types = dict(
        texts.select("document.*").dtypes,
        start="int",
        end="int",
        phrase="long",
        context="long",
    )
    return texts.mapInArrow(
        parse_batches, ", ".join(f"{name} {column_types[name]}" for name in columns)
    )


def _hash_contexts(
    data: bytes, offsets: np.ndarray, min_bytes: int, powers: np.ndarray
) -> tuple[np.ndarray, ...]:
    hashes = rolling_hashes(data)
    phrases = parse(hashes, offsets, max_phrase_gap(min_bytes))
    starts = np.append(0, phrases.lasts[:-1] + 1)
    ends = np.minimum(
        phrases.lasts + min_bytes, np.repeat(offsets[1:], np.diff(phrases.offsets))
    )
    valid_indices = np.flatnonzero(ends - starts >= min_bytes)
    prefix_sums = np.cumulative_sum(
        hashes * powers[: len(hashes)], include_initial=True
    )

    def hash_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (
            (prefix_sums[ends - NGRAM_BYTES + 1] - prefix_sums[starts])
            * powers[-1 - starts]
        ).view(np.int64)

    phrase_hashes = hash_ranges(
        phrases.starts[valid_indices + 1], phrases.ends[valid_indices + 1]
    )
    return (
        phrase_hashes,
        hash_ranges(starts[valid_indices], ends[valid_indices]),
        starts[valid_indices],
        ends[valid_indices],
    )


def _build_shards(
    distinct_contexts: DataFrame, texts: DataFrame, shard_contexts: int
) -> DataFrame:
    """Return one row per shard that may contain further repeats, with its contexts and their bytes as ``members``."""
    bucket_stats = distinct_contexts.groupBy("phrase").agg(
        expr("count(*) AS size"), expr("min(copies) AS rarest")
    )
    candidate_contexts = join_skewed(
        distinct_contexts, bucket_stats.filter("size > 1 AND rarest = 1"), "phrase"
    )
    shard_expr = f"if(size > {shard_contexts}, pmod(hash(context), int(ceil(size / {shard_contexts}))), NULL) AS shard"
    ranges_expr = expr(
        f"collect_list(struct(phrase, {shard_expr}, start, end)) AS wanted"
    )
    ranges_by_doc = candidate_contexts.groupBy(expr(DOCUMENT)).agg(ranges_expr)

    member_expr = """named_struct('document', document, 'start', one.start, 'in_shard', one.shard IS NOT NULL,
                             'bytes', substring(whole, one.start + 1, one.end - one.start)) AS member"""
    members_expr = f"transform(array(data), whole -> transform(wanted, one -> struct(one.phrase, one.shard, {member_expr})))[0]"
    texts_with_ranges = enrich_by_key(
        texts, col("document"), ranges_by_doc, may_broadcast=False
    ).filter("wanted IS NOT NULL")
    contexts_with_bytes = texts_with_ranges.selectExpr(f"inline({members_expr})")
    return (
        contexts_with_bytes.groupBy("phrase", "shard")
        .agg(collect_set("member").alias("members"))
        .select("members")
    )


def _find_repeated_spans(
    shards: DataFrame, schema_template: DataFrame, min_bytes: int
) -> DataFrame:
    schema = schema_template.selectExpr(
        "*", "binary(NULL) AS string"
    ).schema.toNullable()
    spans = shards.mapInArrow(partial(_sort_shards, min_bytes), schema)
    spans = materialize_and_cleanup(spans.withColumn("string", unhex(md5("string"))))
    within_shard_repeats = spans.filter("string IS NULL")
    candidates = spans.filter("string IS NOT NULL")
    cross_shard_repeats = join_skewed(
        candidates,
        candidates.groupBy("string").count().filter("count > 1"),
        "string",
        "left_semi",
    )
    return within_shard_repeats.unionByName(cross_shard_repeats).select(*PLACE)


def _sort_shards(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the ranges repeated within a shard and, for multi-shard buckets, each distinct ``string`` once."""
    for members in (
        batch_slice.flatten()
        for batch in batches
        for batch_slice in iter_slices(batch["members"], CONTEXTS_AT_ONCE)
    ):
        data, offsets = flatten_bytes(members.field("bytes"))
        suffix_starts = suffix_array(
            data, offsets, max_phrase_gap(min_bytes), shortest=min_bytes
        )
        substrings = byte_rows(data, suffix_starts, min_bytes)
        equals_previous = np.append(
            False, (substrings[1:] == substrings[:-1]).all(axis=1)
        )

        is_repeat = np.zeros(len(data), np.int8)
        is_repeat[suffix_starts[equals_previous | np.roll(equals_previous, -1)]] = 1
        run_starts, run_ends = (
            np.flatnonzero(np.diff(is_repeat, prepend=0)).reshape(-1, 2).T
        )
        yield _to_document_ranges(
            members,
            offsets,
            run_starts,
            run_ends - 1 + min_bytes,
            pa.nulls(len(run_starts)),
        )

        is_sharded = np.repeat(
            members.field("in_shard").to_numpy(zero_copy_only=False), np.diff(offsets)
        )
        is_candidate = is_sharded[suffix_starts] & ~equals_previous
        yield _to_document_ranges(
            members,
            offsets,
            suffix_starts[is_candidate],
            suffix_starts[is_candidate] + min_bytes,
            as_binary(substrings[is_candidate]),
        )


def _to_document_ranges(
    members: pa.Array,
    offsets: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    substrings: pa.Array,
) -> pa.RecordBatch:
    """Convert ranges in the members' concatenated bytes to ranges in their source documents."""
    member_indices = np.searchsorted(offsets, starts, "right") - 1
    shift = members.field("start").to_numpy()[member_indices] - offsets[member_indices]
    documents = members.field("document").take(member_indices)
    bounds = np.array([starts + shift, ends + shift], np.int32)
    return pa.record_batch(
        [*documents.flatten(), *bounds, substrings.cast(pa.binary())],
        [*PLACE, "string"],
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans.

    Starts and ends are sorted independently; a merged span ends wherever the next start exceeds the current end.
    """
    packed_spans = "collect_set(shiftleft(bigint(start), 32) + end)"
    bounds = spans.groupBy(expr(DOCUMENT)).agg(
        expr(
            f"sort_array(transform({packed_spans}, span -> int(span >> 32))) AS starts"
        ),
        expr(
            f"sort_array(transform({packed_spans}, span -> int(span & {2**32 - 1}))) AS ends"
        ),
    )
    merged_starts = (
        "filter(starts, (start, i) -> (start <= get(ends, i - 1)) IS NOT TRUE)"
    )
    merged_ends = "filter(ends, (stop, i) -> (get(starts, i + 1) <= stop) IS NOT TRUE)"
    merged_spans = f"zip_with({merged_starts}, {merged_ends}, (start, stop) -> named_struct('start', start, 'end', stop))"
    return bounds.selectExpr("document", f"{merged_spans} AS removed_spans")


def _remove_spans(docs: DataFrame) -> DataFrame:
    spans = coalesce("removed_spans", array())

    def concat_remaining_bytes(data: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], length(data))
        segments = zip_with(
            starts,
            ends,
            lambda start, end: data.substr(start + 1, end - start).cast("string"),
        )
        return array_join(segments, "").cast("binary")

    kept_bytes = transform(array(_text_as_binary()), concat_remaining_bytes)[0]
    kept_text = expr("if(text IS NULL, NULL, make_valid_utf8(string(kept_bytes)))")
    return docs.withColumns(
        {"removed_spans": spans, "kept_bytes": kept_bytes}
    ).withColumn("kept_text", kept_text)
