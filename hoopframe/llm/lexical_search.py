"""Exact BM25 ranking of a full corpus for many query items at once, using dual-tree search.

Items are split into size-bounded batches, and each batch's tree is sent to every task. A single pass reduces each
document to its term frequencies for the batch's vocabulary, so neither texts nor postings are shuffled. Tasks
then build a tree over each block of documents and traverse it together with the item tree.

Documents are searched in rounds, each many times larger than all previous ones. The top-k scores so far set the next
round's score floors, which prune most node pairs and keep task output small regardless of corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    size,
    xxhash64,
)

from hoopframe.llm.columns import extract_words, sanitize_text, with_kernel
from hoopframe.llm.flat import (
    NOT_ALPHANUMERIC,
    unflatten_bytes,
    unflatten_lists,
    find_words,
    flatten_bytes,
    flatten_lists,
    segment_ids,
)
from hoopframe.llm.maxima_tree import DocumentTree, ItemTree, SparseRows, traverse
from hoopframe.operators.ranking import with_running_total, top_n_per_group
from hoopframe.sources.workspace import materialize

BATCH_BYTES = 4 << 20
# Maximum block size, measured as documents times distinct terms.
BLOCK_CELLS = 1 << 22
WAVE_GROWTH = 32
# The first round covers at least this many documents per requested result.
FIRST_WAVE_DEPTH = 20
BEST_FIRST = ("score DESC", "doc_id NULLS LAST")
BEST_FIRST_BY_ITEM = [
    ("item", "ascending"),
    ("score", "descending"),
    ("doc_id", "ascending"),
]


@dataclass(frozen=True)
class Bm25:
    """Integer BM25 scoring, so summation order cannot affect ties. ``holders`` is each term's document frequency."""

    n_documents: int
    n_terms: int
    holders: np.ndarray
    k1_tenths: int
    b_percent: int

    def weights(self) -> np.ndarray:
        idf_ratios = (2 * self.n_documents + 2) / (2 * self.holders + 1)
        return np.array(
            [math.floor(1000 * math.log(ratio)) for ratio in idf_ratios], np.int64
        )

    def impacts(self, block: pa.RecordBatch) -> SparseRows:
        """Return the BM25 term frequency factor for each document and term, in millionths."""
        (terms, offsets), (term_freqs, _) = flatten_lists(
            block["terms"]
        ), flatten_lists(block["counts"])
        scaled_lengths = [
            self.b_percent * n * self.n_documents // self.n_terms
            for n in block["n_terms"].to_pylist()
        ]
        length_norms = self.k1_tenths * (
            100 - self.b_percent + np.array(scaled_lengths, np.int64)
        )
        term_freqs = term_freqs.astype(np.int64)
        return SparseRows(
            terms,
            10**9
            * term_freqs
            // (1000 * term_freqs + length_norms[segment_ids(offsets)]),
            offsets,
        )


def search_documents(
    docs: DataFrame,
    items: DataFrame,
    limit: int = 50,
    k1: float = 2.0,
    b: float = 0.5,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return ``item_id``, ``rank``, ``doc_id`` and ``score`` for the top ``limit`` documents per query item.

    Items have ``item_id`` and ``text``. Terms are runs of ASCII alphanumeric and non-ASCII characters, with
    A-Z lower-cased. Scores are BM25 in billionths, summed over the item's distinct terms, with ``k1`` rounded
    to one decimal and ``b`` to two. Only positive scores are returned, and ties go to the lower ``doc_id``,
    nulls last. ``batch_bytes`` limits the size of the terms broadcast at once and does not affect the result.

    Documents that are null or have no terms are excluded from the corpus, and such items match nothing. Duplicate
    documents are counted and returned separately. Items with the same id, including null, have their terms merged.
    Either input may be empty. Each text is loaded in full and must fit in task memory.
    """
    if limit < 1 or k1 < 0 or not 0 <= b <= 1:
        raise ValueError(
            "A search needs a limit of 1 or more, a k1 of 0 or more and a b from 0 to 1."
        )
    docs = docs.select("doc_id", "text")
    batch_results = [
        _search_batch(docs, batch, limit, k1, b)
        for batch in _iter_item_batches(items, batch_bytes)
    ]
    empty_result_exprs = (
        "item_id",
        "0 AS rank",
        f"cast(NULL AS {docs.dtypes[0][1]}) AS doc_id",
        "0L AS score",
    )
    return reduce(
        DataFrame.unionByName,
        batch_results,
        items.selectExpr(*empty_result_exprs).limit(0),
    )


def _iter_item_batches(items: DataFrame, batch_bytes: int) -> Iterator[pa.Table]:
    """Yield each item's ``item_id`` and distinct ``terms`` in batches of about ``batch_bytes``."""
    grouped_terms = (
        items.select("item_id", explode(extract_words()).alias("term"))
        .distinct()
        .groupBy("item_id")
    )
    item_terms = grouped_terms.agg(
        expr("collect_list(term) AS terms"), expr("sum(8 + octet_length(term)) AS size")
    )
    batched_items = with_running_total(
        materialize(item_terms), [], ["item_id"], "size", "total"
    )
    batched_items = materialize(
        batched_items.selectExpr(
            "item_id", "terms", f"(total - size) DIV {int(batch_bytes)} AS batch"
        )
    )
    for (batch_id,) in batched_items.select("batch").distinct().collect():
        yield batched_items.filter(col("batch") == batch_id).toArrow()


def _search_batch(
    docs: DataFrame, batch: pa.Table, limit: int, k1: float, b: float
) -> DataFrame:
    term_lists = batch["terms"].combine_chunks()
    encoded = term_lists.flatten().cast(pa.binary()).dictionary_encode()
    count_terms = partial(_count_terms, encoded.dictionary)
    counts_schema = "n_terms long, terms array<int>, counts array<int>"
    term_counts = materialize(
        with_kernel(docs, sanitize_text(), count_terms, counts_schema)
        .drop("text")
        .filter("n_terms > 0")
    )
    model = Bm25(
        *_corpus_statistics(term_counts, len(encoded.dictionary)),
        round(10 * k1),
        round(100 * b),
    )
    term_ids = encoded.indices.to_numpy()
    tree = ItemTree(
        SparseRows(term_ids, model.weights()[term_ids], term_lists.offsets.to_numpy()),
        model.holders,
    )

    top_hits = term_counts.selectExpr("0 AS item", "doc_id", "0L AS score").limit(0)
    floors = np.ones(len(batch), np.int64)
    hit_schema = top_hits.schema.toNullable()
    for split_filter in _progressive_split_filters(model.n_documents, limit):
        search_partition = partial(
            _top_k_per_partition, tree, model, floors.copy(), limit
        )
        hits = term_counts.filter(split_filter & (size("terms") > 0)).mapInArrow(
            search_partition, hit_schema
        )
        top_hits = materialize(
            top_n_per_group(
                hits.union(top_hits.drop("rank")), ["item"], BEST_FIRST, limit
            )
        )
        kth_hits = top_hits.filter(col("rank") == limit).toArrow()
        floors[kth_hits["item"].to_numpy()] = kth_hits["score"].to_numpy()
    item_id_lookup = pa.table(
        {"item": np.arange(len(batch), dtype=np.int32), "item_id": batch["item_id"]}
    )
    return top_hits.join(
        broadcast(docs.sparkSession.createDataFrame(item_id_lookup)), "item"
    ).drop("item")


def _count_terms(vocabulary: pa.Array, texts: pa.Array) -> list:
    """Return each text's total term count, and the ids and frequencies of its in-vocabulary terms."""
    data, offsets = flatten_bytes(texts)
    words = find_words(data, offsets, NOT_ALPHANUMERIC)
    gaps_and_words = unflatten_bytes(
        data.lower(), np.append(0, np.column_stack([words.starts, words.ends]))
    )
    terms = gaps_and_words.take(np.arange(1, len(gaps_and_words), 2))
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    text_term_keys, counts = np.unique(
        (segment_ids(words.offsets) << 32 | term_ids)[term_ids >= 0], return_counts=True
    )
    term_offsets = np.searchsorted(text_term_keys >> 32, np.arange(len(texts) + 1))
    return [
        np.diff(words.offsets),
        unflatten_lists(text_term_keys.astype(np.int32), term_offsets),
        unflatten_lists(counts.astype(np.int32), term_offsets),
    ]


def _corpus_statistics(
    term_counts: DataFrame, vocabulary_size: int
) -> tuple[int, int, np.ndarray]:
    doc_freq_table = (
        term_counts.select(explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_freqs = np.zeros(vocabulary_size, np.int64)
    doc_freqs[doc_freq_table["term"].to_numpy()] = doc_freq_table["count"].to_numpy()
    return (
        *term_counts.selectExpr("count(*)", "nvl(sum(n_terms), 0)").first(),
        doc_freqs,
    )


def _progressive_split_filters(n_documents: int, limit: int) -> list[Column]:
    """Return filters that split the documents by hash into disjoint, geometrically growing subsets."""
    steps = int(math.log(max(n_documents / (FIRST_WAVE_DEPTH * limit), 1), WAVE_GROWTH))
    bucket = pmod(xxhash64("doc_id", "n_terms"), lit(WAVE_GROWTH**steps))
    return [
        bucket.between(low, high - 1)
        for low, high in pairwise([0, *(WAVE_GROWTH**n for n in range(steps + 1))])
    ]


def _top_k_per_partition(
    tree: ItemTree,
    model: Bm25,
    floors: np.ndarray,
    limit: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each item's top documents in a partition that meet its score floor, raising the floors after each block."""
    floors, top_hits = floors.copy(), []
    for block in (block for batch in batches for block in _split_into_blocks(batch)):
        candidates = traverse(
            tree, DocumentTree(model.impacts(block), model.holders), floors
        )
        if hits := [
            _top_k_with_ties(item, documents, scores, limit)
            for item, documents, scores in candidates
        ]:
            items, documents, scores = map(np.concatenate, zip(*hits))
            top_hits.append(
                pa.record_batch(
                    {
                        "item": items,
                        "doc_id": block["doc_id"].take(documents),
                        "score": scores,
                    }
                )
            )
            ranked = pa.concat_batches(top_hits).sort_by(BEST_FIRST_BY_ITEM)
            items = ranked["item"].to_numpy()
            ranks = np.arange(1, len(items) + 1) - np.searchsorted(items, items)
            floors[items[ranks == limit]] = ranked["score"].to_numpy()[ranks == limit]
            top_hits = [ranked.filter(ranks <= limit)]
    yield from top_hits


def _top_k_with_ties(
    item: int, documents: np.ndarray, scores: np.ndarray, limit: int
) -> tuple[np.ndarray, ...]:
    in_top_k = scores >= np.sort(scores)[-limit:][0]
    return (
        np.full(np.count_nonzero(in_top_k), item, np.int32),
        documents[in_top_k],
        scores[in_top_k],
    )


def _split_into_blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if (
        len(batch) > 1
        and len(batch) * pc.count_distinct(batch["terms"].flatten()).as_py()
        > BLOCK_CELLS
    ):
        yield from _split_into_blocks(batch.slice(0, len(batch) // 2))
        yield from _split_into_blocks(batch.slice(len(batch) // 2))
    elif len(batch):
        yield batch
