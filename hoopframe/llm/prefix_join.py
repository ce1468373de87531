"""Sort-merge range join of strings to all their prefixes in another table.

In sorted order, the strings with a given prefix form one contiguous interval starting at that prefix, and any two
such intervals are nested or disjoint. A single scan with a stack of open intervals therefore finds all matches.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, xxhash64

from hoopframe.llm.columns import with_kernel
from hoopframe.sources.workspace import materialize

RANGES_PER_PARTITION = 4
SAMPLES_PER_RANGE = 10


def join_prefixes(keys: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join each distinct ``key`` to every distinct ``prefix`` that it starts with. Nulls never match.

    Both tables may be of any size. The distinct keys are partitioned into ranges of roughly equal size, so neither a
    hot key nor a prefix that matches most keys causes skew. A prefix is replicated to every range that it overlaps.
    """
    keys = materialize(keys.select("key").dropna().distinct())
    boundaries = _sample_range_boundaries(keys)

    def find_overlapping_ranges(values: pa.Array) -> list[list[int]]:
        strings = values.to_pylist()
        first_ranges = [bisect_right(boundaries, string) for string in strings]
        return [
            first_ranges,
            [
                _find_last_range(boundaries, string, first_range)
                for string, first_range in zip(strings, first_ranges)
            ],
        ]

    events = keys.selectExpr("key", "false AS opens")
    events = events.union(
        prefixes.select("prefix").dropna().distinct().selectExpr("prefix", "true")
    )
    events = with_kernel(
        events, col("key"), find_overlapping_ranges, "first int, last int"
    )
    events_by_range = events.selectExpr(
        "explode(sequence(first, if(opens, last, first))) AS part", "key", "opens"
    )
    sorted_events = events_by_range.repartition("part").sortWithinPartitions(
        "part", "key", desc("opens")
    )
    matches = sorted_events.mapInArrow(
        _match_sorted_prefixes, "key string, prefixes array<string>"
    )
    return matches.select("key", explode("prefixes").alias("prefix"))


def _sample_range_boundaries(keys: DataFrame) -> list[str]:
    """Estimate range boundaries from a bounded sample. They affect load balancing only, not the result."""
    n_ranges = RANGES_PER_PARTITION * int(
        keys.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample = keys.orderBy(xxhash64("key")).limit(n_ranges * SAMPLES_PER_RANGE).collect()
    return sorted(row.key for row in sample)[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]


def _find_last_range(boundaries: list[str], prefix: str, first_range: int) -> int:
    last_range = first_range
    while last_range < len(boundaries) and boundaries[last_range].startswith(prefix):
        last_range += 1
    return last_range


def _match_sorted_prefixes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    prefix_stack, current_range_id = [], None
    for batch in batches:
        keys, matches = [], []
        for range_id, key, is_prefix in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            if range_id != current_range_id:
                prefix_stack, current_range_id = [], range_id
            while prefix_stack and not key.startswith(prefix_stack[-1]):
                prefix_stack.pop()
            if is_prefix:
                prefix_stack.append(key)
            elif prefix_stack:
                keys.append(key)
                matches.append(list(prefix_stack))
        yield pa.record_batch(
            [keys, matches],
            pa.schema({"key": pa.string(), "prefixes": pa.list_(pa.string())}),
        )
