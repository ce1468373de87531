"""Join helpers that keep tasks balanced when keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from hoopframe.session import BROADCAST_BYTES

# The Bloom filter is stored as a table of indexed 64-bit words. Each key sets a few bits in one word.
BLOOM_WORD_BYTES = 16
BLOOM_KEYS_PER_WORD = 3
BLOOM_BITS_PER_KEY = 6


def join_skewed(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join in a way that lets adaptive query execution (AQE) split hot keys across tasks.

    Spark splits a skewed partition only when both sides come directly from a shuffle and no downstream step
    relies on the partitioning. A side that was just grouped by the join key prevents this, which is typical
    of lookup tables. Adding a hash of the key to the join keys forces a fresh shuffle on both sides.
    For outer joins, put the skewed side on the left.
    """
    keys = [on] if isinstance(on, str) else list(on)
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for key in keys:
        if left_types[key] != right_types[key]:
            raise TypeError(
                f"Join key {key} is {left_types[key]} on one side, {right_types[key]} on the other."
            )
    hash_expr = f"xxhash64({', '.join(keys)}) AS _route"
    return (
        left.selectExpr("*", hash_expr)
        .join(right.selectExpr("*", hash_expr), ["_route", *keys], how)
        .drop("_route")
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the estimated size of ``df`` is within the limit, or a sort-merge join if not.

    This triggers a Spark job, so ``df`` should be checkpointed or cheap to compute.
    """
    return broadcast_if_size_fits(df, _estimate_size_bytes(df))


def broadcast_if_size_fits(df: DataFrame, size_bytes: int) -> DataFrame:
    """Apply the same hint as ``broadcast_if_small``, using ``size_bytes`` as a known upper bound on the size."""
    return (
        broadcast(df)
        if size_bytes <= BROADCAST_BYTES.value(df.sparkSession)
        else df.hint("merge")
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Prefilter ``df`` to the keys in ``keys_df`` without shuffling it. A later join must do the exact filtering.

    If the keys are too large to broadcast, a Bloom filter within the same size limit is broadcast instead. It
    keeps every matching row plus some false positives, whose rate rises as the filter saturates.
    """
    max_bytes = BROADCAST_BYTES.value(df.sparkSession)
    if _estimate_size_bytes(keys_df) <= max_bytes:
        return df.join(broadcast(keys_df), keys_df.columns, "left_semi")
    if max_bytes < BLOOM_WORD_BYTES:
        return df
    num_words = min(
        1 + keys_df.count() // BLOOM_KEYS_PER_WORD, max_bytes // BLOOM_WORD_BYTES
    )
    types = dict(df.dtypes)
    key_expr = ", ".join(
        f"try_cast({name} AS {types[name]})" for name in keys_df.columns
    )
    word_index = f"pmod(xxhash64({key_expr}), {num_words})"
    bit_positions = (
        f"int(shiftright(xxhash64({key_expr}, 1), {6 * n}) & 63)"
        for n in range(BLOOM_BITS_PER_KEY)
    )
    bitmask = " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    bloom_filter = keys_df.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    return df.join(
        broadcast(bloom_filter),
        F.expr(f"_word = {word_index} AND (_bits | {bitmask}) = _bits"),
        "left_semi",
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` ahead of a step that is compute-heavy relative to its input size.

    An explicit partition count stops AQE from coalescing the small partitions into a few long-running tasks.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    row_size_expr = " + ".join(
        _byte_size_sql(field.name, field.dataType) for field in df.schema
    )
    return df.selectExpr(f"coalesce(sum({row_size_expr}), 0)").first()[0]


def _byte_size_sql(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _byte_size_sql(f"{expr}.{field.name}", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        return f"coalesce(aggregate({expr}, 24L, (total, item) -> total + {_byte_size_sql('item', data_type.elementType)}), 8L)"
    return "8L"
