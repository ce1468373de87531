"""MinHash LSH banding over the character shingles of lines, using only DataFrame operations.

Signatures use one-permutation hashing (Shrivastava and Li, "Densifying one permutation hashing via
rotation", 2014). Every shingle is hashed once, the high bits select a bin, and each bin keeps its minimum.
Empty bins are densified with the value of the next non-empty bin.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, array, bit_or, concat, expr, posexplode

BAND_ROWS = 4
# UTF-32 is fixed-width, so the cost of extracting a shingle does not depend on the line's length.
CHARACTER_BYTES = 4
# Updating an aggregate costs more than hashing a shingle, so shingles are batched this many per row.
SHINGLES_PER_ROW = 12
HASH_COLUMNS = [f"h{i}" for i in range(SHINGLES_PER_ROW)]


def band_buckets(lines: DataFrame, shingle_size: int, bands: int) -> DataFrame:
    """Return each distinct ``line_id`` with its LSH ``buckets``, one per band, and its number of ``copies``.

    Two lines with similarity ``s`` share a bucket with a probability of about ``1 - (1 - s ** 4) ** bands``. Exact
    duplicates are combined before the only shuffle, and the signatures preserve its partitioning.
    """
    if bands not in (1, 2, 4, 8, 16):
        raise ValueError("The number of bands must be a power of two up to 16.")
    bins = range(bands * BAND_ROWS)
    distinct_lines = lines.groupBy("line_id").agg(
        any_value("line").alias("line"), expr("count(*) AS copies")
    )
    minima = _bin_minima(_hash_shingles(distinct_lines, shingle_size, "hash"), bins)
    wrapped_minima = minima.withColumn(
        "minima", concat("minima", F.slice("minima", 1, 1))
    )
    # The number of non-empty bins before a bin is the index in minima of the first non-empty bin at or after it.
    signature_exprs = [
        f"get(minima, bit_count(filled & {(1 << bin_index) - 1}L))"
        for bin_index in bins
    ]
    random.Random(0).shuffle(signature_exprs)
    buckets = ", ".join(
        f"xxhash64({band}, {', '.join(signature_exprs[band::bands])})"
        for band in range(bands)
    )
    return wrapped_minima.selectExpr(
        "line_id", f"array({buckets}) AS buckets", "copies"
    )


def _bin_minima(shingle_hashes: DataFrame, bins: range) -> DataFrame:
    """Compute each line's bitmask of ``filled`` bins and their ``minima``. A row updates only the bins it hashes to."""
    low_bits = 32 - bins[-1].bit_length()
    bin_mask = " | ".join(
        f"shiftleft(1L, shiftrightunsigned({name}, {low_bits}))"
        for name in HASH_COLUMNS
    )

    def build_min_expr(bin_index: int) -> str:
        # The XOR maps this bin's hashes to the lowest integers. None of them is 0, which marks an empty bin.
        masked_hashes = ", ".join(
            f"{name} ^ int({(bin_index << low_bits) - 2**31})" for name in HASH_COLUMNS
        )
        return f"nvl(min(least({masked_hashes})) FILTER (WHERE touched & shiftleft(1L, {bin_index}) <> 0), 0)"

    return (
        shingle_hashes.withColumn("touched", expr(bin_mask))
        .groupBy("line_id")
        .agg(
            expr(
                f"array_remove(array({', '.join(map(build_min_expr, bins))}), 0) AS minima"
            ),
            bit_or("touched").alias("filled"),
            F.max("copies").alias("copies"),
        )
    )


def shingle_lists(
    df: DataFrame,
    key_columns: Sequence[str],
    line_columns: Sequence[str],
    shingle_size: int,
) -> DataFrame:
    """For each distinct key, collect the 64-bit shingle hashes of each of ``line_columns``, including duplicates.

    This is several times faster than ``transform``, which does not support Spark code generation.
    """
    stacked = df.select(
        *key_columns, posexplode(array(*line_columns)).alias("side", "line")
    )
    format_collect_expr = f"flatten(collect_list(array({', '.join(HASH_COLUMNS)})) FILTER (WHERE side = {{}})) AS {{}}".format
    aggregations = [
        expr(format_collect_expr(side, name)) for side, name in enumerate(line_columns)
    ]
    return (
        _hash_shingles(stacked, shingle_size, "xxhash64")
        .groupBy(*key_columns)
        .agg(*aggregations)
    )


def _hash_shingles(df: DataFrame, shingle_size: int, hash_function: str) -> DataFrame:
    """Explode each ``line`` into rows of ``HASH_COLUMNS``, padded with its last shingle. A short line is one shingle."""
    other_columns = df.drop("line").columns
    shingle_bytes = CHARACTER_BYTES * int(shingle_size)
    last_start = f"greatest(length(wide) - {shingle_bytes - 1}, 1) AS last"
    encoded = df.selectExpr(
        *other_columns, "encode(line, 'UTF-32') AS wide", last_start
    )
    shingle_batches = encoded.selectExpr(
        "*",
        f"explode(sequence(1, last, {CHARACTER_BYTES * SHINGLES_PER_ROW})) AS first",
    )
    starts = (
        f"least(first + {CHARACTER_BYTES * i}, last)" for i in range(SHINGLES_PER_ROW)
    )
    hash_exprs = (
        f"{hash_function}(substring(wide, {start}, {shingle_bytes})) AS {name}"
        for start, name in zip(starts, HASH_COLUMNS)
    )
    return shingle_batches.selectExpr(*other_columns, *hash_exprs)
