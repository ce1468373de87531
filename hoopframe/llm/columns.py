"""Helpers for adding derived columns to DataFrames with arbitrary existing column names."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from fractions import Fraction
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    translate,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from hoopframe.llm.flat import iter_slices
from hoopframe.operators.joins import broadcast_if_small, join_skewed
from hoopframe.session import BROADCAST_BYTES
from hoopframe.sources.workspace import materialize

Kernel = Callable[[pa.Array], Sequence]
ROW_BATCH_SIZE = 64
# Approximate size of a row with a few numeric columns in a broadcast hash table.
HASH_ENTRY_BYTES = 64
WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"


def sanitize_text(name: str = "text") -> Column:
    """Prepare a text column for kernels: nulls become empty strings and invalid UTF-8 becomes replacement characters."""
    return make_valid_utf8(coalesce(col(name), lit("")))


def lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_words() -> Column:
    """Split ``text`` into runs of ASCII alphanumeric and non-ASCII characters, with A-Z lower-cased."""
    return regexp_extract_all(lower_ascii(sanitize_text()), lit(WORD_PATTERN), 0)


def document_key() -> Column:
    """Build a composite key that handles null or duplicate ids. Rows with the same id and text are one document."""
    return struct(col("doc_id"), xxhash64("text").alias("text_hash")).alias("document")


def as_fraction(threshold: float) -> Fraction:
    """Convert a threshold in (0, 1] to a fraction, so that comparisons at the boundary are exact."""
    if not 0 < threshold <= 1:
        raise ValueError(f"A threshold must be above 0 and at most 1, not {threshold}.")
    return Fraction(threshold).limit_denominator(10_000)


def materialize_and_cleanup(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and free its upstream shuffle files now instead of at Spark's next cleanup."""
    return materialize(df, free_shuffles=True)


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_kernel(
    df: DataFrame,
    input_col: Column,
    kernel: Kernel,
    schema: str,
    slice_size: int = 1 << 20,
) -> DataFrame:
    """Add the columns of ``schema`` by running ``kernel``, which returns one array per column, as an Arrow UDF.

    The kernel receives whole values of ``input_col``, about ``slice_size`` bytes or list items at a time, so
    its memory use does not depend on the Arrow batch size. Only ``input_col`` is sent to Python. The
    kernel, with any model it holds, is broadcast once.
    """
    result_type = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(result_type))

    def apply_kernel(values: pa.Array) -> pa.Array:
        columns = [
            pa.array(column, field.type)
            for column, field in zip(kernel(values), arrow_fields, strict=True)
        ]
        return pa.StructArray.from_arrays(columns, fields=arrow_fields)

    @arrow_udf(result_type)
    def run_by_slice(values: pa.Array) -> pa.Array:
        return pa.chunked_array(
            map(apply_kernel, iter_slices(values, slice_size)), pa.struct(arrow_fields)
        ).combine_chunks()

    # Wrapping the UDF in explode() stops Spark from re-evaluating it for each filter on its results.
    result_col = unique_column_name(df, "_result")
    return _unpack_struct(
        df.withColumn(result_col, explode(array(run_by_slice(input_col)))),
        result_col,
        result_type.names,
    )


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Stream each partition in order through ``func``, holding only a few rows at a time as Python objects.

    Lists of numbers or booleans are passed as numpy arrays, and ``func`` may return them as such.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, ROW_BATCH_SIZE)
            for batch in batches
            for start in range(0, len(batch), ROW_BATCH_SIZE)
        )
        for results in batched(
            func(row for chunk in chunks for row in _iter_records(chunk)),
            ROW_BATCH_SIZE,
        ):
            yield pa.RecordBatch.from_pylist(list(results), arrow_schema)

    return df.mapInArrow(map_partition, schema)


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, size_bytes: int, how: str = "inner"
) -> DataFrame:
    """Join ``lookup`` on an integer key, using a broadcast join if it fits and a skew join otherwise.

    ``size_bytes`` is an upper bound on the size of ``lookup``. The broadcast is keyed by the integer alone,
    because with a composite key even a tiny table takes a whole memory page.
    """
    if size_bytes <= BROADCAST_BYTES.value(df.sparkSession):
        return df.join(broadcast(lookup), key, how)
    return join_skewed(df, lookup.hint("merge"), key, how)


def enrich_by_key(
    df: DataFrame, key: Column, lookup: DataFrame, may_broadcast: bool = True
) -> DataFrame:
    """Left join ``lookup``, matching ``key`` to its first column, which must be unique. Unmatched rows get nulls.

    The lookup table is broadcast if its measured size fits. Otherwise both sides are shuffled, which lets
    adaptive execution split a hot key. Disable ``may_broadcast`` if the lookup covers a large share of the rows.
    """
    key_col, *value_cols = lookup.columns
    join_key = unique_column_name(df, "_match")
    struct_col = unique_column_name(df, "_found")
    packed = materialize_and_cleanup(
        lookup.select(
            col(key_col).alias(join_key), struct(*value_cols).alias(struct_col)
        )
    )
    packed = broadcast_if_small(packed) if may_broadcast else packed.hint("merge")
    joined = df.withColumn(join_key, key).join(packed, join_key, "left")
    return _unpack_struct(joined.drop(join_key), struct_col, value_cols)


def transform_preserving_columns(
    docs: DataFrame, func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``func``, which may drop rows and change ``text``, and return exactly the columns of ``docs``.

    The other columns are packed into a struct, so that columns added by ``func`` cannot overwrite them.
    """
    passthrough_cols = [
        col(f"`{name.replace('`', '``')}`") for name in docs.columns if name != "text"
    ]
    transformed = func(
        docs.select("doc_id", "text", struct(*passthrough_cols).alias("_others"))
    )
    return transformed.select(
        *(
            "text" if name == "text" else col("_others")[name].alias(name)
            for name in docs.columns
        )
    )


def _iter_records(batch: pa.RecordBatch) -> Iterator[dict]:
    def convert_column(column: pa.Array) -> Sequence:
        is_numeric_list = pa.types.is_list(column.type) and pa.types.is_primitive(
            column.type.value_type
        )
        return (
            column.to_numpy(zero_copy_only=False)
            if is_numeric_list
            else column.to_pylist()
        )

    names = batch.schema.names
    return (dict(zip(names, row)) for row in zip(*map(convert_column, batch.columns)))


def _unpack_struct(
    df: DataFrame, struct_col: str, field_names: Sequence[str]
) -> DataFrame:
    return df.withColumns({name: col(struct_col)[name] for name in field_names}).drop(
        struct_col
    )
