"""Small test corpora and assertion helpers. All text is synthetic."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.classic.dataframe import DataFrame as ClassicFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tests.support import assert_same_rows, collect_records

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "conversations": {
        "conv_id": "int64",
        "turn": "int64",
        "role": "string",
        "text": "string",
    },
}
SYLLABLES = "ba be bo da di do fa fe ka ki la li lo ma me mo na ni pa po ra re ri sa so ta te tu va vi".split()
# Column names that the operators use internally, plus two that need quoting.
INTERNAL_COLUMN_NAMES = (
    "document",
    "_result",
    "_match",
    "_found",
    "_route",
    "_document",
    "_others",
    "root",
    "a.b",
    "c`d",
)


def words(num_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: int) -> str:
    return " ".join(words(num_words, seed))


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    parts = text.split(" ")
    for index, word in zip(
        random.Random(seed).sample(range(len(parts)), num_edits), words(num_edits, seed)
    ):
        parts[index] = word
    return " ".join(parts)


EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " \t\r\n\v\f",
        "x",
        "\x00",
        "12 34",
        "two words",
        "Two\nWORDS ",
        "Größe ΣΑΣ İ 東京 🏀\u00a0\u2028end",
    ),
    *("a" * 70_000, "la " * 3000, generate_text(30_000, seed=1)),
]


def arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the named schema, filling omitted trailing columns with nulls."""
    schema = pa.schema(
        {column: pa.type_for_alias(dtype) for column, dtype in SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, "documents", enumerate(texts))


def write_tables(output_dir: Path, **tables: Iterable[Sequence]) -> str:
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def add_conflicting_columns(df: DataFrame, *overwritten_columns: str) -> DataFrame:
    """Add ``INTERNAL_COLUMN_NAMES``, which an operator must preserve, and columns it is expected to overwrite."""
    return df.select(
        "*",
        *(
            lit(name).alias(name)
            for name in (*INTERNAL_COLUMN_NAMES, *overwritten_columns)
        ),
    )


def assert_extra_columns_preserved(rows: Iterable[Mapping]) -> None:
    assert all(row[name] == name for row in rows for name in INTERNAL_COLUMN_NAMES)


def collect_asserting_no_python_udfs(
    build_query: Callable[[], DataFrame],
) -> list[dict]:
    """Collect a query's rows, asserting that neither its final plan nor any checkpointed plan has a Python UDF."""
    with patch.object(
        ClassicFrame, "checkpoint", autospec=True, side_effect=ClassicFrame.checkpoint
    ) as checkpoint_spy:
        result_df = build_query()
    for df in (result_df, *(call.args[0] for call in checkpoint_spy.call_args_list)):
        assert not re.search(
            "Python|InPandas|InArrow",
            df._jdf.queryExecution().optimizedPlan().toString(),
        )
    assert checkpoint_spy.called
    return collect_records(result_df)


def find_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the smallest node ID in each node's connected component, indexed by node ID."""
    component_ids = list(range(num_nodes))
    for src, dst in edges:
        min_label, max_label = sorted((component_ids[src], component_ids[dst]))
        if min_label != max_label:
            component_ids = [
                min_label if label == max_label else label for label in component_ids
            ]
    return component_ids


def assert_matches_sql(result_df: DataFrame, sql: str, input_dir: str) -> None:
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        expected = pa.table(connection.sql(sql))
    assert (
        result_df.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(collect_records(result_df), expected.to_pylist())


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
