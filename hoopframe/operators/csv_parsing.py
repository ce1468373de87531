"""Parse the lines of source CSV files into typed rows.

Spark's CSV reader applies one column order to all files and does not report the line number of a malformed
record. Here every line is joined to its own file's header (line 0) and keeps its line number.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    explode,
    expr,
    lit,
    regexp_replace,
    transform,
)

from hoopframe.functions.csv_fields import split_fields, cast_field
from hoopframe.operators.joins import broadcast_if_small, join_skewed
from hoopframe.operators.ranking import number_rows
from hoopframe.sources.schemas import (
    BIO_FIELDS,
    MEASURES,
    ORIGIN_FIELDS,
    STAT_FIELDS,
    TABLES,
)
from hoopframe.sources.tables import ValidationResult
from hoopframe.sources.workspace import materialize

FILE_KEYS = ["file_id", "source"]
REJECTED_COLUMNS = {**TABLES["csv_lines"], "reason": "string"}
LINE_NUMBER_BITS = 32
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


@dataclass(frozen=True)
class CsvLayout:
    """The layout of a CSV source: its target table, schema, header overrides and optional id column."""

    source: str
    table: str
    fields: Mapping[str, str]
    headers: Mapping[str, str]
    id_column: str | None = None

    @property
    def columns(self) -> dict[str, str]:
        """All columns of the loaded table."""
        id_field = {self.id_column: "bigint"} if self.id_column else {}
        return {"file_id": "bigint", "line_no": "int", **id_field, **self.fields}

    def header(self, column: str) -> str:
        return self.headers.get(column, column)


# Layouts of the three CSV sources, with their column-to-header mappings.
STATS_LAYOUT = CsvLayout(
    "seasons_stats",
    "season_stats",
    STAT_FIELDS,
    {
        **{measure: measure.upper() for measure in MEASURES},
        "player": "Player",
        "season": "Year",
        "team": "Tm",
        "games": "G",
        "fg_pct": "FG%",
        "fg3_pct": "3P%",
        "ft_pct": "FT%",
        "ts_pct": "TS%",
        "ws_48": "WS/48",
    },
    "stat_id",
)
BIOS_LAYOUT = CsvLayout(
    "player_data", "player_bios", BIO_FIELDS, {"player": "name"}, "bio_id"
)
ORIGINS_LAYOUT = CsvLayout(
    "players", "player_origins", ORIGIN_FIELDS, {"player": "Player"}
)
LAYOUTS = (STATS_LAYOUT, BIOS_LAYOUT, ORIGINS_LAYOUT)


def _parse_headers(lines: DataFrame) -> DataFrame:
    header_lines = lines.filter("line_no = 0").withColumn(
        "line", regexp_replace("line", f"^{BYTE_ORDER_MARK}", "")
    )
    headers = header_lines.select(*FILE_KEYS, split_fields("line").alias("names"))
    return headers.selectExpr("*", "array_size(names) AS header_fields")


def _build_rejection_reason() -> Column:
    return expr("""CASE WHEN fields IS NULL THEN 'unclosed_quote'
                WHEN header_fields IS NULL THEN 'no_header'
                WHEN size(fields) <> header_fields THEN 'field_count' END""")


def parse_lines(
    lines: DataFrame, layout: CsvLayout, earlier_files: int = 0
) -> ValidationResult:
    """Parse well-formed data lines into typed rows, and reject the other non-empty lines with a ``reason``.

    Invalid values become null. The layout's id packs the file rank into the high bits and the line number into
    the low bits, so it increases with both without sorting the rows. Ranks are offset by ``earlier_files``.
    The lines are not shuffled as long as the headers are small enough to broadcast.
    """
    lines = lines.filter(col("source") == layout.source)
    expected_headers = lit([layout.header(column) for column in layout.fields])
    field_indices = transform(
        expected_headers,
        lambda header: (array_position("names", header) - 1).cast("int"),
    )
    headers = materialize(
        _parse_headers(lines).select(
            *FILE_KEYS, "header_fields", field_indices.alias("places")
        )
    )
    if layout.id_column:
        headers = number_rows(headers, ["source"], ["file_id"], "file_rank")

    joined = join_skewed(
        lines.filter("line_no <> 0 AND line <> ''"),
        broadcast_if_small(headers),
        FILE_KEYS,
        "left",
    )
    # Use explode rather than a plain projection, so that downstream filters do not re-evaluate the split.
    tokenised = joined.select("*", explode(array(split_fields("line"))).alias("fields"))
    validated = tokenised.withColumn("reason", _build_rejection_reason())

    field_exprs = [
        f"get(fields, places[{index}]) AS {column}"
        for index, column in enumerate(layout.fields)
    ]
    raw_rows = validated.filter("reason IS NULL").selectExpr("*", *field_exprs)
    typed_columns = {
        column: cast_field(column, data_type)
        for column, data_type in layout.fields.items()
    }
    if layout.id_column:
        typed_columns[layout.id_column] = expr(
            f"shiftleft(file_rank + {int(earlier_files)}L, {LINE_NUMBER_BITS}) + line_no"
        )
    return ValidationResult(
        accepted=raw_rows.withColumns(typed_columns).selectExpr(*layout.columns),
        rejected=validated.filter("reason IS NOT NULL").selectExpr(*REJECTED_COLUMNS),
    )


def get_max_file_rank(df: DataFrame, layout: CsvLayout) -> int:
    """Return the highest file rank encoded in the ids of loaded rows, for use as ``earlier_files``."""
    if layout.id_column is None:
        return 0
    return df.selectExpr(
        f"coalesce(max({layout.id_column}) >> {LINE_NUMBER_BITS}, 0)"
    ).first()[0]


def normalise_external_table(table: DataFrame, layout: CsvLayout) -> DataFrame:
    """Convert an externally loaded table that uses the CSV header names to this package's schema and ids."""
    columns = []
    for column, data_type in layout.fields.items():
        source_expr = (
            f"`{layout.header(column)}`"
            if layout.header(column) in table.columns
            else "NULL"
        )
        numeric_expr = f"nanvl(try_cast({source_expr} AS double), NULL)"
        columns.append(
            f"try_cast({source_expr if data_type == 'string' else numeric_expr} AS {data_type}) AS {column}"
        )
    if layout.id_column is None:
        return table.selectExpr(*columns)
    return materialize(
        table.selectExpr(
            f"monotonically_increasing_id() AS {layout.id_column}", *columns
        )
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Count each file's lines by status, and set ``copy_of`` on duplicates to the earliest identical file.

    Files are compared by a 128-bit sum of hashes of each line and its position, which allows partial aggregation.
    """
    joined = join_skewed(
        lines,
        broadcast_if_small(materialize(_parse_headers(lines).drop("names"))),
        FILE_KEYS,
        "left",
    )
    validated = joined.withColumn("fields", split_fields("line")).withColumn(
        "reason", _build_rejection_reason()
    )
    status_expr = """CASE WHEN line_no = 0 THEN 'header' WHEN line = '' THEN 'empty_lines'
                      WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS verdict"""
    digests = validated.selectExpr(
        *FILE_KEYS,
        "line_no",
        "header_fields",
        status_expr,
        "unhex(md5(line)) AS digest",
    )
    hash_sums = ", ".join(
        f"sum(cast(xxhash64({seed}, place, digest) AS decimal(20)))" for seed in (1, 2)
    )
    statuses = ("empty_lines", "rejected", "accepted")
    files = (
        number_rows(materialize(digests), FILE_KEYS, ["line_no"], "place")
        .groupBy(*FILE_KEYS)
        .agg(
            expr("max(header_fields) AS header_fields"),
            expr("count_if(verdict <> 'header') AS data_lines"),
            *(
                expr(f"count_if(verdict = '{status}') AS {status}")
                for status in statuses
            ),
            expr(f"concat_ws(':', count(*), {hash_sums}) AS fingerprint"),
        )
    )
    files = materialize(files)
    originals = files.groupBy("source", "fingerprint").agg(
        expr("min(file_id) AS original")
    )
    return join_skewed(files, originals, ["source", "fingerprint"]).selectExpr(
        *FILE_KEYS,
        "header_fields",
        "data_lines",
        *statuses,
        "nullif(original, file_id) AS copy_of",
    )
