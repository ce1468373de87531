"""Jobs that load source files into typed tables. Reruns overwrite each table rather than appending.

Each job returns its accepted and rejected rows, both read back from storage.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from hoopframe.operators.case_parsing import explode_cases, parse_case_files
from hoopframe.operators.csv_parsing import LAYOUTS, CsvLayout, parse_lines
from hoopframe.operators.quality import with_rule_violations
from hoopframe.sources.catalog import Namespace
from hoopframe.sources.tables import ValidationResult, run_concurrently, write_table
from hoopframe.sources.workspace import materialize


def load_csv(
    lines: DataFrame, layout: CsvLayout, output: str, namespace: Namespace | None = None
) -> ValidationResult:
    """Load the layout's table, into ``namespace`` if given, and quarantine malformed lines in ``<table>_rejected``."""
    accepted, rejected = parse_lines(lines, layout)
    write_accepted = (
        partial(namespace.write, accepted)
        if namespace
        else partial(write_table, accepted, output)
    )
    write_rejected = partial(write_table, rejected, output, f"{layout.table}_rejected")
    return ValidationResult(
        *run_concurrently(
            lines.sparkSession, partial(write_accepted, layout.table), write_rejected
        )
    )


def load_delivery(
    lines: DataFrame,
    output: str,
    layouts: Sequence[CsvLayout] = LAYOUTS,
    namespace: Namespace | None = None,
) -> dict[str, ValidationResult]:
    """Run ``load_csv`` for each layout and return the results keyed by table name."""
    loads = [partial(load_csv, lines, layout, output, namespace) for layout in layouts]
    return dict(
        zip(
            (layout.table for layout in layouts),
            run_concurrently(lines.sparkSession, *loads),
        )
    )


def load_case_files(files: DataFrame, output: str) -> ValidationResult:
    """Write parsed cases to ``test_cases`` and quarantine malformed files in full in ``case_files_rejected``."""
    parsed = materialize(parse_case_files(files))
    write_accepted = partial(write_table, explode_cases(parsed), output, "test_cases")
    return ValidationResult(
        *run_concurrently(
            files.sparkSession,
            write_accepted,
            partial(set_aside_case_files, parsed, output),
        )
    )


def set_aside_case_files(parsed_files: DataFrame, output: str) -> DataFrame:
    return write_table(
        parsed_files.filter("rejected").select("suite_id", "content"),
        output,
        "case_files_rejected",
    )


def write_validated_stats(stats: DataFrame, output: str) -> ValidationResult:
    """Write each statistics row once, with its rule violations, to ``validated_stats``, partitioned by ``verdict``."""
    validated = with_rule_violations(stats).selectExpr(
        "*", "if(size(problems) = 0, 'clean', 'rejected') AS verdict"
    )
    stored = write_table(validated, output, "validated_stats", partition_by=["verdict"])
    clean, rejected = (
        stored.filter(f"verdict = '{verdict}'").drop("verdict")
        for verdict in ("clean", "rejected")
    )
    return ValidationResult(clean.drop("problems"), rejected)


def publish_tables(
    tables: Mapping[str, DataFrame], namespace: Namespace
) -> dict[str, DataFrame]:
    """Write the named tables to a catalog namespace, creating it if missing, and read them back."""
    namespace.create()
    writes = [partial(namespace.write, df, name) for name, df in tables.items()]
    return dict(zip(tables, run_concurrently(namespace.spark, *writes)))
