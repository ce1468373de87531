"""End-to-end jobs that build reports from raw files."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hoopframe.jobs.loading import load_delivery, set_aside_case_files
from hoopframe.operators.bios import UNKNOWN_POSITION, get_first_bios
from hoopframe.operators.careers import career_stats
from hoopframe.operators.case_parsing import explode_cases, parse_case_files
from hoopframe.operators.csv_parsing import BIOS_LAYOUT, STATS_LAYOUT
from hoopframe.operators.evaluation import (
    CASE_RESULT_COLUMNS,
    run_reports,
    get_distinct_runs,
    score_runs,
    summarise_runs,
)
from hoopframe.operators.joins import join_skewed
from hoopframe.sources.catalog import Namespace
from hoopframe.sources.files import read_case_files, read_delivery
from hoopframe.sources.tables import run_concurrently, write_json, write_table
from hoopframe.sources.workspace import materialize


def write_career_report(
    spark: SparkSession,
    delivery_dir: str,
    output: str,
    namespace: str = "hoopframe_delivery",
) -> DataFrame:
    """Load statistics and biography files from ``delivery_dir`` into catalog tables and write ``career_report``."""
    layouts = (STATS_LAYOUT, BIOS_LAYOUT)
    lines = read_delivery(spark, delivery_dir, [layout.source for layout in layouts])
    stats, bios = load_delivery(
        lines, output, layouts, Namespace(spark, namespace, output).create()
    ).values()
    positions = get_first_bios(bios.accepted, "position").selectExpr(
        "*", "true AS has_bio"
    )
    report = (
        career_stats(stats.accepted)
        .join(positions, "player", "left")
        .selectExpr(
            "player",
            f"if(has_bio, position, '{UNKNOWN_POSITION}') AS position",
            "seasons",
            "ppg",
            "rpg",
            "apg",
        )
    )
    return write_table(report, output, "career_report")


class EvaluationReport(NamedTuple):
    case_results: DataFrame
    run_summaries: DataFrame


def report_runs(
    cases: DataFrame,
    responses: DataFrame,
    output: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Build one report per run of stored cases, with case results, summary metrics and ``timestamp`` in epoch seconds.

    If ``output`` is set, each report is written to ``run_reports`` as a JSON document and read back.
    """
    generated_at = (as_of or datetime.now(timezone.utc)).timestamp()
    reports = run_reports(score_runs(cases, responses)).withColumn(
        "timestamp", lit(generated_at)
    )
    return write_json(reports, output, "run_reports") if output else reports


def write_case_report(
    cases: DataFrame, responses: DataFrame, output: str, as_of: datetime | None = None
) -> EvaluationReport:
    """Write ``case_results`` and timestamped ``run_summaries`` for stored cases.

    The output is flat JSON, so it scales to suites of any size.
    """
    scored = materialize(score_runs(cases, responses))
    results = scored.select("run_id", "case_id", *CASE_RESULT_COLUMNS)
    summaries = summarise_runs(scored).withColumn(
        "timestamp", lit(as_of or datetime.now(timezone.utc))
    )
    tables = {"case_results": results, "run_summaries": summaries}
    writes = [partial(write_json, df, output, name) for name, df in tables.items()]
    return EvaluationReport(*run_concurrently(cases.sparkSession, *writes))


def evaluate_case_files(
    case_files: str | DataFrame,
    responses: DataFrame,
    output: str | None = None,
    as_of: datetime | None = None,
) -> EvaluationReport:
    """Score recorded responses against JSON case files, given as a path or a DataFrame of file contents.

    If ``output`` is set, ``case_results`` and ``run_summaries`` are written there as JSON and read back, and
    malformed files are quarantined. Summaries are timestamped with ``as_of``, which defaults to the current time.
    """
    spark = responses.sparkSession
    files = (
        read_case_files(spark, case_files)
        if isinstance(case_files, str)
        else case_files
    )
    files = materialize(parse_case_files(files))
    scored = materialize(score_runs(explode_cases(files), responses))
    results = scored.select("run_id", "suite_id", "case_no", *CASE_RESULT_COLUMNS)

    # A suite without cases has no scores, but its runs are still reported.
    runs = join_skewed(
        get_distinct_runs(responses),
        files.filter("NOT rejected"),
        "suite_id",
        "left_semi",
    )
    summaries = runs.join(
        summarise_runs(scored), ["run_id", "suite_id"], "left"
    ).fillna(0, ["cases", "answered"])
    summaries = summaries.withColumn(
        "timestamp", lit(as_of or datetime.now(timezone.utc))
    )
    if output:
        results, summaries, _ = run_concurrently(
            spark,
            partial(write_json, results, output, "case_results"),
            partial(write_json, summaries, output, "run_summaries"),
            partial(set_aside_case_files, files, output),
        )
    return EvaluationReport(results, summaries)
