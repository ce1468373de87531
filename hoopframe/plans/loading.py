"""Loading, publishing and correcting the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopframe.jobs import corrections, derived, loading, reports
from hoopframe.operators import case_parsing, csv_parsing, describe, linking
from hoopframe.sources.catalog import Namespace
from hoopframe.sources.schemas import PLAYER_TABLES, STAT_FIELDS
from hoopframe.sources.tables import read_table, read_tables, write_table
from hoopframe.sources.workspace import make_temp_path


def _load(
    spark: SparkSession,
    data_dir: str,
    layout: csv_parsing.CsvLayout,
    output: str | None,
) -> DataFrame:
    lines = read_table(spark, data_dir, "csv_lines")
    return loading.load_csv(
        lines, layout, output or make_temp_path(spark, "load")
    ).accepted


def load_season_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the statistics CSV files into a typed table."""
    return _load(spark, data_dir, csv_parsing.STATS_LAYOUT, output)


def load_player_bios(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the biography CSV files, with a surrogate key that orders players who share a name."""
    return _load(spark, data_dir, csv_parsing.BIOS_LAYOUT, output)


def load_player_origins(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the birthplace CSV files, keeping their fields as strings."""
    return _load(spark, data_dir, csv_parsing.ORIGINS_LAYOUT, output)


def ingest_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest all CSV files and return the non-null count for each column of each table."""
    loaded = loading.load_delivery(
        read_table(spark, data_dir, "csv_lines"),
        output or make_temp_path(spark, "load"),
    )
    tables = {
        layout.table: loaded[layout.table].accepted.select(*layout.fields)
        for layout in csv_parsing.LAYOUTS
    }
    return describe.count_non_nulls(tables)


def csv_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted, rejected and empty lines per CSV file, and detect duplicate files."""
    return csv_parsing.audit_files(read_table(spark, data_dir, "csv_lines"))


def csv_career_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the CSV files into catalog tables and write a career report."""
    return reports.write_career_report(
        spark, data_dir, output or make_temp_path(spark, "career-report")
    )


def read_cases_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test cases from all valid JSON case files, without writing them."""
    return case_parsing.explode_cases(
        case_parsing.parse_case_files(read_table(spark, data_dir, "case_files"))
    )


def load_test_cases(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the JSON case files into a table and return the cases, plus one rejected row per malformed file."""
    files = read_table(spark, data_dir, "case_files")
    cases, malformed_files = loading.load_case_files(
        files, output or make_temp_path(spark, "cases")
    )
    rejected = malformed_files.selectExpr(
        "suite_id", "-1 AS case_no", "true AS rejected"
    )
    return cases.selectExpr("*", "false AS rejected").unionByName(
        rejected, allowMissingColumns=True
    )


def catalog_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the three player tables to the ``hoopframe`` namespace, then read them back and count non-null values."""
    tables = {name: read_table(spark, data_dir, name) for name in PLAYER_TABLES}
    namespace = Namespace(
        spark, "hoopframe", output or make_temp_path(spark, "catalog")
    )
    return describe.count_non_nulls(loading.publish_tables(tables, namespace))


def stats_with_bio(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write statistics joined to biographies, partitioned by season."""
    stats, bios = read_tables(spark, data_dir, "season_stats", "player_bios")
    return derived.write_stats_with_bio(
        stats, bios, output or make_temp_path(spark, "wide")
    )


def season_stats_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert corrected and new rows into the statistics table."""
    stats, updates = read_tables(spark, data_dir, "season_stats", "stat_updates")
    table = corrections.store_corrected_stats(
        stats, updates, output or make_temp_path(spark, "corrected")
    )
    return table.selectExpr("stat_id", *STAT_FIELDS, "outcome")


def career_table_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write career averages, then incrementally refresh the players affected by corrections."""
    stats, updates = read_tables(spark, data_dir, "season_stats", "stat_updates")
    return corrections.store_careers(
        stats, output or make_temp_path(spark, "careers"), updates
    )


def link_player_sources(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each statistics row with its best-matching biography and birthplace, joined on normalised player name."""
    linked = linking.link_sources(*read_tables(spark, data_dir, *PLAYER_TABLES))
    return write_table(
        linked, output or make_temp_path(spark, "linked"), "linked_stats"
    )
