"""Assistant evaluation: scores, reports, regressions and serving metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopframe.jobs import reports
from hoopframe.operators import evaluation, serving
from hoopframe.sources.tables import read_table, read_tables
from hoopframe.sources.workspace import make_temp_path


def _read_cases_and_responses(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "test_cases", "agent_responses")


def eval_criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each success criterion was met, per test case and run."""
    return evaluation.check_criteria(*_read_cases_and_responses(spark, data_dir))


def eval_case_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of criteria met and the response time, per test case and run."""
    return evaluation.case_scores(*_read_cases_and_responses(spark, data_dir))


def eval_suite_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean success rate and response time for each run."""
    return evaluation.summarise_runs(
        evaluation.score_runs(*_read_cases_and_responses(spark, data_dir))
    )


def write_report_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the scores of the stored test cases and a summary of each run as JSON, and read the scores back."""
    cases, responses = _read_cases_and_responses(spark, data_dir)
    return reports.write_case_report(
        cases, responses, output or make_temp_path(spark, "report")
    ).case_results


def eval_run_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one JSON report per run of the stored test cases, with case results, summary metrics and a timestamp."""
    return reports.report_runs(
        *_read_cases_and_responses(spark, data_dir),
        output or make_temp_path(spark, "report"),
    )


def eval_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the suites defined in JSON case files, and write case results and run summaries as JSON."""
    case_files, responses = read_tables(
        spark, data_dir, "case_files", "agent_responses"
    )
    report = reports.evaluate_case_files(
        case_files, responses, output or make_temp_path(spark, "report")
    )
    return report.run_summaries.select(
        "run_id", "suite_id", "cases", "overall_success_rate", "average_response_time"
    )


def eval_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find test cases that scored lower than in the previous run of their suite."""
    return evaluation.find_regressions(*_read_cases_and_responses(spark, data_dir))


def eval_flaky_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flaky test cases, whose scores both increase and decrease across runs."""
    return evaluation.find_flaky_cases(*_read_cases_and_responses(spark, data_dir))


def eval_criterion_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each expected phrase is missing from the assistant's responses."""
    return evaluation.count_criterion_failures(
        *_read_cases_and_responses(spark, data_dir)
    )


def eval_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily peak concurrency and the number of requests over the serving limit."""
    return serving.compute_peak_concurrency(
        read_table(spark, data_dir, "agent_responses")
    )


def approx_response_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate median and tail response times per day."""
    return serving.estimate_response_time_quantiles(
        read_table(spark, data_dir, "agent_responses")
    )
