"""Score the assistant's recorded responses against test cases.

A run is a distinct (``run_id``, ``suite_id``) pair in the responses, and covers every case in its suite.
Responses are matched to cases by name; a retry has a higher id and supersedes the earlier response.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hoopframe.functions.criteria import evaluate_criteria, success_rate
from hoopframe.operators.joins import join_skewed
from hoopframe.operators.ranking import number_rows, top_n_per_group
from hoopframe.sources.workspace import materialize

CASE_RESULT_COLUMNS = (
    "test_name",
    "query",
    "response",
    "success_criteria_met",
    "success_rate",
    "response_time",
)
RUN_MEAN_AGGS = (
    "avg(success_rate) AS overall_success_rate",
    "avg(response_time) AS average_response_time",
)


def get_distinct_runs(responses: DataFrame) -> DataFrame:
    return responses.select("run_id", "suite_id").distinct()


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest response for each run and case name, with its ``response_time``."""
    keys = ["run_id", "suite_id", "name"]
    named_responses = responses.filter("name IS NOT NULL")
    with_duration = named_responses.selectExpr(
        *keys, "response_id", "response", "end_time - start_time AS response_time"
    )
    # Lowercase before any join, so that it runs once per response instead of once per criterion.
    return (
        top_n_per_group(with_duration, keys, ["response_id DESC"], 1)
        .drop("rank")
        .selectExpr("*", "lower(response) AS lowered")
    )


def score(answered_cases: DataFrame) -> DataFrame:
    """Add ``success_criteria_met`` and ``success_rate`` to cases already joined to ``get_latest_responses``."""
    evaluated = answered_cases.withColumn(
        "success_criteria_met", evaluate_criteria("success_criteria", "lowered")
    )
    scored_cases = evaluated.withColumn(
        "success_rate", success_rate("success_criteria_met")
    )
    return scored_cases.withColumnRenamed("name", "test_name").drop(
        "lowered", "success_criteria"
    )


def score_runs(cases: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one scored row per run and case. A case without a response meets none of its criteria."""
    run_cases = join_skewed(get_distinct_runs(responses), cases, "suite_id")
    return score(
        join_skewed(
            run_cases,
            get_latest_responses(responses),
            ["run_id", "suite_id", "name"],
            "left",
        )
    )


def case_scores(cases: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the response, criteria results, success rate and response time for each run and case."""
    return score_runs(cases, responses).select(
        "run_id", "case_id", *CASE_RESULT_COLUMNS
    )


def check_criteria(cases: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per run, case and criterion position ``pos``, with whether the criterion was ``met``."""
    checks = score_runs(cases, responses).selectExpr(
        "*", "posexplode(success_criteria_met) AS (pos, checked)"
    )
    return checks.select(
        "run_id", "case_id", "pos", "test_name", "checked.criterion", "checked.met"
    )


def summarise_runs(scored_cases: DataFrame) -> DataFrame:
    """Aggregate ``score_runs`` output by run. The success rate is a mean over cases, not over pooled criteria."""
    return scored_cases.groupBy("run_id", "suite_id").agg(
        expr("count(*) AS cases"),
        expr("count(response_id) AS answered"),
        *map(expr, RUN_MEAN_AGGS),
    )


def run_reports(scored_cases: DataFrame) -> DataFrame:
    """Nest ``score_runs`` output into one row per run, with ``test_results`` in case order and their means."""
    result_struct = (
        f"struct(case_id, struct({', '.join(CASE_RESULT_COLUMNS)}) AS result)"
    )
    return scored_cases.groupBy("run_id", "suite_id").agg(
        expr(f"sort_array(collect_list({result_struct})).result AS test_results"),
        *map(expr, RUN_MEAN_AGGS),
    )


def compare_consecutive_runs(cases: DataFrame, responses: DataFrame) -> DataFrame:
    """Pair each case's score with its score in the suite's previous run, with runs ordered by start time."""
    start_times = materialize(
        responses.groupBy("run_id", "suite_id").agg(expr("min(start_time) AS started"))
    )
    runs = number_rows(
        start_times, ["suite_id"], ["started NULLS LAST", "run_id"], "turn"
    )
    scored_cases = join_skewed(
        score_runs(cases, responses), runs, ["run_id", "suite_id"]
    )
    # Emulate lag(): emit each score under its own run number and the next, so that consecutive runs group together.
    exploded = scored_cases.selectExpr("*", "explode(array(turn, turn + 1)) AS meeting")
    paired = exploded.groupBy("case_id", "suite_id", "test_name", "meeting").agg(
        expr("max(if(turn = meeting, run_id, NULL)) AS run_id"),
        expr("max(if(turn = meeting, success_rate, NULL)) AS success_rate"),
        expr("max(if(turn < meeting, run_id, NULL)) AS previous_run_id"),
        expr("max(if(turn < meeting, success_rate, NULL)) AS previous_rate"),
    )
    return paired.dropna(subset=["previous_rate", "success_rate"]).select(
        "run_id",
        "case_id",
        "suite_id",
        "test_name",
        "previous_run_id",
        "previous_rate",
        "success_rate",
    )


def find_regressions(cases: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the rows of ``compare_consecutive_runs`` where the score decreased."""
    return compare_consecutive_runs(cases, responses).filter(
        "success_rate < previous_rate"
    )


def find_flaky_cases(cases: DataFrame, responses: DataFrame) -> DataFrame:
    """Return cases whose score has both risen and fallen between runs, so another drop may just be noise."""
    change_counts = (
        compare_consecutive_runs(cases, responses)
        .groupBy("case_id", "suite_id", "test_name")
        .agg(
            expr("count(*) + 1 AS runs"),
            expr("count_if(success_rate > previous_rate) AS rises"),
            expr("count_if(success_rate < previous_rate) AS falls"),
        )
    )
    return change_counts.filter("rises > 0 AND falls > 0").selectExpr(
        "*", "(rises + falls) / (runs - 1) AS change_rate"
    )


def count_criterion_failures(cases: DataFrame, responses: DataFrame) -> DataFrame:
    """Count the checks, failures and distinct failing cases for each lowercased criterion."""
    checks = check_criteria(cases, responses).filter("criterion IS NOT NULL")
    by_case = checks.groupBy(expr("lower(criterion) AS criterion"), "case_id").agg(
        expr("count(*) AS checks"), expr("count_if(NOT met) AS failures")
    )
    return by_case.groupBy("criterion").agg(
        expr("sum(checks) AS checks"),
        expr("sum(failures) AS failures"),
        expr("sum(failures) / sum(checks) AS failure_rate"),
        expr("count_if(failures > 0) AS failing_cases"),
    )
