"""DuckDB reference queries for ``evaluation``."""

from hoopframe.plans.loading_sql import READ_CASES_JSON, READABLE_CASE_FILES
from hoopframe.plans.shared_sql import RESPONSES

_RUNS = "(SELECT run_id, suite_id, min(start_time) AS started FROM agent_responses GROUP BY ALL)"


def scored_cases_sql(cases: str = "test_cases") -> str:
    return f"""(
        SELECT r.run_id, c.*, c.name AS test_name, response_id, response, end_time - start_time AS response_time,
               list_transform(coalesce(success_criteria, []), lambda criterion: struct_pack(
                   criterion := criterion,
                   met := coalesce(contains(lower(response), lower(criterion)), false))) AS success_criteria_met,
               list_avg(list_transform(success_criteria_met, lambda checked: checked.met::INT)) AS success_rate
        FROM {_RUNS} r
        JOIN {cases} c ON c.suite_id = r.suite_id
        LEFT JOIN (SELECT * FROM agent_responses
                   QUALIFY row_number() OVER (PARTITION BY run_id, suite_id, name ORDER BY response_id DESC) = 1) a
               ON a.run_id = r.run_id AND a.suite_id = r.suite_id AND a.name = c.name)"""


EVAL_CRITERIA = f"""
    SELECT run_id, case_id, pos::INT AS pos, test_name, checked.criterion, checked.met
    FROM (SELECT *, unnest(range(len(success_criteria_met))) AS pos, unnest(success_criteria_met) AS checked
          FROM {scored_cases_sql()})"""

EVAL_CASE_SCORES = f"""
    SELECT run_id, case_id, test_name, query, response, success_criteria_met, success_rate, response_time
    FROM {scored_cases_sql()}"""

WRITE_REPORT_JSON = EVAL_CASE_SCORES

EVAL_SUITE_SUMMARY = f"""
    SELECT run_id, suite_id, count(*) AS cases, count(response_id) AS answered,
           avg(success_rate) AS overall_success_rate, avg(response_time) AS average_response_time
    FROM {scored_cases_sql()} GROUP BY ALL"""

EVAL_REPORT = f"""
    SELECT run_id, suite_id, count(case_no) AS cases,
           avg(success_rate) AS overall_success_rate, avg(response_time) AS average_response_time
    FROM {_RUNS} JOIN {READABLE_CASE_FILES} USING (suite_id)
    LEFT JOIN {scored_cases_sql(f"({READ_CASES_JSON})")} USING (run_id, suite_id)
    GROUP BY ALL"""

EVAL_REGRESSIONS = f"""
    SELECT run_id, case_id, suite_id, test_name, lag(run_id) OVER runs AS previous_run_id,
           lag(success_rate) OVER runs AS previous_rate, success_rate
    FROM {scored_cases_sql()} JOIN {_RUNS} USING (run_id, suite_id)
    WINDOW runs AS (PARTITION BY case_id ORDER BY started NULLS LAST, run_id)
    QUALIFY success_rate < previous_rate"""

EVAL_FLAKY_CASES = f"""
    SELECT case_id, suite_id, test_name, count(*) AS runs, count(*) FILTER (WHERE change > 0) AS rises,
           count(*) FILTER (WHERE change < 0) AS falls, avg((change <> 0)::INT) AS change_rate
    FROM (SELECT *, success_rate - lag(success_rate) OVER (PARTITION BY case_id ORDER BY started, run_id) AS change
          FROM {scored_cases_sql()} JOIN {_RUNS} USING (run_id, suite_id))
    GROUP BY case_id, suite_id, test_name HAVING rises > 0 AND falls > 0"""

EVAL_CRITERION_FAILURES = f"""
    SELECT lower(criterion) AS criterion, count(*) AS checks, count(*) FILTER (WHERE NOT met) AS failures,
           failures / checks AS failure_rate, count(DISTINCT case_id) FILTER (WHERE NOT met) AS failing_cases
    FROM ({EVAL_CRITERIA}) WHERE criterion IS NOT NULL GROUP BY 1"""

EVAL_PEAK_CONCURRENCY = f"""
    WITH timed AS (SELECT * FROM {RESPONSES} WHERE end_time > start_time),
    loads AS (
        SELECT own.response_id, own.start_time, count(*) AS running
        FROM timed own JOIN timed other ON other.start_time <= own.start_time AND own.start_time < other.end_time
        GROUP BY ALL)
    SELECT DATE '1970-01-01' + floor(start_time / 86400)::INT AS day, count(*) AS responses, max(running) AS peak,
           count(*) FILTER (WHERE running > 10) AS over_limit
    FROM loads GROUP BY 1"""
