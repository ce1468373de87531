"""Command-line interface. See ``python -m hoopframe --help``."""

from __future__ import annotations

import argparse
import inspect
import pkgutil
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from hoopframe.analyst import Analyst
from hoopframe.assistant.live_runs import run_against_endpoint
from hoopframe.jobs.analyses import ANALYSES
from hoopframe.jobs.reports import evaluate_case_files, write_career_report
from hoopframe.jobs.templates import TEMPLATES
from hoopframe.plans.registry import all_queries
from hoopframe.session import build_session
from hoopframe.sources.tables import CATALOG_PREFIX, read_table, write_table
from hoopframe.streaming.statistics import ingest_file_stream

PLAYER_ANALYSES = (
    "profile",
    "career",
    "progression",
    "similar",
    "strengths",
    "compare",
)
CALL_ARGUMENTS = {"player": str, "player2": str, "row_limit": int}
TEMPLATE_ARGUMENTS = {
    "fragment": str,
    "position": str,
    "season": int,
    "sort_by": str,
    "min_games": int,
    "row_limit": int,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in sorted(all_queries().items()):
            print(f"{name:32}{query.__doc__}")
        return
    try:
        result = options.action(
            SparkSession.getActiveSession() or build_session(options.master), options
        )
    except ValueError as exc:
        parser.error(str(exc))
    result.show(options.show, truncate=False)


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    query = all_queries()[options.query]
    accepts_output = "output" in inspect.signature(query).parameters
    result = (
        query(spark, options.data, output=options.output)
        if accepts_output
        else query(spark, options.data)
    )
    return (
        write_table(result, options.output, f"{options.query}_result")
        if options.output
        else result
    )


def _player(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.analysis == "compare" and len(options.names) != 2:
        raise ValueError("compare takes two names.")
    if options.analysis != "similar" and options.limit is not None:
        raise ValueError("Only similar takes --limit.")
    analysis = getattr(Analyst.from_folder(spark, options.data), options.analysis)
    return analysis(*options.names, **_get_provided_options(options, ["limit"]))


def _call(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return Analyst.from_folder(spark, options.data).call(
        options.analysis, **_get_provided_options(options, CALL_ARGUMENTS)
    )


def _template(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return Analyst.from_folder(spark, options.data).template(
        options.template, **_get_provided_options(options, TEMPLATE_ARGUMENTS)
    )


def _get_provided_options(
    options: argparse.Namespace, names: Iterable[str]
) -> dict[str, object]:
    return {
        name: value for name in names if (value := getattr(options, name)) is not None
    }


def _ask(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return Analyst.from_folder(spark, options.data).ask(
        *options.questions, output=options.output
    )


def _live_run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    cases = read_table(spark, options.data, "test_cases")
    connect = pkgutil.resolve_name(options.assistant)
    return run_against_endpoint(cases, connect, options.run_id, options.output)


def _career_report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return write_career_report(spark, options.delivery, options.output)


def _evaluate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    responses = read_table(spark, options.data, "agent_responses")
    return evaluate_case_files(options.cases, responses, options.output).run_summaries


def _watch(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return ingest_file_stream(
        spark, options.inbox, options.output, interval=options.interval
    ).finish()


def _qualify_namespace(namespace: str) -> str:
    return CATALOG_PREFIX + namespace


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hoopframe", description="Basketball player analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the ready-made queries")

    def add_command(
        name: str, action: object, help_text: str, needs_data: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--master", help="Spark master; leave it out under spark-submit"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows of the result to print",
        )
        if needs_data:
            source_group = subparser.add_mutually_exclusive_group(required=True)
            source_group.add_argument("--data", help="folder of input tables")
            source_group.add_argument(
                "--namespace",
                dest="data",
                type=_qualify_namespace,
                help="catalog namespace of input tables",
            )
        return subparser

    run = add_command("run", _run, "run a ready-made query")
    run.add_argument("query", choices=all_queries(), metavar="QUERY")
    run.add_argument(
        "--output",
        help="folder for the whole result and for the tables that the query writes",
    )

    player = add_command("player", _player, "analyse players by name")
    player.add_argument("analysis", choices=PLAYER_ANALYSES)
    player.add_argument("names", nargs="+")
    player.add_argument("--limit", type=int, help="how many similar players to list")

    call = add_command("call", _call, "answer one call of an analysis as JSON")
    call.add_argument("analysis", choices=ANALYSES)
    template = add_command("template", _template, "run a search or leaderboard")
    template.add_argument("template", choices=TEMPLATES)
    for subparser, arguments in (
        (call, CALL_ARGUMENTS),
        (template, TEMPLATE_ARGUMENTS),
    ):
        for name, arg_type in arguments.items():
            subparser.add_argument(f"--{name.replace('_', '-')}", type=arg_type)

    ask = add_command("ask", _ask, "answer questions in plain English")
    ask.add_argument("questions", nargs="+")
    ask.add_argument("--output", help="folder for all the rows behind the replies")

    live_run = add_command(
        "live-run",
        _live_run,
        "put every test question to an assistant, and time and record its responses",
    )
    live_run.add_argument(
        "assistant",
        help="module:function that returns a function of a question and a timeout",
    )
    live_run.add_argument("--run-id", type=int, required=True)
    live_run.add_argument("--output", required=True, help="folder for the responses")

    report = add_command(
        "career-report",
        _career_report,
        "load CSV files and write a career report",
        needs_data=False,
    )
    report.add_argument("delivery", help="folder with seasons_stats/ and player_data/")
    report.add_argument("output")

    evaluate = add_command(
        "evaluate", _evaluate, "score recorded responses against JSON case files"
    )
    evaluate.add_argument("cases", help="a <suite_id>.json file, or a folder of them")
    evaluate.add_argument("--output", help="folder for the JSON report")

    watch = add_command(
        "watch", _watch, "load statistics CSV files as they arrive", needs_data=False
    )
    watch.add_argument("inbox")
    watch.add_argument("output")
    watch.add_argument(
        "--interval", help="keep running and look this often, such as '1 minute'"
    )
    return parser
