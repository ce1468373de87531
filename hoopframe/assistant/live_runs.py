"""Live test runs that send each test question to an assistant and record the responses for scoring.

Each run attempt is written as a new partition of ``<output>/run-<run_id>`` before it is returned, so reading
the result never resends the requests.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from hoopframe.operators.serving import MAX_CONCURRENT_REQUESTS, TIMEOUT_SECONDS
from hoopframe.session import register_pickle_by_value
from hoopframe.sources.schemas import TABLES, ddl
from hoopframe.sources.tables import write_atomically
from hoopframe.sources.workspace import join_path, generate_timestamped_name

register_pickle_by_value(__name__)

# Takes a question and a timeout in seconds, and returns the response.
Ask = Callable[[str, float], str]

OUTCOME = dict(
    response_id="bigint",
    response="string",
    start_time="double",
    end_time="double",
    error="string",
)
# Each task offsets its response ids by its partition id within this stride to avoid collisions.
RESPONSE_ID_STRIDE = 1024


def run_against_endpoint(
    cases: DataFrame,
    connect: Callable[[], Ask],
    run_id: int,
    output: str,
    concurrency: int = MAX_CONCURRENT_REQUESTS,
    timeout: float = TIMEOUT_SECONDS,
) -> DataFrame:
    """Query an external assistant with at most ``concurrency`` requests in flight, timing each request.

    ``connect`` is called once per task. Every case produces a row. A missing question, failed request or
    timeout yields a null response and an ``error``. If a task is lost, its requests are resent.
    ``response_id`` is derived from the request time, so a retry of the run produces higher ids.
    """
    if not 0 < concurrency <= RESPONSE_ID_STRIDE:
        raise ValueError(f"concurrency must be from 1 to {RESPONSE_ID_STRIDE}.")

    def send_requests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = connect()
        response_ids = _generate_response_ids(TaskContext.get().partitionId())
        for batch in batches:
            outcomes = [
                (next(response_ids), *_timed_request(client, question, timeout))
                for question in batch.pop("query")
            ]
            yield batch.join(pd.DataFrame(outcomes, batch.index, list(OUTCOME)))

    questions = cases.repartition(concurrency, "case_id").select(
        "suite_id", "name", "query"
    )
    answers = questions.mapInPandas(
        send_requests, f"suite_id bigint, name string, {ddl(OUTCOME)}"
    )
    with_run_id = answers.withColumn("run_id", lit(run_id).cast("bigint"))
    responses = with_run_id.select(*TABLES["agent_responses"], "error")
    run_dir = join_path(output, f"run-{int(run_id)}")
    path = write_atomically(
        cases.sparkSession,
        responses.write.format("parquet"),
        run_dir,
        f"attempt={generate_timestamped_name()}",
    )
    return cases.sparkSession.read.schema(responses.schema).parquet(path)


def _generate_response_ids(partition_id: int) -> Iterator[int]:
    microseconds = 0
    while True:
        microseconds = max(microseconds + 1, time.time_ns() // 1000)
        yield microseconds * RESPONSE_ID_STRIDE + partition_id


def _timed_request(
    client: Ask, question: str | None, timeout: float
) -> tuple[str | None, float | None, float | None, str | None]:
    if question is None:
        return None, None, None, "no question"
    start_time = time.time()
    try:
        response, error = client(question, timeout), None
    except Exception as exc:
        response, error = None, repr(exc)
    end_time = time.time()
    if end_time - start_time >= timeout:
        response, error = None, error or "timed out"
    return response, start_time, end_time, error
