"""Concurrency, latency and error metrics for the assistant's endpoint, computed from its response log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hoopframe.functions.numbers import quantile_fields, approx_quantiles
from hoopframe.functions.times import utc_day, utc_hour
from hoopframe.operators.ranking import with_running_total

# Serving limits: maximum concurrency and request timeout.
MAX_CONCURRENT_REQUESTS = 10
TIMEOUT_SECONDS = 300

LATENCY_PERCENTILES = (50, 95, 99)


def _get_distinct_timings(responses: DataFrame) -> DataFrame:
    return responses.select("response_id", "start_time", "end_time").distinct()


def compute_peak_concurrency(
    responses: DataFrame, concurrency_limit: int = MAX_CONCURRENT_REQUESTS
) -> DataFrame:
    """Return, per UTC day, the peak concurrency at any response's start and how many started above the limit.

    Each start counts as +1 and each end as -1, so concurrency is a running total and needs no interval join.
    """
    deltas = _get_distinct_timings(
        responses.filter("end_time > start_time")
    ).selectExpr(
        "inline(array(struct(start_time AS instant, 1 AS change), struct(end_time AS instant, -1 AS change)))"
    )
    net_deltas = deltas.groupBy("instant").agg(
        expr("sum(change) AS net"), expr("count_if(change > 0) AS starts")
    )
    concurrency = with_running_total(net_deltas, [], ["instant"], "net", "load").filter(
        "starts > 0"
    )
    return concurrency.groupBy(utc_day("instant").alias("day")).agg(
        expr("sum(starts) AS responses"),
        expr("max(load) AS peak"),
        expr(f"sum(if(load > {int(concurrency_limit)}, starts, 0)) AS over_limit"),
    )


def estimate_response_time_quantiles(responses: DataFrame) -> DataFrame:
    """Return the maximum latency and the approximate median and tail latencies per UTC day."""
    latencies = _get_distinct_timings(
        responses.filter("end_time >= start_time")
    ).selectExpr("*", "end_time - start_time AS seconds")
    daily = latencies.groupBy(utc_day("start_time").alias("day")).agg(
        expr("count(*) AS responses"),
        expr("max(seconds) AS slowest"),
        approx_quantiles("seconds", LATENCY_PERCENTILES).alias("estimates"),
    )
    return daily.select(
        "day",
        "responses",
        "slowest",
        *quantile_fields("estimates", LATENCY_PERCENTILES),
    )


def count_hourly_errors(
    responses: DataFrame, timeout: float = TIMEOUT_SECONDS
) -> DataFrame:
    """Count timeouts and errors per UTC hour, setting ``alert`` if there are any. Supports batch and streaming input.

    A response is an error if it timed out, has no end time or has null text; an empty string is valid.
    """
    outcomes = responses.filter("start_time IS NOT NULL").select(
        "response_id",
        utc_hour("start_time").alias("hour_start"),
        expr(f"end_time - start_time >= {float(timeout)}D AS timed_out"),
        expr("response IS NULL OR end_time IS NULL AS unfinished"),
    )
    hourly = (
        outcomes.distinct()
        .groupBy("hour_start")
        .agg(
            expr("count(*) AS responses"),
            expr("count_if(timed_out) AS timeouts"),
            expr("count_if(timed_out OR unfinished) AS errors"),
        )
    )
    return hourly.selectExpr("*", "errors > 0 AS alert")
