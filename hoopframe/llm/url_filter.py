"""URL allowlists and blocklists of any size, applied with sort-merge range joins.

Reversing the domain labels turns ``blog.example.org`` into ``org.example.blog.``, so matching a host and its
subdomains is a prefix match, just like matching a directory and its pages. The first prefix join finds the rule
hosts that match each host, and the second finds the matching rule paths within those hosts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    expr,
    lit,
    regexp_extract,
    reverse,
    split,
    struct,
)

from hoopframe.llm.columns import lower_ascii, sanitize_text, enrich_by_key
from hoopframe.llm.prefix_join import join_prefixes
from hoopframe.operators.joins import join_skewed
from hoopframe.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, plus the best-matching ``rule`` and its ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lower-cased, and the path
    from there to ``?`` or ``#``. Both are empty for a URL that is null or lacks ``://``.

    ``rules`` has columns ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains when its
    path is a prefix of the URL path. The longest rule takes precedence, with ties broken by longer host, then
    ``block`` over ``allow``. A null rule path is treated as empty; rules with a missing host or an unknown verdict
    are ignored. If no rule matches, ``rule`` is null and the verdict is ``default``. Duplicate pages are
    preserved, rules are deduplicated, and either table may be empty.
    """
    host, path = (
        regexp_extract(sanitize_text("url"), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    pages = pages.withColumns({"host": lower_ascii(host), "path": path})
    distinct_urls = materialize(
        pages.select("host", "path").distinct().withColumn("key", _host_key())
    )
    rules = materialize(_prepare_rules(rules))

    host_matches = join_prefixes(
        distinct_urls, rules.select(_host_key().alias("prefix"))
    )
    probes = join_skewed(distinct_urls, host_matches, "key").select(
        "host", "path", _path_key(col("prefix")).alias("key")
    )
    probes = materialize(probes)
    path_matches = join_skewed(
        join_prefixes(probes, rules), rules.select("prefix", "choice"), "prefix"
    )
    best_matches = (
        join_skewed(probes, path_matches, "key")
        .groupBy("host", "path")
        .agg(F.max("choice").alias("choice"))
    )

    join_key = struct("host", "path")
    enriched = enrich_by_key(
        pages,
        join_key,
        best_matches.select(join_key.alias("place"), "choice.rule", "choice.verdict"),
    )
    return enriched.withColumn("verdict", coalesce("verdict", lit(default)))


def _prepare_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate valid rules by host and path, adding a ``choice`` struct where greater values take precedence."""
    normalised = rules.select(
        lower_ascii(sanitize_text("host")).alias("host"),
        sanitize_text("path").alias("path"),
        "verdict",
    )
    valid = normalised.filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
    deduplicated = valid.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    precedence_sql = "struct(length(host || path) AS size, length(host) AS host_size, host || path AS rule, verdict)"
    return deduplicated.select(
        "host",
        _path_key(_host_key()).alias("prefix"),
        expr(precedence_sql).alias("choice"),
    )


def _host_key() -> Column:
    return concat(array_join(reverse(split("host", r"\.")), "."), lit("."))


def _path_key(host_key: Column) -> Column:
    """Concatenate host key and path with ``?``. Hosts never contain it, so prefixes only match within a host."""
    return concat(host_key, lit("?"), "path")
