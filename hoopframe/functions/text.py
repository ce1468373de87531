"""String templating, wildcard matching, n-grams and word tokenisation."""

from __future__ import annotations

from string import Formatter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    regexp_replace,
    replace,
    rlike,
    translate,
    when,
)

from hoopframe.session import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_NGRAM_LENGTH = 3


def format_template(template: str, **expressions: str) -> Column:
    """Substitute each ``{column}`` placeholder in a template, rendering nulls as ``None``.

    Keyword arguments supply SQL expressions for placeholders that are not column names.
    """
    parts = []
    for literal, field, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if field:
            parts.append(
                expr(f"coalesce(string({expressions.get(field, field)}), 'None')")
            )
    return concat(*parts)


def contains_pattern(text: str, pattern: str | Column) -> Column:
    """Check whether ``text`` contains ``pattern``, where ``%`` matches zero or more characters and ``_`` exactly one.

    Matching is case-sensitive, and all other characters, including backslash, are literal. Atomic groups match
    each ``%``-delimited segment at its first occurrence, which prevents catastrophic backtracking.
    """
    pattern = expr(pattern) if isinstance(pattern, str) else pattern
    escaped = regexp_replace(pattern, r"[\\.\[\]{}()*+?^$|]", r"\\$0")
    segments = replace(translate(escaped, "_", "."), lit("%"), lit(")(?>.*?"))
    regex = concat(lit("(?s)^(?>.*?"), segments, lit(")"))
    has_wildcard = pattern.contains("%") | pattern.contains("_")
    return when(has_wildcard, rlike(expr(text), regex)).otherwise(
        expr(text).contains(pattern)
    )


def arrow_contains_pattern(texts: pa.ChunkedArray, pattern: str) -> pa.ChunkedArray:
    """PyArrow equivalent of ``contains_pattern``, for use on executors."""
    regex = "".join(
        {"%": ".*", "_": "."}.get(character, rf"\x{{{ord(character):x}}}")
        for character in pattern
    )
    return pc.match_substring_regex(texts, f"(?s){regex}")


def short_ngrams(codes: str) -> Column:
    """Return the distinct n-grams of up to ``MAX_NGRAM_LENGTH`` characters in an array of codes, plus the empty string.

    If one code contains another, its n-grams include the other's ``leading_ngram``, so an equi-join on the
    n-gram finds all candidate pairs for a substring check.
    """
    return expr(
        f"""array_union(array(''), flatten(flatten(transform({codes}, code ->
                transform(sequence(1, length(code)), start ->
                    transform(sequence(1, {MAX_NGRAM_LENGTH}), n -> substr(code, start, n)))))))"""
    )


def leading_ngram(code: str) -> Column:
    return expr(f"substr({code}, 1, {MAX_NGRAM_LENGTH})")


def words(text: str) -> Column:
    """Split text into lowercase alphanumeric tokens, preserving order."""
    return expr(rf"regexp_extract_all(lower({text}), r'[\p{{L}}\p{{M}}\p{{N}}]+', 0)")
