from __future__ import annotations

import random
import re
from datetime import date

import numpy as np
import pyarrow as pa
import pytest

from hoopframe.functions.csv_fields import split_fields, cast_field
from hoopframe.functions.distance import CAREER_DISTANCE, FEATURES, DistanceTerm
from hoopframe.functions.numbers import percent_difference, rounded
from hoopframe.functions.text import (
    arrow_contains_pattern,
    contains_pattern,
    format_template,
    short_ngrams,
)
from hoopframe.functions.times import utc_day, utc_hour
from tests.support import at, collect_records


def evaluate(spark, schema, rows, column):
    return [
        row["result"]
        for row in collect_records(
            spark.createDataFrame(rows, schema).select(column.alias("result"))
        )
    ]


@pytest.mark.parametrize("places", [0, 1, 2, 3])
def test_rounding_matches_python_exactly(spark, places):
    rng = random.Random(places)
    values = [(step + 0.5) / 10**places for step in range(-3000, 3000)]
    values += [rng.uniform(-1, 1) * 10 ** rng.randint(-3, 18) for _ in range(4000)]
    values += [0.0, 5e-324, 1e308, 558.125]
    result = evaluate(
        spark, "x double", [(value,) for value in [*values, None]], rounded("x", places)
    )
    assert result == [*(round(value, places) for value in values), None]


def test_rounding_avoids_negative_zero(spark):
    assert str(evaluate(spark, "x double", [(-0.01,)], rounded("x"))) == "[0.0]"


def test_percent_difference_is_null_for_zero_baseline_or_null_input(spark):
    rows = [(3.0, 2.0), (3.0, 0.0), (3.0, None), (None, 2.0)]
    assert evaluate(
        spark, "x double, base double", rows, percent_difference("x", "base")
    ) == [50.0, None, None, None]


def test_wildcard_matching_agrees_with_regex(spark):
    rng = random.Random(0)

    def random_text(alphabet, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))

    def matches(value, pattern):
        regex = "".join(
            {"%": ".*", "_": "."}.get(char, re.escape(char)) for char in pattern
        )
        return re.search(regex, value, re.DOTALL) is not None

    rows = [
        (random_text("aaabA\\.\n🏀[$%", 8), random_text("aab%%__\\.🏀[$", 4))
        for _ in range(4000)
    ]
    result = evaluate(
        spark, "text string, pattern string", rows, contains_pattern("text", "pattern")
    )
    assert result == [matches(*row) for row in rows]
    assert result == [
        arrow_contains_pattern(pa.array([value]), pattern)[0].as_py()
        for value, pattern in rows
    ]


def test_many_wildcards_do_not_backtrack(spark):
    rows = [("a" * 300, "a%" * 40 + "b")]
    assert evaluate(
        spark, "text string, pattern string", rows, contains_pattern("text", "pattern")
    ) == [False]


def test_format_template_renders_nulls_and_inserts_values_verbatim(spark):
    rows = [("100%s {n}", None)]
    assert evaluate(
        spark, "name string, n int", rows, format_template("{name} has {n}%.")
    ) == ["100%s {n} has None%."]


def test_short_ngrams_of_position_codes(spark):
    (ngrams,) = evaluate(
        spark, "codes array<string>", [(["G-F", "F"],)], short_ngrams("codes")
    )
    assert sorted(ngrams) == ["", "-", "-F", "F", "G", "G-", "G-F"]


def test_utc_day_and_hour_ignore_session_time_zone(spark, as_if_large):
    rows = [(at(-0.001).timestamp(),), (at(0).timestamp(),)]
    assert evaluate(spark, "t double", rows, utc_day("t")) == [
        date(2024, 12, 31),
        date(2025, 1, 1),
    ]
    assert evaluate(spark, "t double", rows, utc_hour("t")) == [at(-3600), at(0)]


def test_spark_and_numpy_distances_match_exactly(spark):
    left, right = np.random.default_rng(0).normal(size=(2, 500, len(FEATURES))) * 100
    vector_type = f"struct<{', '.join(f'{name}: double' for name in FEATURES)}>"
    rows = list(zip(left.tolist(), right.tolist()))
    result = evaluate(
        spark,
        f"a {vector_type}, b {vector_type}",
        rows,
        CAREER_DISTANCE.between("a", "b"),
    )
    assert result == CAREER_DISTANCE.measure(left, right).tolist()


def test_distance_term_requires_positive_weight():
    with pytest.raises(ValueError, match="positive"):
        DistanceTerm("pts", 0)


def test_split_fields_strips_only_csv_quoting(spark):
    expected = {
        "a, b ,,": ["a", " b ", "", ""],
        '"a,b","say ""hi""","",""""': ["a,b", 'say "hi"', "", '"'],
        'a,"open': None,
        '"' + "long," * 20000 + '"': ["long," * 20000],
    }
    assert evaluate(
        spark, "line string", [(line,) for line in expected], split_fields("line")
    ) == [*expected.values()]


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (
            "double",
            {
                ".5": 0.5,
                " -3 ": -3.0,
                "7.": 7.0,
                "NaN": None,
                "Infinity": None,
                "1f": None,
                "9" * 400: None,
            },
        ),
        (
            "int",
            {
                "1998.0": 1998,
                "12.5": None,
                "-2147483648": -(2**31),
                "2147483648": None,
                "": None,
                "1,204": None,
            },
        ),
        ("string", {" a ": " a ", "": None}),
    ],
)
def test_csv_values_are_cast_strictly(spark, kind, expected):
    rows = [(text,) for text in expected]
    assert evaluate(spark, "field string", rows, cast_field("field", kind)) == [
        *expected.values()
    ]
