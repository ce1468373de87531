"""Parse JSON test case files into rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, from_json, lit, md5, regexp_replace

# Read the criteria as raw JSON first, so that one malformed value does not invalidate the whole file.
CASE_SCHEMA = "struct<name: string, query: string, success_criteria: string>"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Captures the text up to the next number outside a string, then the number if it is a complete, valid JSON value.
NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"
)


def parse_case_files(files: DataFrame) -> DataFrame:
    """Parse each file into ``cases``, marking it ``rejected`` unless it is exactly one JSON array of objects.

    Spark's JSON parser accepts a single object as an array and ignores trailing content. To detect both, the
    content is wrapped in an outer array whose second element is a sentinel holding the content's checksum,
    which must parse intact. Numbers are quoted beforehand to preserve their original formatting.
    """
    quoted = regexp_replace("content", NEXT_NUMBER_PATTERN, '$1"$2"')
    wrapped = concat(lit("["), quoted, lit(',[{"name":"'), md5("content"), lit('"}]]'))
    parsed = files.withColumn(
        "parts", from_json(wrapped, f"array<array<{CASE_SCHEMA}>>", STRICT_JSON)
    )
    is_valid = """size(parts) = 2 AND get(get(parts, 1), 0).name = md5(content)
               AND forall(get(parts, 0), element -> element IS NOT NULL) AND json_array_length(content) IS NOT NULL"""
    validated = parsed.selectExpr(
        "suite_id", "content", f"if({is_valid}, get(parts, 0), NULL) AS cases"
    )
    return validated.selectExpr("*", "cases IS NULL AS rejected")


def explode_cases(parsed_files: DataFrame) -> DataFrame:
    """Return one row per case in the accepted files, with its zero-based position as ``case_no``."""
    return parsed_files.selectExpr(
        "suite_id", "posexplode(cases) AS (case_no, element)"
    ).select(
        "suite_id",
        "case_no",
        "element.name",
        "element.query",
        from_json("element.success_criteria", "array<string>").alias(
            "success_criteria"
        ),
    )
