"""Expressions for splitting a CSV line into fields and casting them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# A field is everything up to the next comma outside of quotes.
FIELD_PATTERN = r'((?:"[^"]*+"|[^,"]++)*+),'
# Limit the digits before the decimal point to avoid overflowing a double.
DECIMAL_PATTERN = r"^ *[+-]?(0*\d{1,308}(\.\d*)?|\.\d+) *\z"
INTEGER_PATTERN = r"^ *[+-]?(\d+(\.0*)?|\.0+) *\z"


def split_fields(line: str) -> Column:
    """Split a CSV line into unquoted fields, or return null if it has an unclosed quote."""
    unquoted = """if(field LIKE '"%"', replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    return expr(
        f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
                 WHEN regexp_count({line}, '"') % 2 = 0
                 THEN transform(regexp_extract_all(concat({line}, ','), r'{FIELD_PATTERN}'), field -> {unquoted}) END"""
    )


def cast_field(field: str, data_type: str) -> Column:
    """Cast a field to ``string``, ``int`` or ``double``.

    Empty fields become null, as do numeric fields that are not finite decimal numbers.
    """
    if data_type == "string":
        return expr(f"nullif({field}, '')")
    as_double = f"try_cast({field} AS double)"
    if data_type == "int":
        return expr(
            f"if({field} RLIKE r'{INTEGER_PATTERN}', try_cast({as_double} AS int), NULL)"
        )
    return expr(f"if({field} RLIKE r'{DECIMAL_PATTERN}', {as_double}, NULL)")
