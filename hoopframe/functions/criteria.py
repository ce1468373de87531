"""Expressions for checking that a response contains the expected phrases."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def evaluate_criteria(criteria: str, lowercase_response: str) -> Column:
    """Return each criterion with a flag for whether it is a case-insensitive substring of the lowercased response.

    A null criterion or response never matches. A null criteria array is treated as empty.
    """
    return expr(
        f"""transform(coalesce({criteria}, array()), criterion -> named_struct(
                'criterion', criterion,
                'met', coalesce(contains({lowercase_response}, lower(criterion)), false)))"""
    )


def success_rate(criteria_results: str) -> Column:
    """Return the fraction of evaluated criteria that were met, or null if there are no criteria."""
    return expr(
        f"try_divide(size(array_remove({criteria_results}.met, false)), size({criteria_results}))"
    )
