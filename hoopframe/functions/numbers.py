"""Rounding, scaling, relative differences and quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

SKETCH_ACCURACY = 2000


def rounded(value: str, places: int = 1) -> Column:
    """Round the exact binary value of a double, ties to even, matching Python's ``round``.

    Spark's ``round`` and ``bround`` use the shortest decimal representation, so they round 0.35 up to 0.4
    even though it is stored slightly below the tie. This function breaks apparent ties using the floating-point
    error of the scaling multiplication, recovered exactly by decomposing the scale into powers of two.
    """
    scale = 10**places
    as_double = f"double({value})"
    scaled = f"({as_double} * {scale}D)"
    powers = [
        1 << bit for bit in reversed(range(scale.bit_length())) if scale >> bit & 1
    ]
    error = " + ".join([f"-{scaled}", *(f"{as_double} * {power}D" for power in powers)])
    return expr(f"""CASE WHEN abs({scaled}) >= {2**53}D THEN {as_double}
                 WHEN abs({scaled} - rint({scaled})) = 0.5D
                      THEN rint({scaled} + 0.5D * signum({error})) / {scale}D
                 ELSE rint({scaled}) / {scale}D END + 0D""")


def percent(fraction: str) -> Column:
    """Convert a fraction to a percentage rounded to one decimal place."""
    return rounded(f"({fraction}) * 100")


def percent_difference(value: str, baseline: str) -> Column:
    """Return the percentage change from ``baseline`` to ``value``, or null if the baseline is zero."""
    return expr(f"(try_divide({value}, {baseline}) - 1) * 100")


def approx_quantiles(value: str, percentiles: Sequence[int]) -> Column:
    """Aggregate to approximate percentiles using a mergeable sketch with at most 0.1% rank error."""
    probabilities = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    return expr(
        f"percentile_approx({value}, array({probabilities}), {SKETCH_ACCURACY})"
    )


def quantile_fields(quantiles: str, percentiles: Sequence[int]) -> list[Column]:
    """Unpack the result of ``approx_quantiles`` into columns named ``p50``, ``p99`` and so on."""
    return [
        expr(f"{quantiles}[{index}] AS p{percentile}")
        for index, percentile in enumerate(percentiles)
    ]
