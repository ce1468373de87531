"""UTC date and hour expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def utc_day(epoch_seconds: str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return expr(f"date_from_unix_date(int(floor(double({epoch_seconds}) / 86400)))")


def utc_hour(epoch_seconds: str) -> Column:
    """Convert epoch seconds to a timestamp truncated to the UTC hour."""
    return expr(f"timestamp_seconds(floor(double({epoch_seconds}) / 3600) * 3600)")
