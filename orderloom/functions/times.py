"""Wall-clock arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

Spark's ``timestampdiff``, ``date_trunc`` and ``unix_micros`` convert through the session time zone, which
shifts times that fall into a daylight-saving gap. These expressions are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def whole_seconds_between(start: str, end: str) -> Column:
    """Return ``end`` minus ``start`` in seconds, truncated toward zero."""
    return expr(f"CAST({end} - {start} AS bigint)")


def seconds_between(start: str, end: str) -> Column:
    """Return ``end`` minus ``start`` in seconds, as an exact decimal."""
    return expr(f"CAST({end} - {start} AS decimal(19,6))")


def truncate_to_hour(column: str) -> Column:
    return expr(
        f"CAST(CAST({column} AS date) AS timestamp_ntz) + make_dt_interval(0, hour({column}))"
    )


def from_epoch_nanos(column: str) -> Column:
    """Convert epoch nanoseconds to a timestamp, floored to the microsecond (including before 1970)."""
    micros = f"({column} DIV 1000 - IF({column} % 1000 < 0, 1, 0))"
    return expr(f"{EPOCH} + INTERVAL '0.000001' SECOND * {micros}")
