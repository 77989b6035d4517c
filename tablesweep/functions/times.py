"""Arithmetic on ``timestamp_ntz`` that does not depend on the session time zone.

``date_trunc``, ``unix_timestamp`` and ``lit(datetime)`` all convert through that zone and shift
timestamps that fall in a daylight-saving gap, which is exactly when nightly jobs run.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def to_micros(timestamp: Column) -> Column:
    """Convert to microseconds since the epoch, as a decimal so that sums do not overflow."""
    return (
        (timestamp - timestamp_literal(_EPOCH)).cast("decimal(18, 6)") * 1_000_000
    ).cast("decimal(18, 0)")


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for windows and triggers."""
    return f"{duration // timedelta(microseconds=1)} microseconds"


def interval_literal(duration: timedelta) -> Column:
    """Return an interval literal that can be added to a timestamp."""
    return F.expr(f"INTERVAL {format_duration(duration)}")


def period_start(column: str, duration: timedelta) -> Column:
    """Return the start of the tumbling window, such as the clock hour, containing a timestamp."""
    return F.window(column, format_duration(duration)).start
