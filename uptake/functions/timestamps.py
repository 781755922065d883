"""Date and time expressions that do not depend on the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    unix_micros,
)


def to_microseconds(duration: timedelta) -> int:
    """Convert ``duration`` to an exact number of microseconds."""
    return duration // timedelta(microseconds=1)


def period_index(timestamp: str | Column, duration: timedelta) -> Column:
    """Return the index of a timestamp's epoch-aligned tumbling window; negative before 1970."""
    epoch_micros = unix_micros(timestamp)
    period_micros = lit(to_microseconds(duration))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, period_micros), period_micros
    )


def utc_date(timestamp: str | Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(timestamp, timedelta(days=1)).cast("int"))
