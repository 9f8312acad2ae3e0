"""Timezone-naive timestamp arithmetic that is independent of the session time zone.

``date_trunc``, ``timestampdiff`` and ``unix_micros`` all convert a ``timestamp_ntz`` using the
session time zone, which shifts times that fall in a daylight-saving gap. These helpers do not.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)

_EPOCH = datetime(1970, 1, 1)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // MICROSECOND


def instant(moment: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Timezone-aware datetimes are converted to UTC."""
    utc = moment.replace(tzinfo=None) - (moment.utcoffset() or timedelta())
    return F.lit(utc.isoformat(sep=" ")).cast("timestamp_ntz")


def epoch_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return F.call_function(
        "div", _to_column(timestamp) - instant(_EPOCH), F.lit(MICROSECOND)
    )


def from_epoch_micros(micros: Column | str) -> Column:
    """Convert microseconds since the Unix epoch to a ``timestamp_ntz``."""
    return instant(_EPOCH) + F.lit(MICROSECOND) * _to_column(micros)


def floor_to_period(micros: Column | str, period: timedelta) -> Column:
    """Round microseconds down to a multiple of ``period``."""
    if period <= timedelta():
        raise ValueError(f"a period must be longer than zero, got {period}")
    return _to_column(micros) - F.pmod(_to_column(micros), F.lit(to_micros(period)))


def micros_to_seconds(micros: Column | str) -> Column:
    """Convert microseconds to seconds, rounding down."""
    return F.call_function(
        "div", floor_to_period(micros, SECOND), F.lit(to_micros(SECOND))
    )


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(_to_column(timestamp).cast("date"), "month")
