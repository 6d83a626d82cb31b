"""Epoch numbers to UTC wall-clock timestamps, independent of the session time zone.

``from_unixtime`` and ``timestamp_seconds`` followed by a cast both read the session zone, so
the year of a vote could change with the caller's settings and the daylight-saving hour could
repeat.  ``timestamp_add`` on the ``timestamp_ntz`` epoch is plain 64-bit arithmetic.
"""

from __future__ import annotations

import calendar

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "1970-01-01 00:00:00"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _epoch() -> Column:
    return F.to_timestamp_ntz(F.lit(_EPOCH_NTZ))


def epoch_seconds_to_utc(c: str | Column) -> Column:
    """Epoch seconds (bigint) to a ``timestamp_ntz`` holding the UTC wall-clock time."""
    return F.timestamp_add("SECOND", _col(c), _epoch())


def epoch_millis_to_utc(c: str | Column) -> Column:
    """Epoch milliseconds (bigint) to a ``timestamp_ntz`` holding the UTC wall-clock time."""
    return F.timestamp_add("MILLISECOND", _col(c), _epoch())


def utc_hour_start_from_millis(c: str | Column) -> Column:
    """Start of the UTC hour that holds an epoch-millisecond instant, as ``timestamp_ntz``."""
    hour_secs = F.floor(_col(c) / F.lit(3_600_000)) * F.lit(3600)
    return epoch_seconds_to_utc(hour_secs)


def utc_epoch_seconds(year: int, month: int = 1, day: int = 1) -> int:
    """Epoch seconds of midnight UTC on a calendar day; used to turn year filters into ranges
    on the stored epoch column, which Parquet can skip row groups on."""
    return calendar.timegm((year, month, day, 0, 0, 0, 0, 0, 0))
