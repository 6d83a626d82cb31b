"""Strict parsing of the fire-call export's text dates.

The export writes dates as ``MM/dd/yyyy``.  A value counts as a date only when it has exactly
that shape (two-digit month and day, four-digit year) and names a real calendar day; anything
else (``junk``, ``02/30/2018``, unpadded ``1/5/2018``, ``2018-03-04``, empty text) becomes
NULL without raising, even with ANSI mode on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

CALL_DATE_FORMAT = "MM/dd/yyyy"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Exact text shape of a call date: two digits, slash, two digits, slash, four digits.
CALL_DATE_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_call_date(c: str | Column) -> Column:
    """Text ``MM/dd/yyyy`` to a date; NULL for any other shape or an impossible day."""
    text = _col(c)
    return F.when(text.rlike(CALL_DATE_SHAPE), F.try_to_date(text, CALL_DATE_FORMAT))


def call_date_is_readable(c: str | Column) -> Column:
    """True when :func:`parse_call_date` gives a date, False otherwise (never NULL)."""
    return F.coalesce(parse_call_date(c).isNotNull(), F.lit(False))


def year_range(date_col: str | Column, first_year: int, last_year: int | None = None) -> Column:
    """Half-open date range for whole calendar years.

    A range on the stored column, unlike ``year(c) = y``, can be pushed to the scan when the
    column is a real date.
    """
    last = first_year if last_year is None else last_year
    d = _col(date_col)
    return (d >= F.lit(dt.date(first_year, 1, 1))) & (d < F.lit(dt.date(last + 1, 1, 1)))


def parse_timestamp(c: str | Column, fmt: str = TIMESTAMP_FORMAT) -> Column:
    """Text in ``fmt`` to a ``timestamp_ntz`` holding the same wall-clock time, NULL for text
    that does not fit (never an error, even with ANSI mode on).

    The text is read without a time zone, so a time in a daylight-saving gap of the session
    zone is kept as written instead of being shifted.
    """
    text = _col(c)
    return F.when(F.try_to_timestamp(text, F.lit(fmt)).isNotNull(), F.to_timestamp_ntz(text, F.lit(fmt)))
