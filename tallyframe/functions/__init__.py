"""Column expressions shared by the analyses.  All are built-in Spark expressions, so they
stay inside whole-stage code generation."""

from tallyframe.functions.dates import (
    CALL_DATE_FORMAT,
    call_date_is_readable,
    parse_call_date,
    parse_timestamp,
    year_range,
)
from tallyframe.functions.epoch import (
    epoch_millis_to_utc,
    epoch_seconds_to_utc,
    utc_epoch_seconds,
    utc_hour_start_from_millis,
)

__all__ = [
    "CALL_DATE_FORMAT",
    "call_date_is_readable",
    "epoch_millis_to_utc",
    "epoch_seconds_to_utc",
    "parse_call_date",
    "parse_timestamp",
    "utc_epoch_seconds",
    "utc_hour_start_from_millis",
    "year_range",
]
