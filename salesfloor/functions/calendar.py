"""UTC calendar fields of timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_S = 86400
_HOUR_S = 3600


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_DAY_S * 1_000_000)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """The UTC hour of the day, 0 to 23."""
    return F.pmod(F.floor(F.unix_micros(_col(ts)) / F.lit(_HOUR_S * 1_000_000)), F.lit(24)).cast("int")


def hour_start(ts: Column | str) -> Column:
    """The instant rounded down to the UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_micros(_col(ts)) / F.lit(_HOUR_S * 1_000_000)) * F.lit(_HOUR_S))


def month_start(ts: Column | str) -> Column:
    """The first day of the UTC calendar month."""
    return F.trunc(utc_date(ts), "month")


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    return F.floor((F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000)).cast("long")
