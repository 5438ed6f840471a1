"""Date expressions and the CRM's wire format for dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def month_start(d: Column | str) -> Column:
    """First day of the date's calendar month, as a DATE."""
    return F.trunc(_col(d), "month")


def midnight_utc(d: Column | str) -> Column:
    """The TIMESTAMP at midnight UTC of a DATE, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(_col(d)).cast("long") * F.lit(86400))


def wire_date(d: Column | str) -> Column:
    """A DATE as the CRM receives it: ISO instant at midnight UTC with milliseconds.

    For example 2024-03-09 becomes '2024-03-09T00:00:00.000Z'; NULL stays NULL.
    """
    c = _col(d)
    return F.when(c.isNotNull(), F.concat(F.date_format(c, "yyyy-MM-dd"), F.lit("T00:00:00.000Z")))


def utc_text(ts: Column | str) -> Column:
    """A TIMESTAMP as 'yyyy-MM-dd HH:mm:ss' in UTC, independent of the session zone."""
    c = _col(ts)
    local = F.convert_timezone(F.current_timezone(), F.lit("UTC"), c.cast("timestamp_ntz"))
    return F.date_format(local, "yyyy-MM-dd HH:mm:ss")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a TIMESTAMP, independent of the session zone."""
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), _col(ts).cast("timestamp_ntz")))


def whole_months_between(later: Column | str, earlier: Column | str) -> Column:
    """Calendar months from ``earlier``'s month to ``later``'s month."""
    lat, ear = _col(later), _col(earlier)
    return ((F.year(lat) - F.year(ear)) * 12 + F.month(lat) - F.month(ear)).cast("int")
