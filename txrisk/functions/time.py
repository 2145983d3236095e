"""Calendar and clock expressions on transaction times, all in UTC.

These are thin, JVM-side column expressions so they stay inside whole-stage
code generation. The session time zone must be UTC (see ``txrisk.session``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.to_date(_col(ts))


def weekday_name(ts: Column | str) -> Column:
    """Full English weekday name, such as ``Monday``."""
    return F.date_format(_col(ts), "EEEE")


def date_stamp(ts: Column | str) -> Column:
    """``yyyy_MM_dd`` text of a time, as used in model version aliases."""
    return F.date_format(_col(ts), "yyyy_MM_dd")


def as_date(value) -> Column:
    """A date literal from text, a ``date`` or a column."""
    if isinstance(value, Column):
        return F.to_date(value)
    return F.to_date(F.lit(str(value)))


def as_timestamp(value) -> Column:
    """A timestamp literal from text, a ``datetime`` or a column."""
    if isinstance(value, Column):
        return value.cast("timestamp")
    return F.lit(str(value)).cast("timestamp")
