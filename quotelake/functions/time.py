"""Epoch-second and timestamp conversions that ignore the session time zone.

All quote times are epoch seconds in UTC and are kept as ``TIMESTAMP_NTZ`` wall-clock
values. ``timestamp_seconds`` followed by a cast would shift them by the session zone,
so the conversion adds seconds to the NTZ epoch instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NTZ_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_time_range(seconds: Column | str) -> Column:
    """True for epoch seconds within the years 1 to 9999, which timestamps can hold."""
    return _col(seconds).between(FIRST_SECOND, LAST_SECOND)


def epoch_to_utc(seconds: Column | str) -> Column:
    """Epoch seconds to a UTC wall-clock ``TIMESTAMP_NTZ``; 0 is 1970-01-01.

    NULL, and seconds that no timestamp holds (such as milliseconds sent by mistake), give NULL.
    """
    return F.when(in_time_range(seconds), F.timestamp_add("SECOND", _col(seconds), F.expr(_NTZ_EPOCH)))


def utc_to_epoch(ts: Column | str) -> Column:
    """A UTC wall-clock ``TIMESTAMP_NTZ`` back to whole epoch seconds."""
    return F.timestamp_diff("SECOND", F.expr(_NTZ_EPOCH), _col(ts))


def utc_micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of a UTC wall-clock ``TIMESTAMP_NTZ``."""
    return F.timestamp_diff("MICROSECOND", F.expr(_NTZ_EPOCH), _col(ts))


def instant_to_epoch(ts: Column | str) -> Column:
    """Whole epoch seconds of an instant (``TIMESTAMP``); zone independent."""
    return F.unix_seconds(_col(ts))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar day of a ``TIMESTAMP_NTZ`` wall-clock value."""
    return F.to_date(_col(ts))


def iso_text(ts: Column | str) -> Column:
    """A whole-second ``TIMESTAMP_NTZ`` as ISO text ``YYYY-MM-DDTHH:MM:SS``.

    Casting NTZ to text never consults the session zone, unlike ``date_format``.
    """
    return F.replace(_col(ts).cast("string"), F.lit(" "), F.lit("T"))


def iso_to_utc(text: Column | str) -> Column:
    """ISO text back to ``TIMESTAMP_NTZ``."""
    return F.to_timestamp_ntz(_col(text))


def now_epoch() -> Column:
    """Current time in whole epoch seconds, fixed for the duration of one query."""
    return F.unix_seconds(F.current_timestamp())
