"""Column expressions for the three clocks of the reports.

Every timestamp here is ``timestamp_ntz`` (a wall-clock time without zone), so no
result depends on the session time zone.  Offsets are read from the update text
itself, zone rules from the IANA database through ``convert_timezone``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-ddTHH:mm:ss followed by a signed HH:mm offset, nothing else.
OFFSET_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_offset_text(c) -> Column:
    """True when the text has the offset layout, a real calendar date and a time of day 00:00:00-23:59:59."""
    c = _col(c)
    # The pattern fixes the layout, so a plain cast, which is much faster than parsing by a format, will do.
    parsed = F.substring(c, 1, 19).try_cast("timestamp_ntz")
    return F.coalesce(c.rlike(OFFSET_TEXT_PATTERN) & parsed.isNotNull(), F.lit(False))


def offset_hours(c) -> Column:
    """Signed hour part of the offset (characters 20-22); NULL when it is not a number."""
    return F.substring(_col(c), 20, 3).try_cast("int")


def wall_clock(c) -> Column:
    """The first 19 characters as a timestamp; call only on validated text."""
    return F.substring(_col(c), 1, 19).cast("timestamp_ntz")


def local_from_offset_text(c) -> Column:
    """Local update time as the reports define it: the first 19 characters plus the
    signed offset hours (offset minutes ignored).  ``2021-06-08T00:38:18-04:00`` gives
    ``2021-06-07 20:38:18``.  NULL for text that fails :func:`valid_offset_text`."""
    c = _col(c)
    return F.when(valid_offset_text(c), F.timestamp_add("HOUR", offset_hours(c), wall_clock(c)))


def utc_from_offset_text(c) -> Column:
    """The text read as ISO 8601 with its offset, as UTC wall-clock time.
    ``2021-06-08T00:38:18-04:00`` gives ``2021-06-08 04:38:18``."""
    c = _col(c)
    sign = F.when(F.substring(c, 20, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    minutes = sign * (F.substring(c, 21, 2).try_cast("int") * 60 + F.substring(c, 24, 2).try_cast("int"))
    return F.when(valid_offset_text(c), F.timestamp_add("MINUTE", -minutes, wall_clock(c)))


def as_of_literal(as_of: str) -> Column:
    """Run time literal; built from text so the session time zone cannot shift it."""
    return F.lit(as_of).cast("timestamp_ntz")


def to_zone(c, tz: str) -> Column:
    """UTC wall-clock time to wall-clock time of ``tz``, daylight saving applied."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), _col(c))


def business_date(c, hours: int) -> Column:
    """Date of a UTC time moved by a fixed number of hours (no daylight saving)."""
    return F.to_date(F.timestamp_add("HOUR", F.lit(hours), _col(c)))


def weekday_number(c) -> Column:
    """Weekday number with Sunday 0 through Saturday 6."""
    return F.dayofweek(_col(c)) - 1


def weekday_name(c) -> Column:
    """English weekday name, capitalised ('Wednesday')."""
    return F.date_format(_col(c), "EEEE")


def week_start(c) -> Column:
    """The Monday on or before the date."""
    return F.trunc(_col(c), "week")


def date_literal(d: _dt.date) -> Column:
    return F.lit(d.isoformat()).cast("date")


def seconds_between(start, end) -> Column:
    """Seconds from ``start`` to ``end`` (both ``timestamp_ntz``), fractions kept.  The
    difference is taken as a day-time interval, so no time zone is involved."""
    return (_col(end) - _col(start)).cast("interval second").cast("decimal(20,6)").cast("double")


def hour_number(c) -> Column:
    """Hours since 1970-01-01 of a ``timestamp_ntz`` (no time zone involved); a
    segment key for series that can hold many rows per day."""
    c = _col(c)
    return F.unix_date(F.to_date(c)).cast("long") * 24 + F.hour(c)
