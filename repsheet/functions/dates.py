"""Text dates, month bounds and interval arithmetic.

The desk types dates by hand, so the raw tables hold them as text in many shapes. One rule decides what a text
means everywhere in the library:

* outer white space is ignored;
* the text is ``YYYY-MM-DD`` or ``YYYY/MM/DD`` (two-digit month and day, one separator kind), optionally followed by
  ``T`` or one space and ``HH:MM``, optionally ``:SS``, optionally a fraction of a second, optionally ``Z``;
  ``T`` and ``Z`` may be lower case;
* the date and time must exist; fractions are truncated to microseconds;
* without ``Z`` the value is local wall-clock time; with ``Z`` it is UTC and is converted to the studio's zone.

Everything else (``DD/MM/YYYY``, ``undefined``, ``Invalid Date``, empty text) is rejected and parses to NULL.
All of it is one JVM expression tree: no Python runs per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from repsheet.config import DEFAULT

# Accepted shape of a text date; groups: date, separator, time, fraction, zone marker.
TEXT_DATE_PATTERN = (
    r"^(\d{4}([-/])\d{2}\2\d{2})(?:[Tt ](\d{2}:\d{2}(?::\d{2}(?:\.(\d+))?)?)([Zz])?)?$"
)
_OUTER_SPACE = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed_text(c: Column | str) -> Column:
    """The text with outer white space (spaces, tabs, line breaks) removed."""
    return F.btrim(_col(c), F.lit(" \t\n\r\f\u000b"))


def text_date_shape_ok(c: Column | str) -> Column:
    """True when the trimmed text has an accepted shape (the date may still not exist)."""
    return F.coalesce(trimmed_text(c).rlike(TEXT_DATE_PATTERN), F.lit(False))


def parse_text_timestamp(c: Column | str, time_zone: str = DEFAULT.time_zone) -> Column:
    """Local ``timestamp_ntz`` of a text date, or NULL when the text is NULL or rejected.

    One regular expression checks the shape; the value is then rebuilt with plain substring operations and
    ``try_cast``, which turns impossible dates and times (30 February, 24:00, second 60) into NULL.
    """
    t = trimmed_text(c)
    utc = (F.length(t) > 10) & (F.upper(F.substring(t, -1, 1)) == "Z")
    date_part = F.translate(F.substring(t, 1, 10), "/", "-")
    rest = F.substring(t, 12, 64)
    time_part = F.when(utc, F.substring(rest, F.lit(1), F.length(rest) - 1)).otherwise(rest)
    normalized = F.when(F.length(t) == 10, date_part).otherwise(F.concat(date_part, F.lit(" "), time_part))
    parsed = F.when(t.rlike(TEXT_DATE_PATTERN), normalized.try_cast("timestamp_ntz"))
    return F.when(utc, F.convert_timezone(F.lit("UTC"), F.lit(time_zone), parsed)).otherwise(parsed)


def text_date_ok(c: Column | str, time_zone: str = DEFAULT.time_zone) -> Column:
    """True when the text parses; false for NULL, empty or rejected text."""
    return parse_text_timestamp(c, time_zone).isNotNull()


def written_date(c: Column | str) -> Column:
    """The calendar date written in an accepted text (first ten characters), without any zone shift."""
    t = trimmed_text(c)
    ok = parse_text_timestamp(c).isNotNull()
    return F.when(ok, F.translate(F.substring(t, 1, 10), "/", "-").try_cast("date"))


def ts_literal(value: dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal (dates become midnight)."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def month_start(value: dt.datetime | dt.date) -> dt.datetime:
    """``M``: midnight of the first day of the month of ``value``."""
    return dt.datetime(value.year, value.month, 1)


def previous_month_start(value: dt.datetime | dt.date) -> dt.datetime:
    """``P``: midnight of the first day of the month before ``value``'s month."""
    year, month = (value.year, value.month - 1) if value.month > 1 else (value.year - 1, 12)
    return dt.datetime(year, month, 1)


def add_months(value: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic with the day clipped to the target month's length."""
    total = value.year * 12 + value.month - 1 + months
    year, month = divmod(total, 12)
    month += 1
    days = [31, 29 if (year % 4 == 0 and (year % 100 != 0 or year % 400 == 0)) else 28, 31, 30, 31, 30, 31, 31, 30,
            31, 30, 31][month - 1]
    return dt.date(year, month, min(value.day, days))


def minute_floor(c: Column | str) -> Column:
    """Cut a ``timestamp_ntz`` to the minute, staying in ``timestamp_ntz``."""
    ts = _col(c)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.lit(0))


def epoch_seconds(c: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00 of a wall-clock ``timestamp_ntz`` (no zone involved)."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(c))


def plus_minutes(c: Column | str, minutes: int) -> Column:
    return F.timestamp_add("MINUTE", F.lit(minutes), _col(c))
