"""Extended ISO-8601 date-time text: validation and wall-clock parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# YYYY-MM-DD, optionally one separator character and HH[:MM[:SS[.fff|.ffffff]]]
# with an optional +HH:MM / -HH:MM offset. Groups: 1-3 date, 4-6 time,
# 7 fraction, 8-10 offset sign, hours and minutes.
ISO_PATTERN = (
    "^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    "(?:[\\s\\S]([0-9]{2})(?::([0-9]{2})(?::([0-9]{2})(?:\\.([0-9]{6}|[0-9]{3}))?)?)?"
    "(?:([+-])([0-9]{2}):([0-9]{2}))?)?\\z"
)


def _group(text: Column, i: int) -> Column:
    return F.regexp_extract(text, ISO_PATTERN, i)


def _int_or(text: Column, i: int, default: int) -> Column:
    g = _group(text, i)
    return F.when(g == "", F.lit(default)).otherwise(g.cast("int"))


def iso_wall_clock(text: Column) -> Column:
    """Wall-clock time written in ``text`` as a TIMESTAMP (read as UTC).

    The offset is ignored rather than applied and fractions are dropped; a
    date alone gives midnight. NULL unless the text is valid: shape, calendar
    date, hour < 24, minute and second < 60, offset under 24 hours.
    """
    normal = F.replace(text, F.lit("Z"), F.lit("+00:00"))
    shaped = normal.rlike(ISO_PATTERN)
    hour, minute, second = _int_or(normal, 4, 0), _int_or(normal, 5, 0), _int_or(normal, 6, 0)
    off_h, off_m = _int_or(normal, 9, 0), _int_or(normal, 10, 0)
    in_range = (_group(normal, 1) != "0000") & (hour < 24) & (minute < 60) & (second < 60) & (off_h < 24) & (off_m < 60)
    day = F.try_to_date(F.concat_ws("-", _group(normal, 1), _group(normal, 2), _group(normal, 3)), "yyyy-MM-dd")
    stamp = F.try_make_timestamp(F.year(day), F.month(day), F.dayofmonth(day), hour, minute,
                                 second.cast("decimal(8,6)"), F.lit("UTC"))
    return F.when(shaped & in_range, stamp)


def iso_date(text: Column) -> Column:
    """Calendar date written in ``text`` (NULL unless the text is valid)."""
    normal = F.replace(text, F.lit("Z"), F.lit("+00:00"))
    day = F.try_to_date(F.concat_ws("-", _group(normal, 1), _group(normal, 2), _group(normal, 3)), "yyyy-MM-dd")
    return F.when(iso_wall_clock(text).isNotNull(), day)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))
