"""Scalar column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never depend on the session time zone: instants are
carried as ``timestamp_ntz`` holding UTC wall-clock time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Validity bounds of slowly changing dimensions: the first version of an id is
# valid from the start of time, the latest one until the end of time.
START_OF_TIME = dt.datetime(1, 1, 1, 0, 0, 0)
END_OF_TIME = dt.datetime(3000, 1, 1, 0, 0, 0)
# Business time given to purchases that carry no synthetic generated_date.
BUSINESS_TIME_FALLBACK = dt.datetime(2025, 1, 1, 10, 10, 10)

_EPOCH = dt.datetime(1970, 1, 1)
_HAS_ZONE = r"(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$"
# The text of a time followed by "000000Z": date, time of day, and six digits of a fraction if there is one.
_PADDED_TIME = r"^(.{10}) (.{8})(?:0{6}|([.][0-9]{6})0*)Z$"
_USUAL_UTC = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?Z?\z"


def ntz_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal."""
    text = f"{value.year:04d}-{value.month:02d}-{value.day:02d} {value.hour:02d}:{value.minute:02d}:{value.second:02d}"
    return F.lit(text).cast("timestamp_ntz")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_time(c) -> Column:
    """ISO 8601 text to the UTC instant it denotes, as ``timestamp_ntz``.

    ``Z`` and ``+hh:mm`` offsets are honoured; text without a zone is UTC.
    Unparsable text becomes NULL. The result does not depend on the session
    time zone: the text is read as an absolute instant, turned into epoch
    microseconds and added to the epoch without any zone. Text in the usual form,
    in UTC, is read without its zone instead, as looking up a zone for every row
    takes most of the time.
    """
    s = F.trim(_col(c))
    zoned = F.when(s.rlike(_HAS_ZONE), s).otherwise(F.concat(s, F.lit("Z")))
    micros = F.unix_micros(zoned.try_cast("timestamp"))
    return F.when(s.rlike(_USUAL_UTC), F.rtrim(s, F.lit("Z")).try_cast("timestamp_ntz")).otherwise(
        F.timestamp_add("MICROSECOND", micros, ntz_literal(_EPOCH)))


def iso_utc_text(c) -> Column:
    """``timestamp_ntz`` (UTC) to ISO text: ``yyyy-MM-ddTHH:mm:ss[.ffffff]Z``.

    Built from the zone-free text of the value, not from ``date_format``,
    which passes through the session time zone and would move wall times
    that fall in a daylight-saving gap there. The value is named only once, as
    Spark would otherwise work out a parsed time anew for each part of the text.
    """
    return F.regexp_replace(F.concat(_col(c).cast("string"), F.lit("000000Z")), _PADDED_TIME, "$1T$2$3Z")


def stamp_text(c) -> Column:
    """``timestamp_ntz`` to the 14-digit batch stamp ``yyyyMMddHHmmss``, independent of the session zone."""
    return F.regexp_replace(F.substring(_col(c).cast("string"), 1, 19), "[^0-9]", "")


def id_text(c) -> Column:
    """A 64-bit id (stored as long or as a whole-number double) as text: 12.0 -> '12'."""
    return _col(c).cast("long").cast("string")


def surrogate_key(*cols) -> Column:
    """Deterministic text key of the given columns.

    MD5 over the values joined by a separator, with NULL written as an
    explicit marker so that (NULL, 'a') and ('a', NULL) stay distinct.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit("\\N")) for c in cols]
    return F.md5(F.concat_ws("\u001f", *parts))


def key_bytes(c) -> Column:
    """A surrogate key as its 16 bytes; any other text as longer bytes, so that different texts stay different."""
    text = _col(c)
    return F.when(text.rlike(r"^[0-9a-f]{32}\z"), F.unhex(text)).otherwise(F.encode(F.concat(F.lit(" " * 17), text), "UTF-8"))


def business_time(generated, fallback: dt.datetime = BUSINESS_TIME_FALLBACK) -> tuple[Column, Column]:
    """``generated_datetime`` and ``generated_date`` from a synthetic business time.

    A NULL time falls back to ``fallback`` (2025-01-01 10:10:10 by default).
    """
    ts = F.coalesce(utc_time(generated), ntz_literal(fallback))
    return ts, F.to_date(ts)


def calendar_features(day) -> list[Column]:
    """ISO weekday (Monday 1 .. Sunday 7), month, year and a weekend flag of a date."""
    d = _col(day)
    weekday = (F.weekday(d) + 1).cast("int")
    return [
        weekday.alias("day_of_the_week"),
        F.month(d).alias("record_month"),
        F.year(d).alias("record_year"),
        F.when(weekday.isin(6, 7), 1).otherwise(0).alias("is_weekend"),
    ]


def percent_change(current, previous) -> Column:
    """(current - previous) / previous x 100 to two places, half away from zero.

    NULL when there is no previous value or it is zero.
    """
    cur, prev = _col(current).cast("double"), _col(previous).cast("double")
    return F.when(prev.isNull() | (prev == 0), F.lit(None).cast("double")).otherwise(
        F.round((cur - prev) / prev * 100.0, 2)
    )
