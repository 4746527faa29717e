"""Parsers for the text fields of the raw tables, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sale_day(c: str | Column = "sale_date") -> Column:
    """A till date written either as ``yyyy-MM-dd`` or as ``dd.MM.yyyy``."""
    c = _col(c)
    return F.coalesce(F.try_to_date(c, "yyyy-MM-dd"),
                      F.try_to_date(c, "dd.MM.yyyy"))


def sale_hour(c: str | Column = "sale_time") -> Column:
    """The hour of a clock time: the integer before the first ``:``.

    ``9:05:00`` gives 9 and ``13:59:59`` gives 13; anything that is not an
    hour from 0 to 23 gives null.
    """
    h = F.split_part(_col(c), F.lit(":"), F.lit(1)).try_cast("int")
    return F.when(h.between(0, 23), h)


def wall_clock(c: str | Column) -> Column:
    """The local wall-clock time of ``2019-07-01 14:00:00 +0200 UTC``; the offset is ignored."""
    return F.to_timestamp_ntz(F.substring(_col(c), 1, 19))


def wall_date(c: str | Column) -> Column:
    """The wall-clock date written at the start of a timestamp text."""
    return F.to_date(F.substring(_col(c), 1, 10))


def _offset_minutes(text: Column) -> Column:
    sign = F.when(F.substring(text, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    digits = F.regexp_replace(text, "[^0-9]", "")
    hours = F.substring(digits, 1, 2).try_cast("int")
    minutes = F.coalesce(F.substring(digits, 3, 2).try_cast("int"), F.lit(0))
    return F.coalesce(sign * (hours * 60 + minutes), F.lit(0))


def utc_wall_clock(c: str | Column) -> Column:
    """Read a timestamp text with its UTC offset and give the UTC wall clock.

    Accepts ``2022-08-01 12:00:00 +0200 UTC`` and ``2021-06-01T10:00:00+02:00``;
    both give the instant as a UTC ``timestamp_ntz`` (10:00 and 08:00 here).
    The arithmetic is on the text, so the result does not depend on the
    session time zone.
    """
    c = _col(c)
    local = F.to_timestamp_ntz(F.regexp_replace(F.substring(c, 1, 19), "T", " "))
    offset = F.regexp_extract(F.substring(c, 20, 20), r"([+-]\d{2}:?\d{2})", 1)
    return F.timestamp_add("MINUTE", -_offset_minutes(offset), local)


def decimal_comma(c: str | Column) -> Column:
    """Read ``8,5`` as 8.5; text that is not a number gives null."""
    return F.regexp_replace(F.trim(_col(c)), ",", ".").try_cast("double")


def day_first_date(c: str | Column) -> Column:
    """A ``dd/MM/yyyy`` date."""
    return F.try_to_date(_col(c), "dd/MM/yyyy")
