"""Date parsing: day first with a fixed list of formats, and by formats that the caller supplies."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A trailing time of day after a space or 'T': 10:00, 10:00:59, 10:00:59.123, 10:00 PM.
_TIME_SUFFIX = r"(?:\s+|T)[0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,9})?)?(?:\s*[AaPp][Mm])?$"
# d/M/yyyy, d-M-yyyy and d.M.yyyy, the same separator twice, rewritten to yyyy-M-d.
_DAY_FIRST = r"^([0-9]{1,2})([/.-])([0-9]{1,2})\2([0-9]{4})$"
_ISO = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


# Parts of a caller's format, and the digits each reads.
_FORMAT_PARTS = {"d": "([0-9]{1,2})", "M": "([0-9]{1,2})", "dd": "([0-9]{2})", "MM": "([0-9]{2})",
                 "yy": "([0-9]{2})", "yyyy": "([0-9]{4})"}


def _without_time(col: Column) -> Column:
    return F.when(col.contains(":"), F.regexp_replace(col, _TIME_SUFFIX, "")).otherwise(col)


def parse_date_format(col: Column, pattern: str, seen: Column) -> Column:
    """Read trimmed text by one format of d, dd, M, MM, yy, yyyy and literal separators; anything else gives null.

    The whole text must fit, apart from a trailing time, and be a real date.
    ``seen`` is the year in which the text was known: yy means the latest year
    with those digits that is not after it.
    """
    tokens = re.findall(r"d+|M+|y+|[^dMy]+", pattern)
    parts = [token for token in tokens if token[0] in "dMy"]
    if sorted(token[0] for token in parts) != ["M", "d", "y"] or not set(parts) <= set(_FORMAT_PARTS):
        raise ValueError(f"not a date format of day, month and year: {pattern!r}")
    expected = "^" + "".join(_FORMAT_PARTS.get(token) or re.escape(token) for token in tokens) + "$"
    text = _without_time(col)
    found = {token[0]: F.regexp_extract(text, expected, at) for at, token in enumerate(parts, 1)}
    year = found["y"]
    if "yy" in parts:
        year = (seen - F.pmod(seen - year.try_cast("int"), F.lit(100))).cast("string")
    return F.when(text.rlike(expected), F.try_to_date(F.concat_ws("-", year, found["M"], found["d"]), "yyyy-M-d"))


def parse_day_first_date(col: Column) -> Column:
    """Read d/M/yyyy, d-M-yyyy, d.M.yyyy or yyyy-M-d; anything else gives null.

    A trailing time is ignored. Two-digit years, impossible calendar dates
    (31/02/2022) and month-first text that is not a valid day-first date give
    null. Apply after the text rule.
    """
    iso = F.regexp_replace(_without_time(col), _DAY_FIRST, "$4-$3-$1")
    # A cast reads other forms too, but gets only text of this one: anything else is extracted as ''.
    return F.regexp_extract(iso, _ISO, 0).try_cast("date")


def utc_date(moment: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session's time zone."""
    days = F.floor(F.unix_micros(moment) / F.lit(86_400_000_000)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)
