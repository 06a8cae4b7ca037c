"""Date parsing and calendar expressions.

Each parser is one anchored ``regexp_extract`` per accepted form over the raw text,
with surrounding white space absorbed by the pattern, followed by a strict
``try_to_date``: impossible dates such as 30 February give null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from brewvault.functions.text import WHITE_SPACE

_WS = WHITE_SPACE
# month/day/year after optional white space, then the end (white space allowed) or
# a space and anything.
_MDY_ROW = rf"^{_WS}*([0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}})(?: (?s:.*)|{_WS}*)$"
# A YYYY-MM-DD prefix after optional white space, anything after it.
_ISO_PREFIX = rf"^{_WS}*([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})"
# Exactly YYYY-MM-DD, then the end (white space allowed) or a space and anything.
_ISO_ROW = rf"^{_WS}*([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})(?: (?s:.*)|{_WS}*)$"


def _mdy(c: Column) -> Column:
    m = F.regexp_extract(c, _MDY_ROW, 1)
    return F.when(m != "", F.try_to_date(m, "M/d/yyyy"))


def mixed_date(c: Column) -> Column:
    """Parse date text row by row (load-first rule).

    After trimming, text with '/' must start with month/day/year (one- or two-digit
    month and day, four-digit year) followed by the end or by a space and anything;
    other text must start with a ``YYYY-MM-DD`` date. Anything else is null.
    """
    iso = F.regexp_extract(c, _ISO_PREFIX, 1)
    return (
        F.when(c.contains("/"), _mdy(c))
        .when(iso != "", F.try_to_date(iso, "yyyy-MM-dd"))
        .otherwise(F.lit(None).cast("date"))
    )


def single_format_date(c: Column, slash_format: bool) -> Column:
    """Parse date text with one format for the whole column (transform-first rule).

    The trimmed text is cut at its first space; the part before it must be
    month/day/year when ``slash_format`` is true, else exactly ``YYYY-MM-DD``.
    """
    if slash_format:
        return _mdy(c)
    # The cast reads the same form several times faster than a date pattern.
    iso = F.regexp_extract(c, _ISO_ROW, 1)
    return F.when(c.contains("-") & (iso != ""), iso.try_cast("date"))


def date_key(d: Column) -> Column:
    """``yyyymmdd`` as a number; null for a null date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")


def date_from_key(key: Column) -> Column:
    """The date of a ``yyyymmdd`` key; null for a null key and for one that names no day,
    such as 0 or 20240230."""
    text = key.cast("string")
    return F.when(F.length(text) == 8, F.try_to_date(text, "yyyyMMdd"))


def calendar_columns(d: Column, week_starts_sunday: bool) -> dict[str, Column]:
    """Calendar attributes of a date.

    ``week_starts_sunday`` selects the load-first convention (Sunday is day 0, weekend is
    0 and 6); otherwise Monday is day 0 and the weekend is 5 and 6 (transform-first).
    A null date gives key 0 and weekend 0 under the transform-first convention.
    """
    if week_starts_sunday:
        dow = (F.dayofweek(d) - 1).cast("int")
        return {
            "date_key": date_key(d),
            "year": F.year(d).cast("int"),
            "month": F.month(d).cast("int"),
            "day_of_week": dow,
            "is_weekend": F.when(dow.isin(0, 6), 1).when(dow.isNotNull(), 0).cast("int"),
        }
    dow = F.weekday(d).cast("int")
    return {
        "date_key": F.coalesce(date_key(d), F.lit(0).cast("bigint")),
        "year": F.year(d).cast("int"),
        "month": F.month(d).cast("int"),
        "day_of_week": dow,
        "is_weekend": F.when(dow >= 5, 1).otherwise(0).cast("int"),
    }


def utc_date(c: Column) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    return F.to_date(F.to_utc_timestamp(c, F.current_timezone()))
