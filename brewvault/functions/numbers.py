"""Numeric parsing, exact aggregation and rounding expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from brewvault.functions.text import WHITE_SPACE

# Sums and means are taken on this decimal type so that they are exact for the
# stored double values and independent of the order of addition.
EXACT = DecimalType(38, 10)

# An optional sign, digits with at most one point before, among or after them, and
# optionally an exponent.
_NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_WHOLE_NUMBER = rf"^{WHITE_SPACE}*({_NUMBER}){WHITE_SPACE}*$"
_LEADING_NUMBER = rf"^{WHITE_SPACE}*({_NUMBER})"


def price_strict(c: Column) -> Column:
    """Transform-first reading: the trimmed text must be a number,
    anything else (``$2.10``, ``2,10``, ``2.1x``, junk) is null."""
    m = F.regexp_extract(c, _WHOLE_NUMBER, 1)
    return F.when(m != "", m.try_cast("double"))


def price_lenient(c: Column) -> Column:
    """Load-first reading: the longest number at the start of the text
    after leading white space, 0.0 when there is none; null stays null."""
    m = F.regexp_extract(c, _LEADING_NUMBER, 1)
    return F.when(c.isNull(), F.lit(None).cast("double")).when(m == "", F.lit(0.0)).otherwise(
        m.try_cast("double")
    )


def leading_number(c: Column) -> Column:
    """The longest number at the very start of the text, null when there is none."""
    m = F.regexp_extract(c, f"^({_NUMBER})", 1)
    return F.when(m != "", m.try_cast("double"))


def exact(c: Column) -> Column:
    """Cast a double measure to the exact decimal type used for sums and means."""
    return c.cast(EXACT)


def round_half_up(c: Column, places: int = 2) -> Column:
    """Round half away from zero to ``places`` decimals and return a double.

    Apply to an exact decimal (a sum or mean of :func:`exact` values) so that ties
    are real ties and not artefacts of binary floating point.
    """
    return F.round(c, places).cast("double")


def round_half_even(c: Column, places: int = 2) -> Column:
    """Round half to even (banker's rounding) and return a double."""
    return F.bround(c, places).cast("double")


# Values from here on leave no room in EXACT to add many of them.
_OVERSIZE = 1e18

Rounding = Callable[[Column, int], Column]


def total(c: Column) -> Column:
    """Aggregate: the sum of a double measure, exact however its rows are ordered.

    Values of 1e18 and more in size, infinity and NaN do not fit the exact sum, so they are
    added apart as doubles. Add such totals up with :func:`add_totals` and read them with
    :func:`rounded` or :func:`as_double`.
    """
    oversize = F.abs(c) >= _OVERSIZE
    return F.struct(
        F.sum(exact(F.when(~oversize, c))).cast(EXACT).alias("exact"), F.sum(F.when(oversize, c)).alias("oversize")
    )


def add_totals(t: Column) -> Column:
    """Aggregate: the sum of several totals."""
    return F.struct(F.sum(t["exact"]).cast(EXACT).alias("exact"), F.sum(t["oversize"]).alias("oversize"))


def as_double(t: Column) -> Column:
    """A total as a double; null when nothing was added."""
    whole = t["exact"].cast("double")
    return F.when(t["oversize"].isNull(), whole).otherwise(F.coalesce(whole, F.lit(0.0)) + t["oversize"])


def rounded(t: Column, places: int = 2, n: Column | None = None, rule: Rounding = round_half_up) -> Column:
    """A total, or with ``n`` the mean of its ``n`` values, rounded by ``rule``.
    A total with oversize values has no decimals left to round."""
    per = t["exact"] if n is None else t["exact"] / n.cast(DecimalType(20, 0))
    double = as_double(t) if n is None else as_double(t) / n
    return F.when(t["oversize"].isNull(), rule(per, places)).otherwise(double)


def rounded_mean(c: Column, places: int = 2, rule: Rounding = round_half_up) -> Column:
    """Aggregate: the mean of a double measure, rounded by ``rule``."""
    oversize = F.abs(c) >= _OVERSIZE
    return F.when(F.count_if(oversize) > 0, F.avg(c)).otherwise(
        rule(F.avg(exact(F.when(~oversize, c))), places)
    )
