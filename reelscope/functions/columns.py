"""Scalar column expressions: parsing text numbers, rounding and labels.

All of them compile to JVM expressions and stay inside whole-stage codegen;
none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain integer after trimming: optional sign, digits only.
INT_PATTERN = r"^[+-]?[0-9]+$"
# A plain decimal number after trimming: optional sign, digits with at most
# one decimal point. Thousands separators, decimal commas and words fail.
DOUBLE_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: Column | str) -> Column:
    """Text to int after trimming blanks; anything but a plain integer is NULL.

    ``'1994'`` and ``' 1994'`` give 1994; ``'1994.0'``, ``'19x5'``, ``''`` and
    values out of the int range give NULL. Never raises, in ANSI mode or not.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(INT_PATTERN), t.try_cast("int"))


def parse_double(c: Column | str) -> Column:
    """Text to double after trimming blanks; anything but a plain number is NULL.

    ``'7.5'`` and ``' 88'`` parse; ``'7,5'``, ``'1,204'``, ``'n/a'``, ``'-'`` and
    ``''`` give NULL.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(DOUBLE_PATTERN), t.try_cast("double"))


def snap(c: Column | str, digits: int = 9) -> Column:
    """Round a double half-up to ``digits`` decimals by way of a decimal.

    Means of doubles differ in their last bits with summation order, which
    depends on partitioning. Snapping to nine decimals before comparing or
    ranking makes the result independent of the physical plan.
    """
    return _col(c).try_cast(f"decimal(20,{digits})").cast("double")


def round_half_up(c: Column | str, digits: int = 2) -> Column:
    """Round half-up to ``digits`` decimals after snapping to nine.

    Rounding a double directly rounds its binary value, so 8.075 can become
    8.07; going through ``decimal(20,9)`` first rounds the decimal value the
    reader sees.
    """
    dec = _col(c).try_cast("decimal(20,9)")
    return F.round(dec, digits).cast("double")


def list_items(c: Column | str, sep: str = ",") -> Column:
    """Split a comma-joined field into an array of items, untrimmed, empties kept."""
    return F.split(_col(c), sep)


def distinct_items(c: Column | str, sep: str = ",") -> Column:
    """The non-empty items of a comma-joined field in listed order, repeats once; NULL stays NULL."""
    return F.array_distinct(F.filter(list_items(c, sep), lambda item: item != ""))


def default_if_null(c: Column | str, default: int) -> Column:
    """The parsed integer, or ``default`` when the raw value is NULL."""
    raw = _col(c)
    return F.when(raw.isNull(), F.lit(default)).otherwise(parse_int(raw))


def year_difference(start: Column | str, end: Column | str, inclusive: bool = False) -> Column:
    """``end - start``, plus one when both ends count."""
    diff = _col(end) - _col(start)
    return diff + F.lit(1) if inclusive else diff


def rate_per_period(total: Column | str, periods: Column | str) -> Column:
    """True division that gives NULL for a zero or NULL divisor."""
    return F.try_divide(_col(total).cast("double"), _col(periods).cast("double"))


def period_label(year: Column | str, length: int = 10) -> Column:
    """A forward period label such as ``1915-1924`` for 1915."""
    y = _col(year)
    return F.concat(y.cast("string"), F.lit("-"), (y + F.lit(length - 1)).cast("string"))


def span_label(start: Column | str, end: Column | str, is_open: Column, word: str) -> Column:
    """``start-end``, or ``start-<word>`` when the span is open.

    A NULL start gives NULL, as string concatenation does.
    """
    tail = F.when(is_open, F.lit(word)).otherwise(_col(end).cast("string"))
    return F.concat(_col(start).cast("string"), F.lit("-"), tail)
