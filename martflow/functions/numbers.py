"""Numeric expressions: lenient and strict parsing, and exact rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martflow.functions.text import col_, strip

# A plain number: optional sign, digits, optional dot fraction, optional exponent.
NUMBER_SHAPE = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# A plain dot-decimal: optional sign, digits, optional dot fraction.
DECIMAL_SHAPE = r"^[+-]?(\d+\.?\d*|\.\d+)$"
INTEGER_SHAPE = r"^[+-]?\d+$"


def lenient_double(c: str | Column, default: float = 0.0) -> Column:
    """Read text as a double; null, blank or unparseable gives ``default``."""
    s = strip(col_(c))
    return F.coalesce(F.when(s.rlike(NUMBER_SHAPE), s.try_cast("double")), F.lit(default))


def decimal_or_null(c: str | Column, precision: int, scale: int, comma: bool = False) -> Column:
    """Plain dot-decimal text as decimal(p, s); anything else is null.

    With ``comma`` a decimal comma is read as a dot first.
    """
    s = strip(col_(c))
    if comma:
        s = F.translate(s, ",", ".")
    return F.when(s.rlike(DECIMAL_SHAPE), s.try_cast(f"decimal({precision},{scale})"))


def double_or_null(c: str | Column, comma: bool = False) -> Column:
    s = strip(col_(c))
    if comma:
        s = F.translate(s, ",", ".")
    return F.when(s.rlike(DECIMAL_SHAPE), s.try_cast("double"))


def int_or_null(c: str | Column, kind: str = "int") -> Column:
    """Optional sign and digits as an integer; anything else (or overflow) is null."""
    s = strip(col_(c))
    return F.when(s.rlike(INTEGER_SHAPE), s.try_cast(kind))


def strict_integer(c: str | Column, name: str, kind: str = "bigint") -> Column:
    """Optional sign and digits as an integer; any other non-null value fails the job.

    The error names the column and the offending value.
    """
    raw = col_(c)
    parsed = int_or_null(raw, kind)
    return (F.when(raw.isNull(), F.lit(None).cast(kind))
             .when(parsed.isNotNull(), parsed)
             .otherwise(F.raise_error(F.concat(
                 F.lit(f"column {name}: value is not an integer: '"), raw, F.lit("'")))
                 .cast(kind)))


def round_half_even_2(x: str | Column) -> Column:
    """x * 100 rounded to the nearest integer, ties to even, divided by 100 (on doubles).

    Adding 0.0 turns a negative zero into zero.
    """
    return F.rint(col_(x) * 100.0) / 100.0 + F.lit(0.0)


def ratio_rounded(num: str | Column, den: str | Column, places: int = 2, scale: int = 1) -> Column:
    """round(scale * num / den, places), half away from zero, computed exactly on integers.

    Null when ``den`` is 0 or null.  Avoids the binary-float ties that a
    double division followed by round() would get wrong.
    """
    n = col_(num).cast("long") * F.lit(scale)
    d = col_(den).cast("long")
    unit = 10 ** places
    top = F.abs(n) * (2 * unit) + d
    q = ((top - F.pmod(top, d * 2)) / (d * 2)).cast("long")
    return F.when(d > 0, (F.signum(n) * q / F.lit(float(unit))).cast("double"))
