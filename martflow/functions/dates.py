"""Date expressions: strict text masks, yyyyMMdd keys and day differences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martflow.functions.text import col_, strip

DMY_SHAPE = r"^\d{1,2}/\d{1,2}/\d{4}$"
ISO_SHAPE = r"^\d{4}-\d{2}-\d{2}$"


def parse_dmy(c: str | Column) -> Column:
    """A real calendar date written d/M/yyyy (one or two digit day and month).

    Outer white space is ignored.  '31/02/2024', ISO text and junk give null.
    """
    s = strip(col_(c))
    return F.when(s.rlike(DMY_SHAPE), F.try_to_date(s, "d/M/yyyy"))


def parse_iso(c: str | Column) -> Column:
    s = strip(col_(c))
    return F.when(s.rlike(ISO_SHAPE), F.try_to_date(s, "yyyy-MM-dd"))


def parse_dmy_or_iso(c: str | Column) -> Column:
    """A real date written d/M/yyyy or yyyy-MM-dd; anything else is null."""
    return F.coalesce(parse_dmy(c), parse_iso(c))


def key_to_date(k: str | Column) -> Column:
    """Date encoded by an integer yyyyMMdd key; null for -1, 0 or an impossible day."""
    k = col_(k)
    return F.when(k.between(10000101, 99991231),
                  F.try_to_date(k.cast("string"), "yyyyMMdd"))


def date_key(d: str | Column) -> Column:
    """yyyyMMdd integer key of a date."""
    d = col_(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def days_between(end: str | Column, start: str | Column) -> Column:
    """Signed day difference end - start; negatives are kept."""
    return F.datediff(col_(end), col_(start))


def month_name_padded(d: str | Column) -> Column:
    """English month name blank-padded to 9 characters, as a 'Month' format gives."""
    return F.rpad(F.date_format(col_(d), "MMMM"), 9, " ")


def issue_month(d: str | Column) -> Column:
    """yyyyMM partition value of an issue date."""
    d = col_(d)
    return (F.year(d) * 100 + F.month(d)).cast("int")
