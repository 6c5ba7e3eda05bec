"""Standardizing raw extract lines and the facility master into typed staging rows.

Every step is one narrow projection over the scan: no shuffle, no UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.dates import parse_dmy, parse_dmy_or_iso
from martflow.functions.numbers import decimal_or_null, double_or_null, int_or_null, lenient_double
from martflow.functions.text import (NULL_TOKENS, clean_text_named, is_blank, is_one_of,
                                     null_tokens, sanitize, strip)
from martflow.schema import DATE_COLUMNS, LINE_ID_COLUMNS, STAGED_COLUMNS, TEXT_DEFAULTS

MISSING_DATE_TOKENS: list[str] = NULL_TOKENS + ["-"]


def clean_text(c: str | Column) -> Column:
    """Exact null token -> null, then CR/LF -> space and both ends stripped."""
    if isinstance(c, str):
        return clean_text_named(c)
    return sanitize(null_tokens(c))


def parse_flag(c: str | Column) -> Column:
    """'NO' -> false, 'SI' -> true, ignoring case and outer spaces; else null."""
    s = F.upper(strip(c))
    return F.when(s == "NO", F.lit(False)).when(s == "SI", F.lit(True))


def typed_value(c: str, v: Column, iso_dates: bool = True) -> Column:
    """Staged value of column ``c`` from its cleaned text ``v``.

    Dates are ISO text, or DateType when ``iso_dates`` is false.
    """
    if c in TEXT_DEFAULTS:
        v = F.coalesce(v, F.lit(TEXT_DEFAULTS[c]))
    if c in DATE_COLUMNS:
        v = parse_dmy_or_iso(v)
        if iso_dates:
            v = F.date_format(v, "yyyy-MM-dd")
    elif c == "anulados":
        v = parse_flag(v)
    elif c == "cantidades":
        v = int_or_null(v, "int")
    elif c == "precio_unitario":
        v = decimal_or_null(v, 14, 6)
    elif c == "total":
        v = decimal_or_null(v, 16, 2)
    return v.alias(c)


def stage_dispatch_extract(lines: DataFrame, iso_dates: bool = True) -> DataFrame:
    """The 30-column typed staging rows of raw extract lines, one per line, repeats kept.

    Cleaning and typing are two projections: each cleaned cell is computed
    once and then read by the several tests of its conversion.  With
    ``iso_dates`` false the dates stay DateType, for jobs that compute on them.
    """
    cleaned = lines.select(*LINE_ID_COLUMNS, *[clean_text(c).alias(c) for c in STAGED_COLUMNS])
    return cleaned.select(*LINE_ID_COLUMNS,
                          *[typed_value(c, F.col(c), iso_dates) for c in STAGED_COLUMNS])


def conversion_null_counts(lines: DataFrame) -> DataFrame:
    """Per converted column, values present after cleaning but nulled by the conversion."""
    converted = DATE_COLUMNS + ["anulados", "cantidades", "precio_unitario", "total"]
    cleaned = lines.select(*[clean_text(c).alias(c) for c in converted])
    both = cleaned.select(*[F.col(c).alias(f"_raw_{c}") for c in converted],
                          *[typed_value(c, F.col(c)) for c in converted])
    row = both.agg(*[F.count_if(F.col(f"_raw_{c}").isNotNull() & F.col(c).isNull()).alias(c)
                     for c in converted])
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("columna"), F.col(c).alias("nulos_por_conversion"))
        for c in converted])).alias("s")).select("s.*")


def parse_dispatch_dates(lines: DataFrame) -> DataFrame:
    """The eight date columns parsed with the d/M/yyyy mask, plus a rejection flag.

    Missing values (null, blank, null tokens, '-') are null and not rejected;
    any other value that is not a real d/M/yyyy date is null and rejects the row.
    """
    parsed = {c: parse_dmy(c) for c in DATE_COLUMNS}
    missing = {c: is_blank(c) | is_one_of(strip(c), MISSING_DATE_TOKENS) for c in DATE_COLUMNS}
    rejected = F.lit(False)
    for c in DATE_COLUMNS:
        rejected = rejected | (~missing[c] & parsed[c].isNull())
    return lines.select(*LINE_ID_COLUMNS, *[parsed[c].alias(c) for c in DATE_COLUMNS],
                        rejected.alias("rechazada"))


def date_rejects(lines: DataFrame) -> DataFrame:
    """Rejected rows of parse_dispatch_dates, with their raw date values."""
    bad = F.lit(False)
    for c in DATE_COLUMNS:
        missing = is_blank(c) | is_one_of(strip(c), MISSING_DATE_TOKENS)
        bad = bad | (~missing & parse_dmy(c).isNull())
    return lines.where(bad).select(*LINE_ID_COLUMNS, *DATE_COLUMNS)


def coerce_amounts(lines: DataFrame) -> DataFrame:
    """Quantity, unit price and total read leniently as doubles; unparseable gives 0."""
    return lines.select(*LINE_ID_COLUMNS,
                        lenient_double("cantidades").alias("cantidad"),
                        lenient_double("precio_unitario").alias("precio"),
                        lenient_double("total").alias("total"))


def standardize_place(c: str | Column) -> Column:
    """Place name stripped and upper-cased; null stays null."""
    return F.upper(strip(c))


def stage_facility_master(master: DataFrame) -> DataFrame:
    """Facility master with standardized place names and parsed coordinates."""
    return master.select(
        F.col("fila").cast("int").alias("fila"), "cod_ue", "nombre",
        standardize_place("departamento").alias("departamento"),
        standardize_place("provincia").alias("provincia"),
        standardize_place("distrito").alias("distrito"),
        double_or_null("norte", comma=True).alias("latitud"),
        double_or_null("este", comma=True).alias("longitud"))
