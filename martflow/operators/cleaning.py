"""Cleaning raw CSV drops: null tokens, sanitizing, the bad-line policy, empty
rows and header mapping.

Every record carries its header's width and its file's count of over-long
records, so deciding that a file fails or which lines it skips needs no
shuffle and no join.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.text import NULL_TOKENS, col_, is_blank, null_tokens, sanitize, strip
from martflow.schema import EMPTY_HEADERS, RAW_COLUMNS
from martflow.sources.landing import DEFAULT_ENCODINGS, detect_encoding, file_records

LENIENT_KEYWORDS = ("cd1", "dataset")

# Accented Latin letters and their base letters, derived from Unicode decomposition.
_ACCENTED = [chr(c) for c in range(0xC0, 0x250)
             if len(unicodedata.normalize("NFD", chr(c))) > 1
             and unicodedata.normalize("NFD", chr(c))[0].isascii()
             and chr(c) not in "ñÑ"]
ACCENT_FROM = "".join(_ACCENTED)
ACCENT_TO = "".join(unicodedata.normalize("NFD", ch)[0] for ch in _ACCENTED)



def is_lenient(file_name: str | Column, keywords: tuple[str, ...] = LENIENT_KEYWORDS) -> Column:
    """Sources whose lower-cased name holds a keyword skip over-long lines."""
    name = F.lower(col_(file_name))
    out = F.lit(False)
    for k in keywords:
        out = out | F.contains(name, F.lit(k))
    return out


def with_policy(files: DataFrame, keywords: tuple[str, ...] = LENIENT_KEYWORDS) -> DataFrame:
    """Add whether the record's file is lenient, and the file's outcome."""
    return (files.withColumn("lenient", is_lenient("file_name", keywords))
                 .withColumn("outcome",
                             F.when(F.col("bad_records") == 0, F.lit("ok"))
                              .when(F.col("lenient"), F.lit("skipped_lines"))
                              .otherwise(F.lit("failed"))))


def has_content(fields: Column, width: int) -> Column:
    """Some of the first ``width`` fields is neither null nor blank."""
    return F.exists(F.slice(fields, 1, width), lambda x: ~is_blank(x))


def fields_to_columns(rows: DataFrame, fields: str = "_fields",
                      drop_empty: bool = False) -> DataFrame:
    """Fields map by position to the 37 raw columns; missing fields are null.

    Emptiness is decided on the record's array before it becomes columns:
    a filter over 37 aliased cell expressions would make the optimizer's
    constraint propagation grow exponentially.
    """
    if drop_empty:
        rows = rows.where(has_content(F.col(fields), len(RAW_COLUMNS)))
    return rows.select("file_name", "record_no",
                       *[F.try_element_at(fields, F.lit(i + 1)).alias(c)
                         for i, c in enumerate(RAW_COLUMNS)])


def raw_records(landing: DataFrame, drop_empty: bool = False) -> DataFrame:
    """All-text records of every drop, decoded as UTF-8, null tokens as null, untrimmed."""
    rows = file_records(landing).where("record_no > 0").select(
        "file_name", "record_no", F.transform("fields", lambda x: null_tokens(x)).alias("_fields"))
    return fields_to_columns(rows, drop_empty=drop_empty)


def policy_files(landing: DataFrame, order: tuple[str, ...] = DEFAULT_ENCODINGS,
                 keywords: tuple[str, ...] = LENIENT_KEYWORDS,
                 headers_only: bool = False) -> DataFrame:
    """Records of decoded files (first encoding that fits) with the bad-line decision."""
    records = file_records(landing, detect_encoding("content", order), headers_only)
    return with_policy(records, keywords)


def split_malformed(files: DataFrame) -> DataFrame:
    """Per-file outcome of the bad-line policy."""
    return files.where("record_no = 0").select("file_name", "lenient", "bad_records", "outcome")


def rejected_records(files: DataFrame) -> DataFrame:
    """Records longer than their header, with file and record number."""
    return files.where((F.col("record_no") > 0) & (F.size("fields") > F.col("width"))).select(
        "file_name", "record_no", F.size("fields").alias("campos"),
        F.col("width").alias("campos_encabezado"), "outcome")


def accepted_records(files: DataFrame) -> DataFrame:
    """Records passed on: none from failed files, over-long ones skipped in lenient files.

    Record numbers keep their place in the file.
    """
    passed = ((F.col("record_no") > 0) & (F.col("outcome") != "failed")
              & (F.size("fields") <= F.col("width")))
    return files.where(passed).select("file_name", "record_no", F.col("fields").alias("_fields"))


def clean_cell(c: Column) -> Column:
    """Exact null token -> null, then CR/LF -> space and both ends stripped."""
    return sanitize(null_tokens(c, NULL_TOKENS))


def clean_drops(landing: DataFrame, order: tuple[str, ...] = DEFAULT_ENCODINGS,
                keywords: tuple[str, ...] = LENIENT_KEYWORDS) -> DataFrame:
    """Cleaned records of every accepted drop, as the 37 raw text columns."""
    return clean_accepted(accepted_records(policy_files(landing, order, keywords)))


def clean_accepted(records: DataFrame) -> DataFrame:
    """Null tokens, sanitizing and the empty-record drop over accepted records."""
    rows = records.select("file_name", "record_no",
                          F.transform("_fields", clean_cell).alias("_fields"))
    return fields_to_columns(rows, drop_empty=True)


def source_headers(landing: DataFrame) -> DataFrame:
    """Each file's headers with their staging column name and whether they are staged."""
    files = file_records(landing, detect_encoding("content"), headers_only=True)
    rows = files.select("file_name", F.posexplode("fields").alias("_pos", "encabezado"))
    return rows.select("file_name", (F.col("_pos") + 1).cast("int").alias("posicion"), "encabezado",
                       header_column("encabezado").alias("columna")).withColumn(
        "staged", ~F.coalesce(F.col("columna"), F.lit("")).isin(EMPTY_HEADERS))


def header_column(h: str | Column) -> Column:
    """Header lower-cased, 'ñ' as 'ni', accents removed, spaces as '_'.

    The run-together note year and month headers get their underscore.
    """
    s = F.regexp_replace(F.lower(strip(col_(h))), "ñ", "ni")
    s = F.lower(F.translate(s, ACCENT_FROM, ACCENT_TO))
    s = F.regexp_replace(s, " ", "_")
    return (F.when(s == "aniopecosa", F.lit("anio_pecosa"))
             .when(s == "mespecosa", F.lit("mes_pecosa"))
             .otherwise(s))
