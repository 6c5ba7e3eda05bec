"""Landing CSV drops: encoding detection, decoding and record splitting.

A landing table holds one row per delivered file with its raw bytes.  The
encoding is chosen and the bytes decoded with built-in expressions
(``is_valid_utf8``, ``decode``, ``translate``).  Splitting the decoded text
into records -- ';' separators, '"' quoting with doubled quotes, quoted
fields spanning lines -- is done by Python's standard ``csv`` reader, which
hands records on in chunks, so no task holds all records of a file.  The
reader first counts a file's over-long records and puts the count on every
record: the bad-line policy then needs no shuffle and no join.
"""

from __future__ import annotations

import csv
import io
import itertools
import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martflow.functions.text import col_

DEFAULT_ENCODINGS = ("utf-8", "cp1252", "latin-1")
BOM_HEX = "EFBBBF"

# Bytes Windows-1252 leaves undefined; a file holding one is not cp1252.
CP1252_UNDEFINED = [0x81, 0x8D, 0x8F, 0x90, 0x9D]
# Windows-1252 differs from Latin-1 only in 0x80-0x9F; the mapping comes from
# Python's own codec.
_CP1252_BYTES = [b for b in range(0x80, 0xA0) if b not in CP1252_UNDEFINED]
CP1252_FROM = "".join(chr(b) for b in _CP1252_BYTES)
CP1252_TO = bytes(_CP1252_BYTES).decode("cp1252")

_UNDEFINED_CLASS = "[" + "".join(f"\\x{b:02X}" for b in CP1252_UNDEFINED) + "]"


def has_bom(content: str | Column) -> Column:
    """The bytes start with the UTF-8 byte-order mark EF BB BF."""
    return F.hex(F.substring(col_(content), 1, 3)) == F.lit(BOM_HEX)


def _latin1(b: Column) -> Column:
    return F.decode(b, "ISO-8859-1")


def encoding_check(name: str, content: Column) -> Column:
    """True when ``content`` decodes completely in encoding ``name``."""
    if name == "utf-8":
        return F.is_valid_utf8(content.cast("string"))
    if name == "cp1252":
        return ~_latin1(content).rlike(_UNDEFINED_CLASS)
    if name == "latin-1":
        return F.lit(True)
    raise ValueError(f"unsupported encoding {name}")


def detect_encoding(content: str | Column, order: tuple[str, ...] = DEFAULT_ENCODINGS) -> Column:
    """The first encoding of ``order`` that decodes every byte of ``content``."""
    c = col_(content)
    out = None
    for name in order:
        out = (F.when(encoding_check(name, c), F.lit(name)) if out is None
               else out.when(encoding_check(name, c), F.lit(name)))
    return out


def decode_as(content: Column, encoding: Column) -> Column:
    """Decode bytes in the named encoding (undecodable UTF-8 becomes U+FFFD)."""
    latin = _latin1(content)
    return (F.when(encoding == "utf-8", F.make_valid_utf8(content.cast("string")))
             .when(encoding == "cp1252", F.translate(latin, CP1252_FROM, CP1252_TO))
             .otherwise(latin))


def decoded_text(content: str | Column, encoding: Column | None = None) -> Column:
    """The file's text without its BOM; UTF-8 unless ``encoding`` is given."""
    c = col_(content)
    body = F.when(has_bom(c), F.substring(c, 4, 2147483647)).otherwise(c)
    return decode_as(body, encoding if encoding is not None else F.lit("utf-8"))


def _reader(text: str) -> Iterator[list[str]]:
    return csv.reader(io.StringIO(text, newline=""), delimiter=";", quotechar='"', doublequote=True)


# The splitter uses only the standard library; shipping this module by value
# lets executors run it without the package installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPLIT_SCHEMA = ("file_name string, arrived_at timestamp, encoding string, width int, "
                "bad_records long, record_no int, fields array<string>")

#: Records that leave the reader together.
CHUNK_RECORDS = 2000


def _splitter(headers_only: bool) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        csv.field_size_limit(sys.maxsize)
        for files in batches:
            for file in files.itertuples(index=False):
                text = file.text or ""
                records = _reader(text)
                width = len(next(records, []))
                bad = sum(len(r) > width for r in records)
                records = _reader(text)
                numbered = enumerate(itertools.chain([next(records, [])], () if headers_only else records))
                while chunk := list(itertools.islice(numbered, CHUNK_RECORDS)):
                    numbers, fields = zip(*chunk, strict=True)
                    yield pd.DataFrame({
                        "file_name": file.file_name, "arrived_at": file.arrived_at,
                        "encoding": file.encoding, "width": width, "bad_records": bad,
                        "record_no": numbers, "fields": fields})
    return split


def file_records(landing: DataFrame, encoding: Column | None = None,
                 headers_only: bool = False) -> DataFrame:
    """One row per record: its file, number and fields; record 0 is the header.

    Each row also has the header's ``width`` and the file's ``bad_records``,
    those longer than the header.  An empty file has an empty header.
    ``encoding`` (a column expression) picks the decoding; UTF-8 by default.
    The split runs in ``mapInPandas``, so its output is a plan boundary and
    the optimizer never copies the split into each later reference.
    """
    enc = encoding if encoding is not None else F.lit("utf-8")
    with_enc = landing.select("file_name", "arrived_at", "content", enc.alias("encoding"))
    texts = with_enc.select("file_name", "arrived_at", "encoding",
                            decoded_text("content", F.col("encoding")).alias("text"))
    return texts.mapInPandas(_splitter(headers_only), SPLIT_SCHEMA)
