"""Shared helpers for operators that read whole texts in Arrow batches.

Texts travel as UTF-8 bytes.  A null text counts as empty.  Only the letters A-Z are
lower-cased, and every helper treats its input row by row, so results do not depend on
how rows are dealt to partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TEXT = "__text_bytes"


def text_bytes(column: str) -> Column:
    """The column's text as UTF-8 bytes, a null as no bytes."""
    return F.coalesce(F.col(column).cast("string").cast("binary"), F.lit(b""))


def add_text_columns(df: DataFrame, text: str, fields: str,
                     start: Callable[[], Callable[[bytes], tuple]],
                     keep: list[str] | None = None) -> DataFrame:
    """Append columns computed from one text each.

    ``start`` runs once per task and returns the function that turns a text into a tuple
    of the values of ``fields`` (a DDL string).  ``keep`` names the columns to carry, all
    by default.  A carried column with the name of a new one is replaced by it.
    """
    new = T.StructType.fromDDL(fields)
    taken = {f.name.lower() for f in new}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in taken]
    source = df.select(*[F.col(f"`{c}`") for c in kept], text_bytes(f"`{text}`").alias(_TEXT))
    schema = T.StructType([*source.schema.fields[:-1], *new.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = start()
        types = arrow_types(new)
        for batch in batches:
            rows = [convert(x) for x in batch.column(batch.num_columns - 1).to_pylist()]
            columns = zip(*rows) if rows else [()] * len(types)
            made = [pa.array(v, t) for v, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *made], names=schema.names)

    return source.mapInArrow(run, schema)


def arrow_types(schema: T.StructType) -> list[pa.DataType]:
    """Arrow types of the fields of a Spark schema."""
    from pyspark.sql.pandas.types import to_arrow_type

    return [to_arrow_type(f.dataType) for f in schema]


class WordHashes(dict):
    """64-bit hashes of words, remembered for the words of the current texts.

    The table starts anew after ``limit`` entries, so a worker's memory stays bounded
    however many distinct words a partition holds.
    """

    def __init__(self, limit: int = 300_000) -> None:
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > self.limit:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def words_of(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased."""
    return text.lower().split()


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of a 64-bit hash)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words (none if there are fewer words)."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = words[:count].copy()
    for i in range(1, size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[i:i + count]
    return mixed(out)
