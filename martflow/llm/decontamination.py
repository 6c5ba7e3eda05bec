"""Finding passages of a benchmark inside documents by winnowed fingerprints.

Hashing every run of ``GRAM`` words and keeping the smallest hash of each sliding window
selects the same fingerprint on both sides wherever ten words in a row agree, so no shared
passage of ten words is missed.  Windows whose fingerprint is one of the benchmark's are
then compared as whole ten-word windows, which extends the hit over the whole shared span.
An item shorter than ten words counts as one window of its own length.

Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased.  A text
that is null, empty or without words has no hits, and such an item matches nothing.  An
item without an id marks words but is not listed.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.texts import WordHashes, add_text_columns, gram_hashes, text_bytes
from martflow.session import shared_dir

WINDOW = 10
GRAM = 5

_SEPARATORS = bytes(range(0x30)) + bytes(range(0x3A, 0x61)) + bytes(range(0x7B, 0x80))
_TO_BLANKS = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


def words_of(text: bytes) -> list[bytes]:
    return text.lower().translate(_TO_BLANKS).split()


def fingerprints(words: np.ndarray) -> np.ndarray:
    """For each ten-word window, the smallest hash among its five-word runs."""
    grams = gram_hashes(words, GRAM)
    count = len(words) - WINDOW + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    return np.minimum.reduce([grams[i:i + count] for i in range(WINDOW - GRAM + 1)])


def is_in(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Which values the sorted table holds."""
    if not len(table):
        return np.zeros(len(values), bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


class BenchmarkIndex:
    """Fingerprints and whole windows of a block of benchmark texts."""

    def __init__(self, texts: list[bytes]) -> None:
        hashes, windows, owners, prints = WordHashes(), defaultdict(list), defaultdict(list), []
        for i, text in enumerate(texts):
            words = hashes.of(words_of(text))
            if not len(words):
                continue
            size = min(WINDOW, len(words))
            found = np.unique(gram_hashes(words, size))
            windows[size].append(found)
            owners[size].append(np.full(len(found), i))
            prints.append(fingerprints(words))
        self.prints = np.unique(np.concatenate(prints)) if prints else np.zeros(0, np.uint64)
        self.windows: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size, found in windows.items():
            all_found, all_owners = np.concatenate(found), np.concatenate(owners[size])
            order = np.argsort(all_found, kind="stable")
            self.windows[size] = all_found[order], all_owners[order]

    def hits(self, words: np.ndarray) -> tuple[list[tuple[int, int]], list[int]]:
        """Spans of words inside shared windows (first, past the last), and the texts hit."""
        ends = np.zeros(len(words) + 1, np.int64)
        texts: set[int] = set()
        for size, (table, owners) in self.windows.items():
            starts = self.candidates(words) if size == WINDOW else np.arange(len(words) - size + 1)
            if not len(starts):
                continue
            found = gram_hashes(words, size)[starts]
            shared = is_in(found, table)
            if not shared.any():
                continue
            np.add.at(ends, starts[shared], 1)
            np.add.at(ends, starts[shared] + size, -1)
            for window in np.unique(found[shared]):
                low, high = np.searchsorted(table, window), np.searchsorted(table, window, "right")
                texts.update(owners[low:high].tolist())
        if not texts:
            return [], []
        edges = np.flatnonzero(np.diff(np.concatenate(([0], np.cumsum(ends) > 0, [0]))))
        return list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True)), sorted(texts)

    def candidates(self, words: np.ndarray) -> np.ndarray:
        """Starts of the ten-word windows whose fingerprint the benchmark has too."""
        prints = fingerprints(words)
        if not len(prints):
            return np.zeros(0, np.int64)
        runs = np.flatnonzero(np.concatenate(([True], prints[1:] != prints[:-1])))
        known = is_in(prints[runs], self.prints)
        if not known.any():
            return np.zeros(0, np.int64)
        return np.flatnonzero(np.repeat(known, np.diff(np.append(runs, len(prints)))))


def covered(spans: Column) -> Column:
    """Number of words inside at least one of the spans."""
    step = lambda done, span: F.struct(
        (done["n"] + F.greatest(F.lit(0), span["past"] - F.greatest(span["first"], done["past"]))).alias("n"),
        F.greatest(done["past"], span["past"]).alias("past"))
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("past"))
    return F.aggregate(F.array_sort(spans), zero, step, lambda done: done["n"])


def mark_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                       item_id: str = "item_id", item_text: str = "text",
                       keep: list[str] | None = None, block_bytes: int = 32 << 20) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``spans`` (word positions) and ``items`` to each document.

    The benchmark is broadcast in blocks of about ``block_bytes`` of text, so its size is
    not limited by a worker's memory; each further block is another pass over the documents.
    """
    items = benchmark.select(F.col(item_id).alias("id"), text_bytes(item_text).alias("raw"))
    total = items.agg(F.sum(F.length("raw"))).first()[0] or 0
    blocks = int(total // block_bytes) + 1
    id_type = items.schema["id"].dataType.simpleString()
    keep = docs.columns if keep is None else keep
    out = docs.select(*{c: None for c in [*keep, text]})
    shared_dir(docs.sparkSession)
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("raw"), F.lit(blocks)) == k).collect()
        shared = docs.sparkSession.sparkContext.broadcast(
            ([r.id for r in rows], BenchmarkIndex([bytes(r.raw) for r in rows])))

        def start(shared=shared):
            ids, index = shared.value
            hashes = WordHashes()

            def convert(raw: bytes) -> tuple:
                words = hashes.of(words_of(raw))
                spans, found = index.hits(words)
                return (len(words), [{"first": a, "past": b} for a, b in spans],
                        list({ids[i]: None for i in found if ids[i] is not None}))
            return convert

        if k:
            out = out.checkpoint()
        out = add_text_columns(
            out, text, f"n_words long, _spans{k} array<struct<first: long, past: long>>, "
                       f"_items{k} array<{id_type}>", start, None if k < blocks - 1 else
            [c for c in out.columns if c in keep or c.startswith(("_spans", "_items"))])
    spans = F.concat(*[f"_spans{k}" for k in range(blocks)])
    found = F.array_distinct(F.concat(*[f"_items{k}" for k in range(blocks)]))
    new = {"n_words", "n_hit", "spans", "items"}
    return out.select(*[c for c in keep if c not in new], "n_words", covered(spans).alias("n_hit"),
                      spans.alias("spans"), found.alias("items"))
