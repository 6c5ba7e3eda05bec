"""Scoring texts with a probabilistic suffix tree over words.

A context (the one or more words before a word) becomes a state of the tree when some next
word is clearly more likely after it than after the next shorter context.  A state keeps
the smoothed probabilities of just those next words and leaves all others to the shorter
context, scaled so that everything adds up to one.  A word is scored at the longest context
that is a state.  The root gives each word its add-one share of the training text, and any
unknown word the share of a word never seen.

A run of words belongs to the tree when it occurs ``least`` times, however large the training
text is.  The tree thus grows with the text; it stays in tables and is built by joins.  Each run
has a weight, such that a text's score is its score by the root plus the weights of all its runs.
Workers hold the weights of the most frequent runs, and a join brings those of the others.
Joins deal packed numbers to ranges of keys, since a row for each run takes several times the space.

Tokens are words between ASCII white space, with A-Z lower-cased, and one end per text.  Null
texts count as empty and consist of the end alone.  Repeated rows are scored one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martflow.llm.texts import arrow_types, mixed, text_bytes
from martflow.session import run_dir, shuffles_freed
from martflow.sources.tables import delete_folder

#: Stands for the end of a text; no word hashes to it but by chance.
END = 1

#: Bytes of text whose runs are gathered before they leave a worker.
_CHUNK = 6_000_000

#: Bytes of text scored together, and the texts taken at a time until that much is gathered.
_SCORED, _ROWS = 1_000_000, 64

#: Bytes of text that are hashed at once, and keys that are looked up in a filter at once.
_BLOCK = 1 << 16

#: Bytes of text whose runs are summed together, and the least number of such ranges.
_RANGE_BYTES, _LEAST_RANGES = 1 << 23, 12

#: Rows that are packed together, and bytes of scored text whose rare runs are looked up together.
_PACKED_ROWS, _ASKED_BYTES = 250_000, 1 << 24

#: Bits of a filter for each run that it holds, and the most bits it has, as a power of two.
_BITS_PER_RUN, _MOST_BITS = 8, 29


class WordHashes:
    """64-bit hashes of the words of texts: polynomials of a random number for each byte, from running sums."""

    def __init__(self) -> None:
        self.space = np.isin(np.arange(256), list(b" \t\n\r\v\f"))
        self.numbers = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        self.numbers[ord("A"):ord("Z") + 1] = self.numbers[ord("a"):ord("z") + 1]
        self.numbers[self.space] = 0
        self._reach(2 * _BLOCK)

    def _reach(self, size: int) -> None:
        """Powers of the polynomials' base, and of its inverse, for blocks of up to ``size`` bytes."""
        base = 0xD1342543DE82EF95
        self.powers, self.inverse = (np.cumprod(np.full(size, b, np.uint64)) for b in (base, pow(base, -1, 1 << 64)))

    def of(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all texts in one array, and how many each text has."""
        found, first, held = [], 0, 0
        for i, text in enumerate(texts, 1):
            held += len(text) + 1
            if held > _BLOCK or i == len(texts):
                found.append(self._of_block(texts[first:i]))
                first, held = i, 0
        return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64))

    def _of_block(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        raw = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)  # a space stands before and after every text
        if len(raw) > len(self.powers):
            self._reach(len(raw))
        sums = self.numbers[raw]
        sums *= self.powers[:len(raw)]
        np.cumsum(sums, out=sums)
        space = self.space[raw]
        edges = np.flatnonzero(space[1:] != space[:-1])
        before, last = edges[::2], edges[1::2]
        words = mixed((sums[last] - sums[before]) * self.inverse[before])
        ends = np.searchsorted(before, np.cumsum([len(t) + 1 for t in texts])) + np.arange(len(texts))
        out = np.full(len(words) + len(texts), END, np.int64)
        inside = np.ones(len(out), bool)
        inside[ends] = False
        out[inside] = words.view(np.int64)
        return out, np.diff(ends, prepend=-1)


def tokens(text: bytes, hashes: WordHashes) -> np.ndarray:
    return hashes.of([text])[0]


def joined(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Keys of runs, from the keys of each run without its last and without its first word."""
    return mixed(context.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + suffix.view(np.uint64)).view(np.int64)


def runs(text: np.ndarray, longest: int) -> list[np.ndarray]:
    """Keys of all runs of 1, 2, ... ``longest`` tokens; a token is its own key."""
    found = [text]
    for _ in range(longest - 1):
        found.append(joined(found[-1][:-1], found[-1][1:]))
    return found


def texts_of(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of texts of these lengths: its text, and how many tokens the text has from there on."""
    return np.repeat(np.arange(len(lengths)), lengths), np.repeat(np.cumsum(lengths), lengths) - np.arange(lengths.sum())


def nearly_sorted(keys: np.ndarray) -> np.ndarray:
    """An order in which keys rise by their first 32 bits at least; much faster than a full one."""
    bits = min(32, len(keys).bit_length())
    order = keys >> bits
    order <<= bits
    order |= np.arange(len(keys))
    order.sort()
    order &= (1 << bits) - 1
    return order


def packed(values: np.ndarray) -> bytes:
    """Numbers byte by byte, all first bytes first, so that compression finds the many zeros."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpacked(raw: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(raw, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def packed_sorted(values: np.ndarray) -> bytes:
    return packed(np.diff(values, prepend=np.int64(0)))


def unpacked_sorted(raw: bytes) -> np.ndarray:
    return np.cumsum(unpacked(raw, np.int64))


def ranges(docs: DataFrame, text: str, size: int = _RANGE_BYTES) -> int:
    """How many ranges of keys to deal runs to, such that each gets a bounded share of the text."""
    return max(_LEAST_RANGES, (docs.agg(F.sum(F.length(text_bytes(text)))).first()[0] or 0) // size)


def range_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """The range that each key lies in; it rises with the key."""
    return ((keys >> 32) + (1 << 31)) * parts >> 32


def slices(keys: np.ndarray, parts: int) -> Iterator[tuple[int, slice]]:
    """Each range that sorted keys lie in, and where."""
    found, first = np.unique(range_of(keys, parts), return_index=True)
    return zip(found.tolist(), map(slice, first.tolist(), [*first[1:].tolist(), len(keys)]))


def dealt(rows: DataFrame, by: str, parts: int) -> DataFrame:
    """Whole and real numbers of many rows packed column by column, by the range ``part`` that ``by`` lies in."""
    names = [by, *(c for c in rows.columns if c != by)]

    def packets(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        columns = [c.to_numpy() for c in pa.Table.from_batches(held).columns]
        order = nearly_sorted(columns[0])
        keys, *others = (c[order] for c in columns)
        found = [(part, packed_sorted(keys[own]), *(packed(c[own]) for c in others)) for part, own in slices(keys, parts)]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if i else pa.int32()) for i, c in enumerate(zip(*found))],
                                          names=["part", *names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if len(batch):
                held.append(batch)
                size += len(batch)
            if size >= _PACKED_ROWS:
                yield packets(held)
                held, size = [], 0
        if held:
            yield packets(held)

    return rows.select(*names).mapInArrow(run, ", ".join(["part int", *(f"{c} binary" for c in names)]))


def unpacked_rows(table: pa.Table, by: str, real: tuple[str, ...] = ()) -> dict[str, np.ndarray]:
    """The columns that ``dealt`` packed, ordered by ``by``; those named in ``real`` are real numbers."""
    found = {}
    for name in table.column_names[1:]:
        kind = np.float64 if name in real else np.int64
        blocks = [unpacked_sorted(raw) if name == by else unpacked(raw, kind) for raw in table[name].to_pylist()]
        found[name] = np.concatenate([np.zeros(0, kind), *blocks])
    order = np.argsort(found[by])
    return {name: values[order] for name, values in found.items()}


def met(left: DataFrame, by: str, right: DataFrame, parts: int,
        join: Callable[[dict[str, np.ndarray], dict[str, np.ndarray]], pa.Table], schema: str) -> DataFrame:
    """What ``join`` makes of the rows of each range, by the column ``by`` on the left and ``key`` on the right."""
    real = ("p", "weight")
    return (dealt(left, by, parts).groupBy("part").cogroup(dealt(right, "key", parts).groupBy("part"))
            .applyInArrow(lambda a, b: join(unpacked_rows(a, by, real), unpacked_rows(b, "key", real)), schema))


def counted(docs: DataFrame, text: str, size: int, parts: int, least: int = 1, shorter: Broadcast | None = None) -> DataFrame:
    """``context``, ``suffix``, ``key`` and ``n`` of the runs of ``size`` tokens; a word is its own suffix.

    ``shorter`` is a filter of the runs one shorter that are kept.  A longer run cannot occur more
    often than either of the two in it, so others are not counted.  Most of the runs counted occur once
    and are dropped, so they travel packed: as places in a list of the words of their range of keys.
    """
    def totals(flat: np.ndarray, lengths: np.ndarray) -> pa.RecordBatch:
        at, keys = np.arange(len(flat)), flat
        if size > 1:
            left = texts_of(lengths)[1]
            before = runs(flat, size - 1)[-1]
            likely = may_hold(shorter.value, before)
            at = np.flatnonzero(likely[:-1] & likely[1:] & (left[:max(0, len(before) - 1)] >= size))
            keys = joined(before[at], before[at + 1])
            del left, before, likely
        order = nearly_sorted(keys)
        keys = keys[order]
        first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))  # a run may still come twice
        at, keys, n, rows = at[order[first]], keys[first], np.diff(first, append=len(keys)), []
        for part, own in slices(keys, parts):
            words, codes = np.unique(np.stack([flat[at[own] + i] for i in range(size)]), return_inverse=True)
            rows.append((part, packed_sorted(words), packed(codes.ravel().astype(np.uint32)), packed(n[own])))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 4, kinds, strict=True)],
                                          names=["part", "words", "codes", "n"])

    kinds = [pa.int32(), pa.binary(), pa.binary(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held, size_held = WordHashes(), [], 0
        for batch in batches:
            for first in range(0, len(batch), _ROWS):
                texts = batch.column(0).slice(first, _ROWS).to_pylist()
                held += texts
                size_held += sum(map(len, texts)) + len(texts)
                if size_held > _CHUNK:
                    yield totals(*hashes.of(held))
                    held, size_held = [], 0
        if held:
            yield totals(*hashes.of(held))

    def summed(table: pa.Table) -> pa.Table:
        found, n = [], []
        for words, codes, times in zip(*(table[c].to_pylist() for c in ("words", "codes", "n")), strict=True):
            found.append(unpacked_sorted(words)[unpacked(codes, np.uint32)].reshape(size, -1))
            n.append(unpacked(times, np.int64))
        level = list(np.concatenate(found, axis=1))
        context, suffix = np.zeros_like(level[0]), level[0]
        while len(level) > 1:
            context, suffix = level[0], level[1]
            level = [joined(a, b) for a, b in zip(level, level[1:])]
        keys, first, same = np.unique(level[0], return_index=True, return_inverse=True)
        n = np.bincount(same, np.concatenate(n)).astype(np.int64)
        kept = n >= least
        first = first[kept]
        return pa.table({"context": context[first], "suffix": suffix[first], "n": n[kept], "key": keys[kept]})

    return (docs.select(text_bytes(text).alias("raw")).mapInArrow(run, "part int, words binary, codes binary, n binary")
                .groupBy("part").applyInArrow(summed, "context long, suffix long, n long, key long"))


def train(docs: DataFrame, folder: str, text: str, depth: int, least: int, ratio: float,
          discount: float) -> tuple[DataFrame, int, int]:
    """The tree as a table, and the number of training tokens and of distinct ones.

    The table has the ``key`` of each run, its count ``n``, its ``weight``, and for single words
    ``root``, the log probability by the root.  Longer runs without a weight are left out.
    """
    spark = docs.sparkSession
    kept, parts = None, ranges(docs, text)
    for length in range(1, depth + 2):
        if length > 1:
            before = spark.read.parquet(f"{folder}/runs{length - 1}").where(F.col("n") >= least)
            kept = spark.sparkContext.broadcast(key_filter(before, parts))
        counted(docs, text, length, parts, 1 if length == 1 else least, kept).write.parquet(f"{folder}/runs{length}")
    words = spark.read.parquet(f"{folder}/runs1")
    size, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    # By way of the logarithm, whose rounding decides on runs that lie exactly at the least ratio.
    rounded = lambda p: F.pow(F.lit(10.0), F.log10(p)).alias("p")

    def with_shorter(runs: dict[str, np.ndarray], shorter: dict[str, np.ndarray]) -> pa.Table:
        """Runs with the probability ``p`` of their last word after the next shorter context."""
        return pa.table({**{c: runs[c] for c in ("context", "suffix", "n")},
                         "p": shorter["p"][places(runs["suffix"], shorter["key"])]})

    def with_weights(runs: dict[str, np.ndarray], contexts: dict[str, np.ndarray]) -> pa.Table:
        """Runs with their weights, and their contexts with ``_rest``, what each adds for any next word."""
        of = places(runs["context"], contexts["key"])
        p, shorter_p = (runs["n"] - discount) / contexts["n"][of], runs["p"]
        kept = p >= ratio * shorter_p
        left, shorter_left = (1 - np.bincount(of[kept], v[kept], len(contexts["key"])) for v in (p, shorter_p))
        state = (np.bincount(of[kept], minlength=len(left)) > 0) & (left > 0)
        rest = np.where(state, left / np.maximum(shorter_left, 1e-12), 1.0)
        left_over = shorter_p * rest[of]
        p = np.where(kept, p, left_over)
        made = pa.table({"key": joined(runs["context"], runs["suffix"]), "n": runs["n"], "p": p, "weight": np.log10(p / left_over)})
        return pa.concat_tables([
            made.add_column(1, "context", pa.nulls(len(made), pa.int64())).append_column("_rest", pa.nulls(len(made), pa.float64())),
            pa.table({"key": pa.nulls(len(rest), pa.int64()), "context": contexts["key"], "n": contexts["n"], "p": contexts["p"],
                      "weight": contexts["weight"], "_rest": pa.array(np.log10(rest), mask=~state)})])

    shorter = words.select("key", "n", rounded((F.col("n") + 1.0) / F.lit(size + distinct + 1.0)), F.lit(0.0).alias("weight"))
    root, tree = F.log10("p"), []
    for length in range(2, depth + 2):
        level = spark.read.parquet(f"{folder}/runs{length}").select("context", "suffix", "n")
        level = met(level, "suffix", shorter.where(F.col("n") >= least).select("key", "p"), parts, with_shorter,
                    "context long, suffix long, n long, p double")
        met(level, "context", shorter, parts, with_weights,
            "key long, context long, n long, p double, weight double, _rest double").write.parquet(f"{folder}/level{length}")
        delete_folder(spark, f"{folder}/runs{length}")
        made = spark.read.parquet(f"{folder}/level{length}")
        tree.append(made.where("context is not null").select(
            F.col("context").alias("key"), "n", root.alias("root"), (F.col("weight") + F.coalesce("_rest", F.lit(0.0))).alias("weight")))
        shorter, root = made.where("key is not null").select("key", "n", rounded("p"), "weight"), F.lit(None).cast("double")
    tree.append(shorter.select("key", "n", root.alias("root"), "weight"))
    reduce(DataFrame.unionByName, tree).where("root is not null or weight != 0").write.parquet(f"{folder}/tree")
    return spark.read.parquet(f"{folder}/tree"), size, distinct


def places(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Index of each value in the sorted table, or -1."""
    if not len(table):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[at] == values, at, -1)


def first_bit(keys: np.ndarray, power: int) -> np.ndarray:
    """The first of the two bits that stand for each key in a filter of 2 ** ``power`` bits; it rises with the key."""
    return (keys >> (64 - power)) + (1 << (power - 1))


def second_bit(keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The second bit, near the first."""
    return first ^ (keys & 511)


def key_filter(keys: DataFrame, parts: int) -> np.ndarray:
    """Bits that are set for all keys, a power of two of them by the number of keys.

    Beyond ``_MOST_BITS`` the filter gets fuller and lets more unknown keys pass.
    """
    power = min(_MOST_BITS, max(10, (keys.count() * _BITS_PER_RUN).bit_length()))

    def piece(table: pa.Table) -> pa.Table:
        held = unpacked_rows(table, "key")["key"]
        bits = first_bit(held, power)
        bits = np.concatenate([bits, second_bit(held, bits)])
        first = bits.min() >> 5
        held = np.zeros(((bits.max() >> 5) - first + 1) * 32, bool)
        held[bits - (first << 5)] = True
        return pa.table({"first": [int(first)], "bits": [np.packbits(held, bitorder="little").tobytes()]})

    out = np.zeros(1 << (power - 5), np.uint32)
    found = dealt(keys.select("key"), "key", parts).groupBy("part").applyInArrow(piece, "first long, bits binary").toArrow()
    for first, bits in zip(found["first"].to_pylist(), found["bits"]):
        own = np.frombuffer(bits.as_buffer(), np.uint32)
        out[first:first + len(own)] |= own
    return out


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    is_set = lambda at: (bits[at >> 5] >> (at & 31).astype(np.uint32)) & 1 == 1
    power, found = (32 * len(bits)).bit_length() - 1, np.zeros(len(keys), bool)
    for start in range(0, len(keys), _BLOCK):  # bounds the memory for what lies between
        some = keys[start:start + _BLOCK]
        at = first_bit(some, power)
        left = np.flatnonzero(is_set(at))
        found[start + left] = is_set(second_bit(some[left], at[left]))
    return found


def score_texts(docs: DataFrame, training: DataFrame, text: str = "text", keep: list[str] | None = None,
                depth: int = 2, least: int = 2, table_share: float = 1e-6,
                ratio: float = 2.0, discount: float = 0.5) -> DataFrame:
    """Score each text by a tree learned from the texts of ``training``.

    Adds ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (by the root alone) and ``score``, both log probabilities to base 10.
    ``table_share`` is the share of the training text from which on workers hold a run's weight;
    it does not change the scores.  If a worker is lost, its texts are read again and must then come in
    the same order, as they do from files.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "suffix_tree")
    with shuffles_freed(spark):
        tree, size, distinct = train(training, folder, text, depth, least, ratio, discount)
    for used in ("runs1", *(f"level{length}" for length in range(2, depth + 2))):
        delete_folder(spark, f"{folder}/{used}")
    parts = max(ranges(docs, text, _ASKED_BYTES), size * 8 // _ASKED_BYTES)
    frequent = F.col("n") >= max(2, int(table_share * size))
    table = tree.where(frequent).toArrow().sort_by("key")  # at most 1 / table_share runs of each length
    columns = [table["key"].to_numpy(), table["root"].to_numpy(), table["weight"].to_numpy(), key_filter(tree, parts)]
    shared = spark.sparkContext.broadcast(columns)
    unseen = float(-np.log10(size + distinct + 1.0))

    def sums(texts: np.ndarray, n: int, at: np.ndarray, roots: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
        """For each of ``n`` texts: its known words, what they add to the root's score, and the weights of its runs."""
        held = at >= 0
        texts, root, weight = texts[held], roots[at[held]], weights[at[held]]
        word = ~np.isnan(root)
        added = [np.bincount(texts[word], root[word] - unseen, n), np.bincount(texts, weight, n)]
        return [np.bincount(texts[word], minlength=n), *(a.astype(float) for a in added)]  # sums of nothing are integers

    new = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    keep = [c for c in (docs.columns if keep is None else keep) if c not in new]
    source = docs.select(*[F.col(f"`{c}`") for c in keep], text_bytes(f"`{text}`").alias("_raw"))
    kept = source.schema.fields[:-1]
    # Texts scored together form a block.  A row is a text at its place in a block, or holds rare runs of
    # a block: first their keys, then what they add to each of the texts that they are in.
    own = T.StructType.fromDDL("_block long, _place long, _tokens long, _known long, _root double, _weight double, _texts binary, _runs binary")
    row = T.StructType([*kept, *own])
    schema = T.StructType([T.StructField("_part", T.IntegerType()), *row])
    types = arrow_types(row)

    def of_runs(blocks: list[int], texts: list[bytes], found: list[bytes]) -> list[pa.Array]:
        given = {"_block": blocks, "_texts": texts, "_runs": found}
        return [pa.array(given[f.name], t) if i >= len(kept) and f.name in given else pa.nulls(len(blocks), t)
                for i, (f, t) in enumerate(zip(row, types))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (keys, roots, weights, bits), hashes = shared.value, WordHashes()

        def scored(held: list[pa.RecordBatch], block: int) -> Iterator[pa.RecordBatch]:
            flat, size = hashes.of([text for b in held for text in b.column(b.num_columns - 1).to_pylist()])
            of, left = texts_of(size)
            every, texts = [], []
            for i, level in enumerate(runs(flat, depth + 1)):
                likely = np.flatnonzero(may_hold(bits, level) & (left[:len(level)] > i))
                every.append(level[likely])
                texts.append(of[likely])
            every, of = np.concatenate(every), np.concatenate(texts)
            order = nearly_sorted(every)
            every, of = every[order], of[order]
            at = places(every, keys)
            known, root, weight = sums(of, len(size), at, roots, weights)
            found, first = [pa.array(x) for x in (np.arange(len(size)), size, known, root + unseen * size, weight)], 0
            for batch in held:
                n = len(batch)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(n, -1 - block % parts, np.int32)), *batch.columns[:-1], pa.array(np.full(n, block)),
                    *(x.slice(first, n) for x in found), *(pa.nulls(n, t) for t in types[-2:])], names=schema.names)
                first += n
            every, of = every[at < 0], of[at < 0]
            asked = [(part, packed(of[own].astype(np.uint32)), packed_sorted(every[own])) for part, own in slices(every, parts)]
            if asked:
                part, texts, found = zip(*asked)
                yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), *of_runs([block] * len(part), texts, found)],
                                                 names=schema.names)

        held, size_held, block = [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            for first in range(0, len(batch), _ROWS):
                held.append(batch.slice(first, _ROWS))
                size_held += held[-1].nbytes
                if size_held > _SCORED:
                    yield from scored(held, block)
                    held, size_held, block = [], 0, block + 1
        if held:
            yield from scored(held, block)

    def answered(asked: pa.Table, tree: pa.Table) -> pa.Table:
        if len(asked) and asked["_part"][0].as_py() < 0:
            return asked.drop_columns("_part")
        tree, made = unpacked_rows(tree, "key", ("root", "weight")), []
        for block, texts, found in zip(*(asked[c].to_pylist() for c in ("_block", "_texts", "_runs")), strict=True):
            some, of = np.unique(unpacked(texts, np.uint32), return_inverse=True)
            added = sums(of, len(some), places(unpacked_sorted(found), tree["key"]), tree["root"], tree["weight"])
            made.append((block, packed(some), packed(np.concatenate(added))))
        return pa.table(of_runs(*(map(list, zip(*made)) if made else ([], [], []))), names=row.names)

    def finished(block: pa.Table) -> pa.Table:
        is_text = block["_place"].is_valid()
        texts, others = block.filter(is_text), block.filter(pc.invert(is_text))
        added = np.zeros((3, len(texts)))
        for some, values in zip(others["_texts"].to_pylist(), others["_runs"].to_pylist()):
            added[:, unpacked(some, np.uint32)] += unpacked(values, np.float64).reshape(3, -1)
        known, root, weight = added[:, texts["_place"].to_numpy()]
        base = texts["_root"].to_numpy() + root
        return pa.table([*texts.columns[:len(kept)], texts["_tokens"], texts["_known"].to_numpy() + known.astype(np.int64),
                         np.full(len(texts), size), base, base + texts["_weight"].to_numpy() + weight], names=[*keep, *new])

    rare = dealt(tree.where(~frequent).select("key", "root", "weight"), "key", parts)
    result = T.StructType([*kept, *T.StructType.fromDDL("n_tokens long, n_known long, train_tokens long, base_score double, score double")])
    return (source.mapInArrow(run, schema).groupBy("_part").cogroup(rare.groupBy("part")).applyInArrow(answered, row)
                  .groupBy("_block").applyInArrow(finished, result))
