"""Byte-level BPE encoding and decoding.

A text is cut by the split pattern into pre-tokens.  A minimal perfect hash over the
vocabulary resolves a pre-token that is itself a vocabulary entry; any other pre-token is
merged pair by pair, lowest rank first, with a heap over a linked list of its bytes.
Workers remember the ids of recent pieces of text, so frequent words are resolved once.

Null texts count as empty and give no ids.  The ids of a text depend on that text alone.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
import struct
from collections.abc import Callable

import numpy as np
import regex
import xxhash
from pyspark.sql import DataFrame

from martflow.llm.texts import add_text_columns

#: Splits a text into the pre-tokens that are merged separately.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

_ADJACENT_SPACES = re.compile(r"\s\s")
_SPACE_BUT_NOT_BLANK_OR_NEWLINE = re.compile(r"[^\S \n]")


def read_ranks(path: str) -> list[bytes]:
    """The vocabulary of a ``.tiktoken`` file: entry i is the byte string of id i."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class PerfectHash:
    """Minimal perfect hash: each of n keys gets its own number below n.

    Every level marks the slots that exactly one remaining key falls on; keys that collide
    go on to the next, smaller level.  A key's number is the rank of its slot.
    """

    def __init__(self, keys: list[bytes]) -> None:
        self.levels: list[np.ndarray] = []
        left, done = np.arange(len(keys)), 0
        while len(left):
            size, seed = 2 * len(left) + 1, len(self.levels)
            slots = np.array([xxhash.xxh3_64_intdigest(keys[i], seed) % size for i in left])
            alone = np.bincount(slots, minlength=size) == 1
            numbers = np.where(alone, np.cumsum(alone) - 1 + done, -1).astype(np.int32)
            self.levels.append(numbers)
            done += int(alone.sum())
            left = left[~alone[slots]]

    def number(self, key: bytes) -> int:
        """The key's number; for a string that is no key, any number or -1."""
        for seed, numbers in enumerate(self.levels):
            found = numbers[xxhash.xxh3_64_intdigest(key, seed) % len(numbers)]
            if found >= 0:
                return int(found)
        return -1


class Vocabulary:
    """Token strings with their perfect hash; small enough to broadcast to every worker."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.tokens = tokens
        self.hash = PerfectHash(tokens)
        self.id_at = np.zeros(len(tokens), np.int32)
        for i, token in enumerate(tokens):
            self.id_at[self.hash.number(token)] = i

    def id_of(self, piece: bytes) -> int:
        """The id of a whole piece, or -1 when it is no entry."""
        number = self.hash.number(piece)
        if number < 0:
            return -1
        found = int(self.id_at[number])
        return found if self.tokens[found] == piece else -1


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a piece after merging neighbours, lowest rank first and leftmost among equals."""
    size, none, rank_of = len(piece), len(ranks), ranks.get
    after = list(range(1, size + 1))  # after[i]: start of the part behind the one at i
    before = list(range(-1, size - 1))
    pair = [rank_of(piece[i:i + 2], none) for i in range(size)]  # of part i and the next
    pair[-1] = none
    heap = [rank * size + i for i, rank in enumerate(pair) if rank < none]
    heapq.heapify(heap)
    while heap:
        rank, start = divmod(heapq.heappop(heap), size)
        if pair[start] != rank:
            continue  # one of the two parts has changed since
        middle = after[start]
        after[start] = end = after[middle]
        pair[middle] = pair[start] = none
        if end < size:
            before[end] = start
            rank = pair[start] = rank_of(piece[start:after[end]], none)
            if rank < none:
                heapq.heappush(heap, rank * size + start)
        if (left := before[start]) >= 0:
            rank = pair[left] = rank_of(piece[left:end], none)
            if rank < none:
                heapq.heappush(heap, rank * size + left)
    out, at = [], 0
    while at < size:
        out.append(ranks[piece[at:after[at]]])
        at = after[at]
    return out


class Recent(dict):
    """Results for recent pieces of text; drops the older half when it is full.

    ``fixed`` holds results known from the start, which are never dropped.
    """

    def __init__(self, make: Callable, fixed: dict | None = None, limit: int = 200_000) -> None:
        super().__init__()
        self.make, self.fixed, self.limit, self.older = make, fixed or {}, limit, {}

    def __missing__(self, piece):
        value = self.fixed.get(piece)
        if value is None:
            value = self.older.get(piece)
        if value is None:
            value = self.make(piece)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[piece] = value
        return value


def pieces_of(text: str, pre_tokens: Callable[[str], list[str]]) -> list[str]:
    """Pieces that can be encoded one by one and joined.

    Where no two white-space characters meet, no pre-token crosses a blank or a line end
    but for the blank before a word, so cutting there is safe and much faster than the
    pattern.  Other texts are cut by the pattern itself.
    """
    if _ADJACENT_SPACES.search(text) or _SPACE_BUT_NOT_BLANK_OR_NEWLINE.search(text):
        return pre_tokens(text)
    first, *lines = text.split("\n")
    out = first.replace(" ", "\0 ").split("\0") if "\0" not in text else None
    if out is None:
        return pre_tokens(text)
    for line in lines:
        out.append("\n")
        out += line.replace(" ", "\0 ").split("\0")
    return out


def encoder(vocabulary: Vocabulary) -> Callable[[bytes], bytes]:
    """A function from UTF-8 text to its ids as little-endian unsigned 32-bit integers."""
    ranks = {token: i for i, token in enumerate(vocabulary.tokens)}
    pre_tokens = regex.compile(SPLIT_PATTERN).findall

    def ids(pre_token: str) -> bytes:
        raw = pre_token.encode()
        whole = vocabulary.id_of(raw)
        out = [whole] if whole >= 0 else merge(raw, ranks)
        return struct.pack(f"<{len(out)}I", *out)

    known = Recent(ids)
    recent = Recent(lambda piece: b"".join(map(known.__getitem__, pre_tokens(piece))))
    return lambda text: b"".join(
        map(recent.__getitem__, pieces_of(text.decode("utf-8", "replace"), pre_tokens)))


def encode(docs: DataFrame, ranks_path: str, text: str = "text",
           keep: list[str] | None = None) -> DataFrame:
    """Add ``token_ids`` (binary, little-endian unsigned 32-bit) and ``n_tokens`` to each row."""
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(read_ranks(ranks_path)))

    def start():
        encode_text = encoder(shared.value)

        def convert(raw: bytes) -> tuple:
            ids = encode_text(raw)
            return ids, len(ids) // 4
        return convert

    return add_text_columns(docs, text, "token_ids binary, n_tokens long", start, keep)


def decode(encoded: DataFrame, ranks_path: str, ids: str = "token_ids",
           keep: list[str] | None = None) -> DataFrame:
    """Add ``decoded`` (binary): the bytes that packed ids stand for.  Null ids give none."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def start():
        token = shared.value.__getitem__
        return lambda raw: (b"".join(map(token, np.frombuffer(raw, "<u4").tolist())),)

    return add_text_columns(encoded, ids, "decoded binary", start, keep)
