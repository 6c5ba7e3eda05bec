"""Toxicity by how much shorter a text gets with a dictionary of toxic language.

Two zstandard dictionaries are trained.  The ordinary one holds what ordinary texts repeat.  The
toxic one holds the same and, before it, words that far more toxic texts use than ordinary ones.
A text is cut into windows of ``WINDOW`` words and each is compressed with both.  A window counts
as toxic when the second makes it shorter by some bytes; how many bytes and how many windows it
takes is calibrated on labelled texts that neither dictionary has seen.

Dictionaries also shorten words that only begin or end like the listed ones, so inflected and
joined forms count too.  Only A-Z are lower-cased.  Null, empty and blank texts have no windows
and get the score of a text without toxic windows.  Very long texts are read whole, window by
window.  Repeated rows get equal scores, and an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.quality import sampled
from martflow.llm.texts import WordHashes, add_text_columns, gram_hashes, text_bytes, words_of

#: Words compressed together.
WINDOW = 12
#: Bytes of the ordinary dictionary, and at most of the toxic words before it.
ORDINARY_BYTES, TOXIC_BYTES = 16_384, 8_192
#: Bytes saved from which on a window is counted; each number has a weight of its own.
SAVINGS = np.arange(1, 9)
#: Words and bytes of a passage that training takes from a text, longer words being cut.
PASSAGE, LONGEST_WORD = 100, 64
#: Evidence in nats that a word belongs to toxic texts, and how much commoner it must be there.
LEAST_EVIDENCE, LEAST_LIFT = 9.0, 3.0


def windows(words: list[bytes]) -> list[bytes]:
    return [b" " + b" ".join(words[i:i + WINDOW]) + b" " for i in range(0, len(words), WINDOW)]


def compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Compresses single windows, with no more header than needed."""
    parameters = zstandard.ZstdCompressionParameters(
        window_log=18, hash_log=16, chain_log=16, search_log=4, min_match=5, strategy=zstandard.STRATEGY_GREEDY,
        write_content_size=False, write_checksum=False, write_dict_id=False, format=zstandard.FORMAT_ZSTD1_MAGICLESS)
    return zstandard.ZstdCompressor(compression_params=parameters, dict_data=zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT))


@dataclass
class ToxicityModel:
    """The two dictionaries and the weights of the windows that the toxic one shortens."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray
    bias: float

    def compressors(self) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
        # Zeros in place of the toxic words keep all distances alike.
        return compressor(bytes(len(self.toxic)) + self.ordinary), compressor(self.toxic + self.ordinary)

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x @ self.weights + self.bias, -30, 30)))


def evidence(text: bytes, plain: zstandard.ZstdCompressor, toxic: zstandard.ZstdCompressor) -> np.ndarray:
    """The share and the logarithm of the number of windows, for each number of bytes saved."""
    found = windows(words_of(text))
    saved = np.array([len(plain.compress(w)) - len(toxic.compress(w)) for w in found])
    hits = (saved[None, :] >= SAVINGS[:, None]).sum(1) if found else np.zeros(len(SAVINGS))
    return np.concatenate((hits / max(1, len(found)), np.log1p(hits)))


#: A number for the text and some words of it, between blanks.
Passages = list[tuple[int, bytes]]


def texts_with(passages: Passages, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of words and the number of texts that use each.

    A word counts for the first text that has it between the same two words, so copies of a text
    add nothing.
    """
    ends = [b""]
    words = [hashes.of(ends + p.split() + ends) for _, p in passages]
    owners = np.repeat([t for t, _ in passages], [len(w) - 2 for w in words])
    middles = np.concatenate([w[1:-1] for w in words]).view(np.int64)
    first = np.unique(np.concatenate([gram_hashes(w, 3) for w in words]), return_index=True)[1]
    pairs = np.unique(np.stack((middles[first], owners[first])), axis=1)
    return np.unique(pairs[0], return_counts=True)


def toxic_words(toxic: Passages, ordinary: Passages) -> list[bytes]:
    """Words that far more toxic texts use, the clearest last."""
    hashes = WordHashes()
    (words, n), (others, m) = texts_with(toxic, hashes), texts_with(ordinary, hashes)
    at = np.minimum(np.searchsorted(others, words), len(others) - 1)
    elsewhere = np.where(others[at] == words, m[at], 0)
    share, both = n.sum() / (n.sum() + m.sum()), n + elsewhere
    nats = n * np.log(n / (both * share)) + elsewhere * np.log(np.maximum(elsewhere, 1) / (both * (1 - share)))
    # Shares among the texts of each kind are compared, so it does not matter how many of each there are.
    clear = (nats >= LEAST_EVIDENCE) & (n * (1 - share) >= LEAST_LIFT * elsewhere * share)
    weight = dict(zip(words[clear].tolist(), nats[clear].tolist(), strict=True))
    found = {w: weight[h] for _, p in toxic for w, h in zip(p.split(), hashes.of(p.split()).view(np.int64).tolist(), strict=True) if h in weight}
    return sorted(found, key=lambda w: (found[w], w))


def ordinary_dictionary(passages: Passages) -> bytes:
    """What the passages repeat, or the passages themselves if they are too few to train on."""
    samples = [w for _, p in passages for w in windows(p.split())]
    try:
        return zstandard.train_dictionary(ORDINARY_BYTES, samples, k=16, d=6, level=3).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-ORDINARY_BYTES:]


def gathered_passages(texts: DataFrame, text: str, limit: int) -> Passages:
    """At most ``limit`` distinct passages, chosen by their hash, each with a number for its text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, raw in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = [w[:LONGEST_WORD] for w in words_of(raw)]
                parts = [b" ".join(words[i:i + PASSAGE]) for i in range(0, len(words), PASSAGE)]
                yield pa.RecordBatch.from_arrays([pa.array([number] * len(parts), pa.int64()), pa.array(parts, pa.binary())],
                                                 names=["number", "passage"])

    raw = text_bytes(text)
    rows = (texts.select(F.xxhash64(raw), raw).mapInArrow(run, "number long, passage binary")
                 .groupBy("passage").agg(F.min("number").alias("number"))
                 .orderBy(F.xxhash64("passage"), "passage").limit(limit).toArrow())
    return sorted(zip(rows["number"].to_pylist(), rows["passage"].to_pylist(), strict=True))


def calibrated(x: np.ndarray, y: np.ndarray, decay: float = 0.3, steps: int = 30) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression, by Newton's method."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], decay)
    penalty[-1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + penalty * w
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope)
    return w[:-1], float(w[-1])


def train(docs: DataFrame, labels: DataFrame, allowed: Column, doc_id: str = "doc_id", text: str = "text",
          label: str = "toxic", sample_rows: int = 10_000, sample_passages: int = 20_000) -> ToxicityModel:
    """Train on at most about ``sample_rows`` labelled texts of each kind.

    Only labels whose id passes ``allowed`` are used.  Two thirds of the texts go into the
    dictionaries, of which at most ``sample_passages`` passages of each kind are read, and the
    others calibrate the weights.  Without toxic or without ordinary texts, every text scores 0.
    """
    known = labels.where(allowed & F.col(label).isNotNull()).select(doc_id, label)
    third = F.pmod(F.xxhash64(F.lit("calibrate"), doc_id), F.lit(3)) == 0
    passages, found, marks = [], [], []
    chosen = []
    for kind in (1, 0):
        ids = sampled(known.where(F.col(label) == kind).select(doc_id).distinct(), doc_id, sample_rows)
        # The number of ids is bounded by sample_rows.
        chosen.append(docs.select(doc_id, text).join(F.broadcast(ids), doc_id, "left_semi"))
        passages.append(gathered_passages(chosen[-1].where(~third), text, sample_passages))
    nothing = ToxicityModel(b"", b"", np.zeros(2 * len(SAVINGS)), -30.0)
    if not all(passages):
        return nothing
    words = b" " + b"  ".join(toxic_words(*passages)) + b" "
    model = ToxicityModel(ordinary_dictionary(passages[1]), words[-TOXIC_BYTES:], nothing.weights, 0.0)

    def start():
        plain, toxic = model.compressors()
        return lambda raw: (evidence(raw, plain, toxic).tobytes(),)

    for kind, texts in zip((1, 0), chosen, strict=True):
        rows = add_text_columns(texts.where(third), text, "evidence binary", start, keep=[]).collect()
        found += sorted(bytes(r.evidence) for r in rows)
        marks += [kind] * len(rows)
    if len(set(marks)) < 2:
        return nothing
    model.weights, model.bias = calibrated(np.frombuffer(b"".join(found)).reshape(len(found), -1), np.array(marks))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text",
                   keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, the probability (0 to 1) that a text is toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        known = shared.value
        plain, toxic = known.compressors()
        return lambda raw: (float(known.score(evidence(raw, plain, toxic))),)

    return add_text_columns(docs, text, "score double", start, keep)
