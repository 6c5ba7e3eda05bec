"""A text-quality classifier learned from trusted positives and unlabelled web text.

Negatives are not needed: the risk of the unlabelled texts, less the share that positives
contribute to it by the class prior, stands in for the risk of the negatives.  That estimate
is kept from falling below zero, so the model cannot gain by calling known positives bad.

A text is described by how often each kind of character follows each other kind, and by a
few measures of length and repetition.  No language, source or id enters.  Null and empty
texts get the score of a text without characters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.texts import add_text_columns

#: Kinds of characters; all other ASCII characters form one more, and non-ASCII bytes another.
_KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".",
          ",", "!?", "'\"-:;()", "|", "$", "%", "&", "*#"]
_N = len(_KINDS) + 2
_KIND_OF = bytearray([_N - 2] * 128 + [_N - 1] * 128)
for _i, _characters in enumerate(_KINDS):
    for _c in _characters.encode():
        _KIND_OF[_c] = _i

N_FEATURES = _N * _N + 5


def features(text: bytes) -> np.ndarray:
    """The description of one text, as 32-bit floats."""
    out = np.zeros(N_FEATURES, np.float32)
    kinds = np.frombuffer(text.translate(bytes(_KIND_OF)), np.uint8).astype(np.int64)
    if len(kinds) > 1:
        out[:_N * _N] = np.sqrt(np.bincount(kinds[:-1] * _N + kinds[1:], minlength=_N * _N) / (len(kinds) - 1))
    words, lines = text.lower().split(), text.split(b"\n")
    distinct = len(set(words)) / max(1, len(words))
    out[_N * _N:] = (np.log1p(len(text)), distinct, distinct * np.log1p(len(words)),
                     len(set(lines)) / len(lines), len(text) / (1 + len(words)) if len(words) else 0)
    return out


@dataclass
class QualityModel:
    """A linear model on standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality."""
        z = np.clip((x - self.mean) / self.scale, -6, 6) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400,
        rate: float = 0.05, decay: float = 1e-4) -> QualityModel:
    """Minimise the non-negative unbiased risk with the logistic loss."""
    everything = np.concatenate([positive, unlabelled]).astype(np.float64)
    model = QualityModel(everything.mean(0), everything.std(0) + 1e-3, np.zeros(everything.shape[1]), 0.0)
    p, u = (np.clip((x - model.mean) / model.scale, -6, 6) for x in (positive, unlabelled))
    p, u = (np.hstack([x, np.ones((len(x), 1))]) for x in (p, u))
    w, first, second = np.zeros(p.shape[1]), np.zeros(p.shape[1]), np.zeros(p.shape[1])
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for step in range(1, steps + 1):
        zp, zu = p @ w, u @ w
        negative_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        of_negatives = u.T @ sigmoid(zu) / len(u) - prior * (p.T @ sigmoid(zp)) / len(p)
        if negative_risk >= 0:
            gradient = -prior * (p.T @ sigmoid(-zp)) / len(p) + of_negatives
        else:
            gradient = -of_negatives  # undo the overfit before going on
        gradient = gradient + decay * w
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient ** 2
        w = w - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    model.weights, model.bias = w[:-1], float(w[-1])
    return model


def sampled(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows, at most 1.2 times as many, chosen by the hash of ``key``."""
    share = min(1.0, rows / max(1, df.count()))
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000)) < share * 1_000_000).limit(
        rows + rows // 5)


def gathered(docs: DataFrame, text: str) -> np.ndarray:
    """Features of a bounded sample, on the driver."""
    def start():
        return lambda raw: (features(raw).tobytes(),)

    rows = add_text_columns(docs, text, "features binary", start, keep=[]).collect()
    found = sorted(bytes(r.features) for r in rows)
    return np.frombuffer(b"".join(found), np.float32).reshape(-1, N_FEATURES)


def train(docs: DataFrame, labels: DataFrame, allowed: Column, doc_id: str = "doc_id", text: str = "text",
          label: str = "quality", sample_rows: int = 10_000) -> QualityModel:
    """Fit on at most about ``sample_rows`` trusted positives and as many unlabelled texts.

    Only rows whose id passes ``allowed`` are used.  The class prior is the share of
    positives among the labelled rows.  Without positives or texts, every text scores 0.5.
    """
    known = labels.where(allowed & F.col(label).isNotNull()).select(doc_id, label)
    prior = known.agg(F.avg(F.col(label).cast("double"))).first()[0]
    trusted = sampled(known.where(F.col(label) == 1).select(doc_id).distinct(), doc_id, sample_rows)
    own = docs.where(allowed).select(doc_id, text)
    # The sample's size is bounded by sample_rows.
    positive = gathered(own.join(F.broadcast(trusted), doc_id, "left_semi"), text)
    unlabelled = gathered(sampled(own, doc_id, sample_rows), text)
    if not len(positive) or not len(unlabelled):
        return QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(N_FEATURES), 0.0)
    return fit(positive, unlabelled, min(max(prior, 0.01), 0.99))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text",
                  keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, the probability (0 to 1) that a text is of good quality."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        known = shared.value
        return lambda raw: (float(known.score(features(raw))),)

    return add_text_columns(docs, text, "score double", start, keep)
