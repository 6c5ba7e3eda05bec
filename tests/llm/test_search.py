"""Ranked search against brute force.  All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from martflow.llm import lexical_search

ODD = [None, "", " .,! ", "same words here", "same words here", "ÉTÉ été L'eau", "x" * 5000, "the word " * 3000]


def counted(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return Counter(re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered))


def ranked(docs, items, k):
    """Every document's score by the formula, for every item."""
    texts = [(i, c, sum(c.values())) for i, c in ((i, counted(t)) for i, t in docs) if c]
    total, holding = sum(n for _, _, n in texts), Counter(t for _, c, _ in texts for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c, n in texts:
            norm = 100 - 75 + 75 * n * len(texts) // total
            scores.append((-sum(r * math.floor(1000 * math.log((2 * len(texts) + 2) / (2 * holding[t] + 1)))
                                * (10 ** 9 * c[t] // (1000 * c[t] + 8 * norm)) for t, r in counted(text).items() if t in c), i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1) if s < 0]
    return sorted(out, key=repr)


@pytest.mark.parametrize("block, group_bytes", [(20_000, 8 << 20), (40, 400)])
def test_search_equals_brute_force(spark, monkeypatch, block, group_bytes):
    monkeypatch.setattr(lexical_search, "BLOCK", block)
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = ODD + [" ".join(rng.choices(vocabulary, [1 / (i + 1) for i in range(400)], k=rng.randint(1, 80))) for _ in range(400)]
    docs = list(enumerate(texts))
    items = [(1, texts[20]), (2, texts[21] + " " + texts[22]), (3, None), (4, "unknown"), (5, "SAME Words"), (6, "w0 w0 w1"), (6, "w399")]
    got = lexical_search.search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                                spark.createDataFrame(items, "item_id long, text string"), k=5, group_bytes=group_bytes)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted((tuple(r) for r in got.collect()), key=repr) == ranked(docs, items, 5)


def test_search_in_empty_and_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b", "x", 1), (3, "a b", "y", 2), (3, "a b", "y", 2)],
                                 "doc_id long, text string, rank string, score int")
    items = spark.createDataFrame([(None, "b")], "item_id string, text string")
    found = lexical_search.search(docs, items).orderBy("rank").collect()
    assert [(r.item_id, r["rank"], r.doc_id) for r in found] == [(None, 1, None), (None, 2, 3), (None, 3, 3)]
    assert lexical_search.search(docs.limit(0), items).count() == lexical_search.search(docs, items.limit(0)).count() == 0
