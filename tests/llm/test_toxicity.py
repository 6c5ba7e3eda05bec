"""Toxicity on unseen texts.  All texts and the words that stand for insults are made up."""

import random

import numpy as np
from pyspark.sql import functions as F

from martflow.llm import toxicity

INSULTS = ["blockhead", "nincompoop", "scoundrel", "dunderhead"]
SYLLABLES = ["ta", "ri", "mo", "en", "lu", "ska", "ber", "il", "on", "dre"]


def text(rng, toxic):
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(40, 200))]
    for _ in range(6 * toxic):
        words[rng.randrange(len(words))] = rng.choice(INSULTS) + rng.choice(["", "s", "ish"])
    return " ".join(words)


def test_toxicity_holds_on_unseen_texts(spark):
    rng = random.Random(4)
    rows = [(i, text(rng, i % 5 == 0)) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    model = toxicity.train(docs, labels, F.col("doc_id") < 1000)
    scored = toxicity.score_toxicity(docs.where("doc_id >= 1000"), model).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 5 == 0) for r in scored]) > 0.97
    assert all(any(i.encode() in model.toxic for i in (insult, insult[:6])) for insult in INSULTS)
    odd = spark.createDataFrame([(None, None, "s"), (1, "", "s"), (1, " \n", None), (1, " \n", None), (2, "x" * 200_000, ""),
                                 (3, "blockhead " * 20_000, "")], "doc_id long, text string, score string")
    got = toxicity.score_toxicity(odd, model).collect()
    assert len(got) == 6 and all(0 <= r.score <= 1 for r in got)
    assert len({r.score for r in got if not (r.text or "").strip()}) == 1
    assert next(r.score for r in got if r.doc_id == 3) > 0.5
    assert toxicity.score_toxicity(odd.limit(0), model).count() == 0


def test_as_many_toxic_as_ordinary_examples(spark):
    rng = random.Random(5)
    docs = spark.createDataFrame([(i, text(rng, i % 2 == 0)) for i in range(900)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2 == 0).cast("int").alias("toxic"))
    model = toxicity.train(docs, labels, F.col("doc_id") < 600)
    scored = toxicity.score_toxicity(docs.where("doc_id >= 600"), model).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 2 == 0) for r in scored]) > 0.97


def test_without_toxic_examples_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(i, text(random.Random(i), False)) for i in range(30)], "doc_id long, text string")
    for labels in (docs.select("doc_id", F.lit(0).alias("toxic")), docs.select("doc_id", F.lit(None).cast("int").alias("toxic"))):
        model = toxicity.train(docs, labels, F.lit(True))
        assert toxicity.score_toxicity(docs, model).where("score > 0.01").count() == 0
