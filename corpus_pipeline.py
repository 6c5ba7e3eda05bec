"""Preparing a training corpus: filter by quality, drop near-duplicates, remove leaked benchmark
documents, and encode what is left.

Each stage takes the documents that the stage before has kept.  All stages but the last return
the columns of the documents table.  Null texts count as empty, null ids as ids like others, and an
empty table passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm import byte_bpe, decontamination, near_duplicates, quality
from martflow.llm.jobs import RANKS_FILE
from martflow.session import run_dir
from martflow.sources.tables import read_table

#: Documents less likely than this to be of good quality are rejected.
LEAST_QUALITY = 0.7


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts.

    Without labelled good examples nothing can be judged, and all documents stay.
    """
    model = quality.train(docs, read_table(spark, folder, "labels"), F.lit(True))
    if not model.weights.any():
        return docs
    scored = quality.score_quality(docs.withColumn("_document", F.struct(*docs.columns)), model,
                                   keep=["_document"])
    return scored.where(F.col("score") >= LEAST_QUALITY).select("_document.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates.

    Documents are told apart by id and text together, so a repeated id with another text stays,
    and of rows that repeat both one stays.  Documents without words are in no group.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    groups = near_duplicates.near_duplicates(keyed.select("_key", "text"), doc_id="_key")
    dropped = groups.where("_key <> component_id").select("_key").distinct()
    repeated = groups.where("n_shingles > 0 and _key = component_id").groupBy("_key").count().where("count > 1").select("_key")
    kept = keyed.join(dropped, "_key", "left_anti")
    single = kept.join(repeated, "_key", "left_anti")
    return single.unionByName(kept.join(repeated, "_key", "left_semi").dropDuplicates(["_key"])).select(*docs.columns)


def not_in_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no passage of ten words with the benchmark.

    Items of fewer words say too little to reject a document.
    """
    marked = decontamination.mark_contamination(
        docs.select("text", F.struct(*docs.columns).alias("_document")),
        read_table(spark, folder, "benchmark"), keep=["_document"])
    shared = F.exists("spans", lambda s: s["past"] - s["first"] >= decontamination.WINDOW)
    return marked.where(~shared).select("_document.*")


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document."""
    return byte_bpe.encode(docs, byte_bpe.tokenizer_file(RANKS_FILE), keep=["doc_id", "lang", "source"])


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicates", one_of_each_group),
    ("benchmark decontamination", not_in_benchmark),
    ("encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents, each over the stored result of the one before."""
    docs, store = read_table(spark, folder, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{store}/{number}")
        docs = spark.read.parquet(f"{store}/{number}")
    return docs
