"""Jobs over a folder of tables, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm import (byte_bpe, decontamination, lexical_search, licenses, near_duplicates, neighbours, quality,
                          sharding, suffix_tree, token_counts, toxicity, url_filter)
from martflow.sources.tables import read_table

RANKS_FILE, TOKENIZER_FILE = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"

#: Hosts and folders that the crawl keeps or leaves out.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def fold(doc_id: str, folds: int) -> Column:
    """The document's fold by the checksum of its id as text."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document; one fold in seven is held out of training."""
    docs = read_table(spark, folder, "documents")
    return suffix_tree.score_texts(docs, docs.where(fold("doc_id", 7) != 2), keep=["doc_id"]).withColumn(
        "held_out", fold("doc_id", 7) == 2)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Known licences that documents or single lines of them consist of."""
    return licenses.find_licenses(read_table(spark, folder, "documents"), licenses.known_licenses(spark))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes that they decode to."""
    path = byte_bpe.tokenizer_file(RANKS_FILE)
    ids = byte_bpe.encode(read_table(spark, folder, "documents"), path, keep=["doc_id"])
    return byte_bpe.decode(ids, path).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents by four-word shingles; the smallest id of each is kept."""
    groups = near_duplicates.near_duplicates(read_table(spark, folder, "documents"), size=4)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents; one fold in four is held out of training."""
    docs = read_table(spark, folder, "documents")
    model = quality.train(docs, read_table(spark, folder, "labels"), fold("doc_id", 4) != 2)
    return quality.score_quality(docs, model, keep=["doc_id"]).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """The shard and the slot in it of each document, and its shard if there were one more."""
    raw = F.coalesce(F.col("text").cast("string").cast("binary"), F.lit(b""))
    rows = read_table(spark, folder, "documents").select(
        "doc_id", (F.length(raw) + 1).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.shard_of(F.col("doc_id"), sharding.shard_tree(shards)).cast("int").alias("shard"),
        sharding.shard_of(F.col("doc_id"), sharding.shard_tree(shards + 1)).cast("int").alias("grown_shard"))
    return sharding.with_slots(rows, "shard", ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies inside passages of the benchmark, and of which items."""
    marked = decontamination.mark_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), keep=["doc_id"])
    ids = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join(ids, ",").cast("binary"), 256).alias("items_sha256"),
                         (F.col("n_hit") > 0).alias("contaminated"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which crawled pages the URL rules allow."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_filter.judge_urls(read_table(spark, folder, "pages"), rules, keep=["page_id"])


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 512 tokens."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"),
                                     byte_bpe.tokenizer_file(TOKENIZER_FILE), keep=["doc_id"])


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return lexical_search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), k=10)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents; one fold in five is held out of training."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.train(docs, read_table(spark, folder, "labels"), fold("doc_id", 5) != 0)
    return toxicity.score_toxicity(docs, model, keep=["doc_id"]).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
