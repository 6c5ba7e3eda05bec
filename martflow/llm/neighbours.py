"""Approximate nearest neighbours by inner product, with a forest of sorted hash strings.

Each tree describes a vector by a long string of bits, one per random hyperplane, and keeps
the strings in order.  Vectors that share the longest prefix with a query then lie next to its
place, and going up to shorter prefixes widens that range on both sides.  All trees widen alike,
by the same number of places.  Blocks are cut by position, not by prefix, so none grows when
many vectors hash alike.  Candidates are compared exactly.

How far the ranges must reach depends on the table.  Some queries are therefore compared with
all vectors first, and the ranges are made wide enough to hold the wanted share of their true
neighbours.

Longer vectors win under the inner product; an added component that makes all vectors equally
long turns the search into one by angle.  Vectors that are null or zero, or that hold null or
non-finite components, take no part.  Of equal vectors only the ``k`` + 1 with the smallest ids
can be among the nearest, so only those are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.llm.sharding import with_slots
from martflow.session import run_dir

BITS = 48

#: Vector components that a block holds at most, unless ``block_rows`` asks for more.
BLOCK_VALUES = 1 << 22


def usable(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """Ids and vectors that take part, the vectors in double precision."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (df.where(F.col(vec_id).isNotNull() & F.col(vector).isNotNull() & finite)
              .where(F.exists(vector, lambda x: x != 0))
              .select(F.col(vec_id).alias("id"), F.transform(vector, lambda x: x.cast("double") + 0.0).alias("vector")))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of equal length as rows."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def hashed(vectors: DataFrame, longest: float, trees: int, is_query: bool) -> DataFrame:
    """One row per vector and tree with its hash string as an integer."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = None
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch.column(1))
            if planes is None:
                planes = np.random.default_rng(11).normal(size=(x.shape[1] + 1, trees * BITS))
            x = x / (np.linalg.norm(x, axis=1, keepdims=True) if is_query else longest)
            rest = np.sqrt(np.maximum(0, 1 - (x * x).sum(1, keepdims=True)))
            bits = (np.hstack([x, 0 * rest if is_query else rest]) @ planes > 0).reshape(len(x), trees, BITS)
            strings = bits @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column(0).to_numpy(), trees)), pa.array(np.tile(np.arange(trees), len(x))),
                 pa.array(strings.ravel())], names=["id", "tree", "string"])

    return vectors.select(F.col("id").cast("long"), "vector").mapInArrow(
        run, "id long, tree long, string long").withColumn("is_query", F.lit(is_query))


def best_in_block(k: int):
    """The k nearest rows of a block for each query in it."""
    def search(block: pa.Table) -> pa.Table:
        asks = block["is_query"].to_numpy()
        ids, x = block["id"].to_numpy(), matrix(block["vector"])
        rows, queries = np.flatnonzero(~asks), np.flatnonzero(asks)
        out_q, out_i, out_s = [], [], []
        if len(rows):
            for part in np.array_split(queries, len(queries) // 512 + 1):
                scores = x[part] @ x[rows].T
                near = min(len(rows), k + 44)  # leaves room for ties and rounding
                top = np.argpartition(-scores, near - 1, axis=1)[:, :near]
                for q, found in zip(part, rows[top], strict=True):
                    exact = (x[found] * x[q]).sum(1)
                    order = np.lexsort((ids[found], -exact))[:k]
                    out_q.append(np.full(len(order), ids[q]))
                    out_i.append(ids[found][order])
                    out_s.append(exact[order])
        join = lambda parts, kind: pa.array(np.concatenate(parts) if parts else np.zeros(0), kind)
        return pa.table({"query": join(out_q, pa.int64()), "id": join(out_i, pa.int64()),
                         "score": join(out_s, pa.float64())})
    return search


def true_neighbours(rows: DataFrame, asks: pa.Table, k: int) -> DataFrame:
    """``query`` and ``id`` of the k nearest rows of a few queries, each compared with every row."""
    shared = rows.sparkSession.sparkContext.broadcast((asks["id"].to_numpy(), matrix(asks["vector"])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, x = shared.value
        best_ids = np.zeros((len(queries), 0), np.int64)
        best = np.zeros((len(queries), 0))
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column(0).to_numpy()
            scores = np.where(queries[:, None] == ids, -np.inf, x @ matrix(batch.column(1)).T)
            best = np.hstack([best, scores])
            best_ids = np.hstack([best_ids, np.broadcast_to(ids, scores.shape)])
            near = min(k, best.shape[1])
            top = np.argpartition(-best, near - 1, axis=1)[:, :near]
            best, best_ids = np.take_along_axis(best, top, 1), np.take_along_axis(best_ids, top, 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(queries, best.shape[1])), pa.array(best_ids.ravel()), pa.array(best.ravel())],
            names=["query", "id", "score"])

    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    found = rows.select(F.col("id").cast("long"), "vector").mapInArrow(run, "query long, id long, score double")
    return found.where(F.col("score") > float("-inf")).withColumn("place", place).where(F.col("place") <= k).select("query", "id")


def needed_reach(placed: DataFrame, true: DataFrame, recall: float) -> int:
    """How many places to either side hold the share ``recall`` of the true neighbours in some tree."""
    own = placed.where("is_query").select("tree", F.col("id").alias("query"), F.col("slot").alias("_own"))
    other = placed.where("not is_query").select("tree", "id", "slot")
    gaps = (other.join(F.broadcast(true), "id").join(own, ["tree", "query"])
                 .groupBy("query", "id").agg(F.min(F.abs(F.col("slot") - F.col("_own"))).alias("gap")))
    return math.ceil(gaps.agg(F.percentile("gap", F.lit(recall))).first()[0] or 0)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, vec_id: str = "vec_id",
            vector: str = "embedding", trees: int = 20, block_rows: int = 2048,
            recall: float = 0.95, measured: int = 200) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's nearest vectors.

    A vector is never its own neighbour.  Ties go to the smaller id.  In each tree a query meets
    at least ``block_rows`` vectors, and as many more as it takes to find the share ``recall`` of
    the true neighbours of ``measured`` queries.
    """
    spark = vectors.sparkSession
    folder = run_dir(spark, "neighbours")
    smallest = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    usable(vectors, vec_id, vector).withColumn("copy", smallest).where(F.col("copy") <= k + 1).write.parquet(
        f"{folder}/vectors")
    rows = spark.read.parquet(f"{folder}/vectors").select("id", "vector")
    asked = usable(queries, vec_id, vector)
    asked.groupBy("vector").agg(F.min("id").alias("id")).write.parquet(f"{folder}/queries")
    asks = spark.read.parquet(f"{folder}/queries")  # equal queries are searched once
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    longest = rows.agg(F.max(length)).first()[0] or 1.0

    entries = hashed(rows, longest, trees, False).unionAll(hashed(asks, longest, trees, True))
    placed = with_slots(entries, "tree", ["string", "is_query", "id"])
    some = asks.select(F.col("id").cast("long"), "vector").orderBy(F.xxhash64("id"), "id").limit(measured).toArrow()
    reach = block_rows // 2
    if some.num_rows:
        reach = max(reach, needed_reach(placed, true_neighbours(rows, some, k), recall))
        block_rows = max(block_rows, min(2 * reach, BLOCK_VALUES // len(some["vector"][0])))
    # Where a query meets many blocks, a block's queries are dealt to several copies of it.
    visits = 2 * reach // block_rows + 1
    copies = max(1, visits * asks.count() // (2 * max(1, rows.count())))
    slot = F.col("slot")
    met = F.sequence(F.floor(F.greatest(slot - reach, F.lit(0)) / block_rows), F.floor((slot + reach) / block_rows))
    own = F.array(F.floor(slot / block_rows))
    dealt = F.when(F.col("is_query"), F.array(F.pmod(F.xxhash64("id"), F.lit(copies)))).otherwise(
        F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long")))
    blocks = (placed.select("tree", "id", "is_query", F.explode(F.when(F.col("is_query"), met).otherwise(own)).alias("block"), dealt.alias("_dealt"))
                    .select("tree", "id", "is_query", "block", F.explode("_dealt").alias("copy")))
    known = rows.withColumn("is_query", F.lit(False)).unionByName(asks.withColumn("is_query", F.lit(True)))
    found = (blocks.join(known, ["id", "is_query"]).select("tree", "block", "copy", "id", "is_query", "vector")
                   .groupBy("tree", "block", "copy").applyInArrow(best_in_block(k + 1), "query long, id long, score double")
                   .groupBy("query", "id").agg(F.max("score").alias("score")))
    ranked = lambda by: F.row_number().over(Window.partitionBy(by).orderBy(F.desc("score"), "id"))
    top = found.withColumn("place", ranked("query")).where(F.col("place") <= k + 1)
    each = asked.select(F.col("id").alias("query_id"), "vector").join(
        asks.withColumnRenamed("id", "query"), "vector").select("query_id", "query")
    return (each.join(top, "query").where("query_id <> id").withColumn("rank", ranked("query_id"))
                .where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias("vec_id"), "score"))
