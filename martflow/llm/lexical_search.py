"""Ranked lexical search, one term after the other with a limited number of accumulators.

1. One pass over the documents keeps, for each, its length and how often it holds the terms of
   the queries; that also gives the number of documents that hold each term.
2. A task ranks its documents in blocks.  For each query it takes the rarest terms first and adds
   their scores to one accumulator per document.  Once the terms that are left cannot lift a new
   document to the ``k``-th best score so far, no accumulators are created any more; those that
   exist are updated exactly, and those that can no longer reach that score are given up.
3. The best ``k`` of all blocks are merged.

The result is exact: a document is only left out when ``k`` others score higher.  All scores are
integers.  Terms are runs of letters, digits and non-ASCII characters, with A-Z lower-cased.

Queries are taken in groups of about ``group_bytes`` of text, so that their terms fit a worker;
each further group is another pass over the documents.  Null and empty texts have no terms: such
a query finds nothing and such a document is never found.  Very long documents are read whole.
Repeated rows are ranked one by one, and rows with equal scores by ascending id, nulls first.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.llm.texts import add_text_columns, text_bytes
from martflow.session import run_dir

_SEPARATORS = bytes(range(0x30)) + bytes(range(0x3A, 0x41)) + bytes(range(0x5B, 0x61)) + bytes(range(0x7B, 0x80))
_TO_BLANKS = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))

#: Documents that a task ranks together.
BLOCK = 20_000


def terms_of(text: bytes) -> list[bytes]:
    return text.lower().translate(_TO_BLANKS).split()


def weight(documents: int, holding: int) -> int:
    """A term's weight by the number of documents that hold it."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class Query:
    """Numbers of a query's terms, rarest first, with their weights times repeats."""

    def __init__(self, terms: Counter, holding: np.ndarray, documents: int) -> None:
        known = sorted((int(holding[t]), t) for t in terms if holding[t])
        self.terms = [t for _, t in known]
        self.weights = [weight(documents, n) * terms[t] for n, t in known]


class Block:
    """Inverted lists of some documents: for each term, places and saturated frequencies."""

    def __init__(self, lengths: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray,
                 documents: int, all_terms: int) -> None:
        self.rows = len(lengths)
        norms = 100 - 75 + (75 * lengths * documents) // all_terms
        owners = np.repeat(np.arange(self.rows), sizes)
        parts = (1_000_000_000 * counts) // (1000 * counts + 8 * norms[owners])
        order = np.argsort(terms, kind="stable")
        found, starts = np.unique(terms[order], return_index=True)
        self.lists = {int(t): (owners[order[low:high]], parts[order[low:high]]) for t, low, high in zip(
            found, starts, [*starts[1:], len(order)], strict=False)}

    def best(self, query: Query, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of documents that may be among the best ``k``.

        ``least`` is the ``k``-th best score of earlier blocks.
        """
        lists = [(w, *self.lists[t]) for t, w in zip(query.terms, query.weights, strict=True) if w and t in self.lists]
        bounds = [w * int(parts.max()) for w, _, parts in lists]
        left = sum(bounds)
        scores, alive = np.zeros(self.rows, np.int64), None
        for (w, owners, parts), bound in zip(lists, bounds, strict=True):
            if alive is None and left < least:
                alive = np.flatnonzero(scores)
            if alive is None:
                scores[owners] += w * parts
            else:
                alive = alive[scores[alive] + left >= least]
                at = np.minimum(np.searchsorted(owners, alive), len(owners) - 1)
                held = owners[at] == alive
                scores[alive[held]] += w * parts[at[held]]
            left -= bound
            reached = scores if alive is None else scores[alive]
            if len(reached) >= k:
                least = max(least, int(np.partition(reached, -k)[-k]))
        places = np.flatnonzero(scores) if alive is None else alive
        places = places[(scores[places] >= least) & (scores[places] > 0)]
        return places, scores[places]


def query_groups(queries: DataFrame, item_id: str, text: str, group_bytes: int) -> Iterator[list[tuple]]:
    """Ids and term counts of the queries, in groups of about ``group_bytes`` of text."""
    group, size = [], 0
    for r in queries.select(F.col(item_id).alias("id"), text_bytes(text).alias("raw")).toLocalIterator():
        group.append((r.id, Counter(terms_of(bytes(r.raw)))))
        size += len(r.raw)
        if size >= group_bytes:
            yield group
            group, size = [], 0
    yield group


def search(docs: DataFrame, queries: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text",
           item_id: str = "item_id", item_text: str = "text", group_bytes: int = 8 << 20) -> DataFrame:
    """The ``k`` best documents of each query: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``."""
    spark = docs.sparkSession
    folder = run_dir(spark, "lexical_search")
    id_type, item_type = (df.schema[c].dataType.simpleString() for df, c in ((docs, doc_id), (queries, item_id)))
    ids = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    out = None
    for number, group in enumerate(query_groups(queries, item_id, item_text, group_bytes)):
        vocabulary = {t: i for i, t in enumerate(sorted(set().union(*(terms for _, terms in group))))}
        found = best_of_group(ids, group, vocabulary, k, f"{folder}/{number}", id_type)
        out = found if out is None else out.unionByName(found)
    return out.select(F.col("item").cast(item_type).alias(item_id), "rank", F.col("id").alias(doc_id), "score")


def best_of_group(docs: DataFrame, group: list[tuple], vocabulary: dict[bytes, int], k: int, folder: str,
                  id_type: str) -> DataFrame:
    spark = docs.sparkSession
    words = spark.sparkContext.broadcast(vocabulary)

    def start():
        known = words.value

        def convert(raw: bytes) -> tuple:
            terms = terms_of(raw)
            counts = Counter(terms)
            held = sorted((known[t], counts[t]) for t in counts.keys() & known.keys())
            return len(terms), [t for t, _ in held], [n for _, n in held]
        return convert

    add_text_columns(docs, "text", "length long, terms array<int>, counts array<long>", start, ["id"]).where(
        "length > 0").write.parquet(f"{folder}/postings")
    postings = spark.read.parquet(f"{folder}/postings")
    documents, all_terms = postings.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    # One row per term of the group, whose text is bounded.
    counted = postings.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    holding[counted["term"].to_numpy()] = counted["count"].to_numpy()
    plan = spark.sparkContext.broadcast([Query(Counter({vocabulary[t]: n for t, n in terms.items()}), holding, documents)
                                         for _, terms in group])

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, best = plan.value, {}
        for table in blocks(batches):
            lengths, terms, counts = (table[c].combine_chunks() for c in ("length", "terms", "counts"))
            block = Block(lengths.to_numpy(), terms.value_lengths().to_numpy(), terms.flatten().to_numpy(),
                          counts.flatten().to_numpy(), documents, all_terms)
            for i, query in enumerate(queries):
                before = best.get(i)
                places, scores = block.best(query, k, before[0][-1] if before and len(before[0]) == k else 0)
                if not len(places):
                    continue
                ids = table["id"].take(pa.array(places))
                if before:
                    scores, ids = np.concatenate((before[0], scores)), pa.concat_arrays([before[1], *ids.chunks])
                rows = pa.table({"id": ids, "score": -scores}).sort_by([("score", "ascending")])
                # Ids decide between equal scores, so all that tie with the last one are sorted by id.
                last = rows["score"][min(k, len(rows)) - 1].as_py()
                rows = rows.slice(0, int(np.searchsorted(rows["score"].to_numpy(), last, "right")))
                order = np.lexsort((_ranks(rows["id"].combine_chunks()), rows["score"].to_numpy()))[:k]
                best[i] = -rows["score"].to_numpy()[order], rows["id"].combine_chunks().take(pa.array(order))
        for i, (scores, ids) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), i, np.int32)), ids, pa.array(scores)],
                                             names=["query", "id", "score"])

    tops = postings.mapInArrow(rank, f"query int, id {id_type}, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("id").asc_nulls_first())
    items = spark.createDataFrame([(i, None if item is None else str(item)) for i, (item, _) in enumerate(group)],
                                  "query int, item string")
    return (tops.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                .join(F.broadcast(items), "query").select("item", "rank", "id", "score"))


def _ranks(ids: pa.Array) -> np.ndarray:
    """The place of each id in ascending order, nulls first."""
    order = pc.sort_indices(ids, null_placement="at_start").to_numpy()
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.arange(len(order))
    return ranks


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The batches joined to tables of about ``BLOCK`` rows."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= BLOCK:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)
