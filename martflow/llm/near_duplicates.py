"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles, and a document's sketch is its smallest hashes.

1. Documents with equal shingle sets form a class; one member stands for all.
2. Inverted lists hold the documents that share a run of three values that follow each other
   in their sketches.  Similar documents share at least ``shared_runs`` of them, so they meet
   even if each leaves out one less than that.  Each leaves out its most common runs, which
   keeps passages that many unrelated documents quote from joining them all.
3. In each list the members are compared with one of them, the hub.  The similarity of the
   merged sketches rules out most false pairs, and the full shingle sets confirm the rest.
   A document meets its first hub first, and the next ones only while links have not yet led it
   to them.  That joins most groups of copies at the cost of one pair per copy.
4. Members that are still apart from their hub are compared with all that share a list with
   it, in blocks of bounded size, so no link is lost because a list is long.

Lists are never cut.  Similar documents whose shingles all fit the sketch always meet.  For
longer ones the odds of missing each other are about 1 in 10,000 at a similarity of exactly
0.8, and fall steeply above it.

Texts without words have no shingles and are linked with nothing; a text shorter than a
shingle is one shingle.  A row without an id is linked with nothing either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.llm.components import connected_components
from martflow.llm.texts import WordHashes, add_text_columns, gram_hashes, mixed, words_of
from martflow.session import run_dir

#: Values kept in a sketch, and how many of them form a run.
SKETCH, RUN = 64, 3
#: Runs that full sketches have in common, but for about 1 pair in 10,000 at a similarity of 0.8.
LEAST_RUNS = 9
#: Sketches err by 0.05 at a similarity of 0.8; pairs this far below it are still confirmed.
MARGIN = 0.25
#: Hubs of a document that are compared in one pass: the first, the next two, and the others.
PASSES = [(1, 1), (2, 3), (4, SKETCH + 2)]
#: Documents of either side that are compared in one block.
BLOCK = 256


def shingles(text: bytes, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct shingles."""
    words = hashes.of(words_of(text))
    return np.unique(gram_hashes(words, min(size, len(words)) or 1))


def runs_of(found: np.ndarray) -> np.ndarray:
    """Hashes of the runs of neighbouring sketch values.

    The beginning counts as a value, and so does the end of a set that fits whole.
    """
    values = np.concatenate((np.array([1], np.uint64), found[:SKETCH],
                             np.array([2] if len(found) <= SKETCH else [], np.uint64)))
    return np.unique(gram_hashes(mixed(values), RUN))


def shared_runs(n: Column) -> Column:
    """The least number of runs that a set of ``n`` shingles shares with any similar one.

    A set that fits the sketch keeps 8 in 10 values of the union, and each of the others
    breaks up two runs at most beyond the one it takes the place of.
    """
    return F.least(F.lit(LEAST_RUNS), F.ceil(n * 0.4 - 1e-9)).cast("int")


def sketched(docs: DataFrame, size: int, doc_id: str, text: str) -> DataFrame:
    """Id, size of the shingle set, its digest, sketch and runs of each document."""
    def start():
        hashes = WordHashes()

        def convert(raw: bytes) -> tuple:
            found = shingles(raw, size, hashes)
            if not len(found):
                return 0, None, None, None
            return (len(found), xxhash.xxh3_128_digest(found.tobytes()), found[:SKETCH].tobytes(),
                    runs_of(found).view(np.int64))
        return convert

    return add_text_columns(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")), "text",
                            "n long, digest binary, sketch binary, runs array<long>", start, ["id"])


def intersection(a: bytes, b: bytes, limit: int | None = None) -> tuple[int, int]:
    """Sizes of the intersection and union of packed sorted sets, or of the union's smallest."""
    x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    both = np.sort(np.concatenate((x, y)), kind="stable")
    again = both[1:] == both[:-1]
    if limit is not None:
        values = both[np.concatenate(([True], ~again))][:limit]
        again = again & (both[1:] <= values[-1])
        return int(again.sum()), len(values)
    shared = int(again.sum())
    return shared, len(both) - shared


def similar(pairs: DataFrame, sets: DataFrame, column: str, least: float, limit: int | None) -> DataFrame:
    """The pairs (a, b) whose sets in ``column`` are at least so similar."""
    percent = round(least * 100)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [intersection(x, y, limit) for x, y in zip(
                batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
            good = [100 * shared >= percent * union for shared, union in sizes]
            yield batch.select([0, 1]).filter(pa.array(good, pa.bool_()))

    # The hub's set is attached first: its many pairs then spread out by their other end.
    full = (pairs.join(sets.select(F.col("id").alias("b"), F.col(column).alias("set_b")), "b")
                 .join(sets.select(F.col("id").alias("a"), F.col(column).alias("set_a")), "a")
                 .select("a", "b", "set_a", "set_b"))
    return full.mapInArrow(run, pairs.select("a", "b").schema)


def still_apart(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """The pairs (a, b) that are not in one component yet."""
    of = lambda end: roots.select(F.col("id").alias(end), F.col("component").alias(f"component_{end}"))
    return (pairs.join(of("a"), "a", "left").join(of("b"), "b", "left")
                 .where(F.coalesce("component_a", "a") != F.coalesce("component_b", "b")).select("a", "b"))


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets on the left with all on the right."""
    both = np.intersect1d(np.concatenate(left), np.concatenate(right))
    out = np.zeros((len(left), len(right)), np.float32)
    for low in range(0, len(both), 4096):
        part = both[low:low + 4096]

        def held(sets: list[np.ndarray], part=part) -> np.ndarray:
            table = np.zeros((len(sets), len(part)), np.float32)
            for row, found in zip(table, sets, strict=True):
                found = found[np.searchsorted(found, part[0]):np.searchsorted(found, part[-1], "right")]
                at = np.searchsorted(part, found)
                row[at[part[at] == found]] = 1
            return table

        out += held(left) @ held(right).T
    return out


def joining(pairs: np.ndarray) -> list[tuple[int, int]]:
    """Those of the pairs that join new groups; the others lead nowhere that these do not."""
    above, found = {}, []

    def top(x: int) -> int:
        while (up := above.get(x, x)) != x:
            above[x] = x = above.get(up, up)
        return x

    for a, b in pairs.tolist():
        x, y = top(a), top(b)
        if x != y:
            above[max(x, y)] = min(x, y)
            found.append((a, b))
    return found


def links_in_blocks(near: DataFrame, roots: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) between components with similar documents near one hub that it has not joined.

    Documents apart from their hub are dealt to blocks, as are all documents near it, and every
    block of the one meets every block of the other.  A block returns only links that join
    components, so a large group of copies gives no link for each pair in it.
    """
    percent = round(similarity * 100)
    of_id = roots.select("id", "component")
    of_hub = roots.select(F.col("id").alias("hub"), F.col("component").alias("hub_component"))
    labelled = (near.select("id", "hub").join(of_id, "id", "left").join(of_hub, "hub", "left")
                    .withColumn("component", F.coalesce("component", "id"))
                    .withColumn("apart", F.col("component") != F.coalesce("hub_component", "hub")))
    blocks = (labelled.groupBy("hub").agg(F.count(F.lit(1)).alias("all"), F.count_if("apart").alias("apart_rows"))
                      .where("apart_rows > 1 or apart_rows = 1 and all > 2")
                      .select("hub", F.ceil(F.col("all") / BLOCK).alias("columns"),
                              F.ceil(F.col("apart_rows") / BLOCK).alias("lines")))
    placed = labelled.join(blocks, "hub")
    spot = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    left = placed.where("apart").select("hub", "id", "component", F.lit(True).alias("is_left"),
                                        spot("lines").alias("line"), every("columns").alias("column"))
    right = placed.select("hub", "id", "component", F.lit(False).alias("is_left"),
                          every("lines").alias("line"), spot("columns").alias("column"))

    def compare(block: pa.Table) -> pa.Table:
        is_left, labels = block["is_left"].to_numpy(), block["component"].to_numpy()
        found = [np.frombuffer(x, np.uint64) for x in block["shingles"].to_pylist()]
        lines, columns = np.flatnonzero(is_left), np.flatnonzero(~is_left)
        links = []
        if len(lines) and len(columns):
            sizes = np.array([len(x) for x in found])
            shared = shared_counts([found[i] for i in lines], [found[i] for i in columns])
            union = sizes[lines][:, None] + sizes[columns][None, :] - shared
            linked = (100 * shared >= percent * union) & (labels[lines][:, None] != labels[columns][None, :])
            line, column = np.nonzero(linked)
            ends = np.stack((labels[lines[line]], labels[columns[column]]), 1)
            links = joining(np.unique(np.sort(ends, 1), axis=0))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return (left.unionByName(right).join(sets, "id").select(
        "hub", "line", "column", "component", "is_left", "shingles")
        .groupBy("hub", "line", "column").applyInArrow(compare, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5,
                    similarity: float = 0.8) -> DataFrame:
    """One row per document: id, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id that links of at least ``similarity`` lead to, which
    must be 0.8 or more.
    """
    if similarity < 0.8:
        raise ValueError("sketches find pairs with a similarity of 0.8 or more")
    spark = docs.sparkSession
    folder = run_dir(spark, "near_duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    every = stored(sketched(docs, size, doc_id, text), "sketches")
    classes = (every.where("n > 0 and id is not null").groupBy("digest").agg(F.min("id").alias("id")))
    chosen = every.join(classes, ["digest", "id"], "left_semi").dropDuplicates(["id"])
    # A list is worth keeping only if two classes share its run.
    lists = chosen.select(F.explode("runs").alias("run"), "id", "n")
    sizes = lists.groupBy("run").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    commonest = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("members"), "run"))
    lists = (lists.join(sizes, "run").withColumn("place", commonest)
                  .where(F.col("place") >= shared_runs(F.col("n"))).select("run", "id", "n"))
    lists = stored(lists, "lists")
    members = lists.select("id").distinct()
    sketches = stored(chosen.join(members, "id", "left_semi").select("id", "sketch"), "members")

    def start():
        hashes = WordHashes()
        return lambda raw: (shingles(raw, size, hashes).tobytes(),)

    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(members, "id", "left_semi")
    sets = stored(add_text_columns(texts, "text", "shingles binary", start, ["id"]).dropDuplicates(["id"]), "sets")

    hub = F.min(F.struct(F.xxhash64("id").alias("order"), F.col("id").alias("hub"), F.col("n").alias("hub_n")))
    hubs = stored(lists.groupBy("run").agg(hub.alias("h")).select("run", "h.hub", "h.hub_n"), "hubs")
    sizes_fit = F.least("n", "hub_n") >= F.greatest("n", "hub_n") * F.lit(similarity - 1e-9)
    turn = F.row_number().over(Window.partitionBy("id").orderBy(F.xxhash64("hub"), "hub"))
    near = stored(lists.join(hubs, "run").select("id", "n", "hub", "hub_n").distinct().withColumn("turn", turn), "near")
    pairs = near.where(F.col("id") != F.col("hub")).where(sizes_fit).select(F.col("id").alias("a"), F.col("hub").alias("b"), "turn")
    links = roots = None
    for first, last in PASSES:
        apart = pairs.where(F.col("turn").between(first, last)).select("a", "b")
        if roots is not None:
            apart = still_apart(apart, roots)
        likely = similar(apart, sketches, "sketch", similarity - MARGIN, SKETCH)
        found = stored(similar(likely, sets, "shingles", similarity, None), f"links{first}")
        if roots is None or not found.isEmpty():
            links = found if links is None else links.union(found)
            roots = stored(connected_components(links), f"components{first}")
    rest = stored(links_in_blocks(near, roots, sets, similarity), "more_links")
    if not rest.isEmpty():
        roots = connected_components(links.union(rest))
    of_class = classes.join(roots, "id", "left").select("digest", F.coalesce("component", "id").alias("component_id"))
    return every.join(of_class, "digest", "left").select(
        F.col("id").alias(doc_id), F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"))
