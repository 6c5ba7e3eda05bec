"""Dealing rows to shards by a weighted hash tree of regions, racks and shards.

At each level a row draws one number per child from the hash of its id and the child's name,
stretched by the child's weight, and descends into the largest.  A draw depends on nothing
else, so changing a weight moves rows only into or out of the subtree whose weight changed.

A null id is treated as an id of its own.  Rows with equal ids share a shard.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.operators.numbering import number_rows

Tree = dict[str, "Tree | float"]

#: Shards that start out in regions of two racks with two shards each.
FIRST_SHARDS = 8


def shard_tree(shards: int) -> Tree:
    """The tree of ``shards`` equal shards, named by number.

    The first eight form two regions.  Each later shard gets a region of its own: an old
    rack's weight never changes, so a new shard only takes rows into itself.
    """
    tree: dict[str, dict[str, dict[str, float]]] = {}
    for s in range(shards):
        region, rack = (s // 4, s // 2) if s < FIRST_SHARDS else (s, s)
        tree.setdefault(f"region {region}", {}).setdefault(f"rack {rack}", {})[str(s)] = 1.0
    return tree


def weight(node: Tree | float) -> float:
    return sum(map(weight, node.values())) if isinstance(node, dict) else float(node)


def draw(row_id: Column, path: str, share: float) -> Column:
    """A weighted draw: of all children, the largest draw is this one's with odds by weight."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(path), row_id.cast("string")), 11)
    return -F.lit(share) / F.log((bits + F.lit(0.5)) / F.lit(float(1 << 53)))


def shard_of(row_id: Column, tree: Tree, path: str = "") -> Column:
    """Name of the shard that the id descends to.  Children without weight get no rows."""
    open_children = {k: v for k, v in tree.items() if weight(v) > 0}
    if not open_children:
        raise ValueError(f"no shard with a weight below {path or 'the root'!r}")
    below = {k: shard_of(row_id, v, f"{path}/{k}") if isinstance(v, dict) else F.lit(k)
             for k, v in open_children.items()}
    if len(below) == 1:
        return next(iter(below.values()))
    draws = {k: draw(row_id, f"{path}/{k}", weight(v)) for k, v in open_children.items()}
    best = F.greatest(*draws.values())
    first, *rest = below
    return reduce(lambda other, k: F.when(draws[k] == best, below[k]).otherwise(other), rest, below[first])


def with_slots(df: DataFrame, shard: str, order: list[str], out: str = "slot") -> DataFrame:
    """Number the rows of each shard 0, 1, 2, ... without gaps, by ``order``."""
    numbered = number_rows(df, [shard, *order], out="_position", start=0)
    first = numbered.groupBy(shard).agg(F.min("_position").alias("_first"))
    return (numbered.join(F.broadcast(first), shard)  # one row per shard
                    .withColumn(out, F.col("_position") - F.col("_first"))
                    .drop("_position", "_first"))
