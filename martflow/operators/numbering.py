"""Dense sequential numbering that never funnels rows through one task.

``row_number()`` over an unpartitioned window moves every row to a single
partition, and over a partitioned window it puts a whole key in one task.
Here rows are range-partitioned on the order, numbered inside each partition
with ``monotonically_increasing_id`` and shifted by the row counts of the
partitions before them.  The partitioned rows are checkpointed once so the
counting pass and the numbering pass see exactly the same partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.session import shared_dir

_PID_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def _placed(df: DataFrame, order: list[str | Column], num_partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned on ``order``, with their partition and their place in it from 0."""
    spark = df.sparkSession
    shared_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (df.repartitionByRange(n, *order)
                .sortWithinPartitions(*order)
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    return (tagged.withColumn("_pid", F.shiftright(F.col("_mid"), _PID_SHIFT))
                  .withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_pid"), _PID_SHIFT))
                  .drop("_mid"))


def number_rows(df: DataFrame, order: list[str | Column], out: str = "row_no",
                start: int = 1, num_partitions: int | None = None) -> DataFrame:
    """Add ``out`` = start, start + 1, ... following ``order`` (ties in arbitrary order)."""
    placed = _placed(df, order, num_partitions)
    # One row per partition: the size of this side is bounded by their number.
    offsets = (placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
                     .withColumn("_off", F.coalesce(F.sum("_cnt").over(
                         Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                         F.lit(0)))
                     .select("_pid", "_off"))
    return (placed.join(F.broadcast(offsets), "_pid")
                  .withColumn(out, (F.col("_off") + F.col("_pos") + F.lit(start)).cast("long"))
                  .drop("_pid", "_pos", "_off"))


def rank_within_key(df: DataFrame, key: str, order: list[str], out: str = "ocurrencia",
                    num_partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... inside each ``key`` following ``order``; null is a key like others.

    A hot key is spread over several range partitions instead of one task.
    Rows are numbered within their partition; only a key that goes on from one
    partition into the next needs the count of its rows before.
    """
    placed = _placed(df, [key, *order], num_partitions)
    # Such a key comes first in some partition, so there are at most as many as partitions,
    # and at most twice as many pairs of key and partition: both broadcasts are bounded.
    going_on = placed.where("_pos = 0").select(F.col(key).alias("_key")).distinct()
    before = (placed.join(F.broadcast(going_on), F.col(key).eqNullSafe(F.col("_key")))
                    .groupBy("_key", F.col("_pid").alias("_part")).agg(F.count(F.lit(1)).alias("_cnt"))
                    .select("_key", "_part", F.sum("_cnt").over(
                        Window.partitionBy("_key").orderBy("_part")
                              .rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
                    .where("_before IS NOT NULL"))
    inside = F.row_number().over(Window.partitionBy("_pid", key).orderBy("_pos"))
    return (placed.withColumn("_inside", inside)
                  .join(F.broadcast(before), (F.col("_pid") == F.col("_part"))
                        & F.col(key).eqNullSafe(F.col("_key")), "left")
                  .withColumn(out, (F.col("_inside") + F.coalesce("_before", F.lit(0))).cast("int"))
                  .drop("_pid", "_pos", "_inside", "_key", "_part", "_before"))
