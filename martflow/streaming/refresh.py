"""The mart refresh driven by a stream of arriving drops.

Each micro-batch of new landing files runs the refresh against the newest
written version of the mart and writes the next version.  A micro-batch
replayed after a failure runs against a mart that may already hold it,
which changes nothing, so the output stays exactly-once in effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.plans.refresh import latest_mart, refresh
from martflow.sources.tables import read_table_stream


def run_stream_refresh(spark: SparkSession, landing_path: str, master: DataFrame,
                       initial_mart: dict[str, DataFrame], mart_dir: str,
                       checkpoint_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Refresh the mart under ``mart_dir`` for every batch of new drops, then stop."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        current = latest_mart(spark, mart_dir, initial_mart)
        refresh(spark, batch, master, current, mart_dir)

    stream = read_table_stream(spark, landing_path, max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(each_batch)
                   .option("checkpointLocation", checkpoint_dir)
                   .trigger(availableNow=True)
                   .start())
    query.awaitTermination()
