"""Incremental cleaning of landing drops with Structured Streaming.

The landing table is read as a file stream; each micro-batch is cleaned in
``foreachBatch``.  A log of processed file names (with their outcome) makes
every file count once whatever the number of runs: a batch skips names
already logged by earlier batches, and writes its rows and log entries under
its own batch id with overwrite, so a batch replayed after a crash rewrites
the same folders instead of adding rows.  The stream checkpoint records which
source files were consumed, so a restart resumes where it stopped and an
empty landing triggers nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.operators import cleaning
from martflow.sources.tables import folder_exists, read_table_stream

LOG_SCHEMA = "file_name string, outcome string, bad_records bigint, encoding string"


def _read_log(spark: SparkSession, log_dir: str, before_batch: int) -> DataFrame:
    if not folder_exists(spark, log_dir):  # no batch has written the log yet
        return spark.createDataFrame([], LOG_SCHEMA + ", batch_id long")
    return spark.read.parquet(log_dir).where(F.col("batch_id") < before_batch)


def clean_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Clean the files of one micro-batch that no earlier batch processed."""
    seen = _read_log(spark, f"{out_dir}/log", batch_id).select("file_name")
    first = F.row_number().over(Window.partitionBy("file_name").orderBy("arrived_at"))
    fresh = (batch.join(seen, "file_name", "left_anti")
                  .withColumn("_copy", first).where("_copy = 1").drop("_copy"))
    files = cleaning.policy_files(fresh).cache()
    try:
        rows = cleaning.clean_accepted(cleaning.accepted_records(files))
        rows.write.mode("overwrite").parquet(f"{out_dir}/rows/batch_id={batch_id}")
        (files.where("record_no = 0").select("file_name", "outcome", "bad_records", "encoding")
              .write.mode("overwrite").parquet(f"{out_dir}/log/batch_id={batch_id}"))
    finally:
        files.unpersist()


def run_ingest(spark: SparkSession, landing_path: str, out_dir: str, checkpoint_dir: str,
               process: Callable[[SparkSession, DataFrame, int, str], None] = clean_batch,
               max_files_per_trigger: int | None = None) -> None:
    """Process every landing file not seen before, then stop (``availableNow``)."""
    stream = read_table_stream(spark, landing_path, max_files_per_trigger)
    query = (stream.writeStream
                   .foreachBatch(lambda df, bid: process(spark, df.orderBy("arrived_at"), bid,
                                                         out_dir))
                   .option("checkpointLocation", checkpoint_dir)
                   .trigger(availableNow=True)
                   .start())
    query.awaitTermination()


def ingested_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every cleaned row written so far, without the batch id."""
    if folder_exists(spark, f"{out_dir}/rows"):
        return spark.read.parquet(f"{out_dir}/rows").drop("batch_id")
    cols = ", ".join(f"{c} string" for c in cleaning.RAW_COLUMNS)
    return spark.createDataFrame([], f"file_name string, record_no int, {cols}")


def processed_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """The processed-file log: one row per file name with its outcome."""
    return _read_log(spark, f"{out_dir}/log", 2 ** 62)
