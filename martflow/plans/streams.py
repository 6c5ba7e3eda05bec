"""Streaming jobs run to completion over a folder of tables.

Each call uses a fresh run folder under the session's shared checkpoint
folder, so its result covers the whole input; calling the streaming
functions again with the same folders resumes instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.plans.refresh import MART_TABLES, latest_mart, read_mart, step_count
from martflow.session import run_dir
from martflow.sources.tables import read_table
from martflow.streaming import audit, ingest
from martflow.streaming.refresh import run_stream_refresh


def ingest_new_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "ingest_new_drops")
    ingest.run_ingest(spark, f"{data_dir.rstrip('/')}/landing_files.parquet", f"{base}/out",
                      f"{base}/checkpoint")
    return ingest.ingested_rows(spark, f"{base}/out")


def stream_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "stream_amount_audit")
    audit.run_amount_audit(spark, f"{data_dir.rstrip('/')}/dispatch_lines.parquet",
                           f"{base}/report", f"{base}/checkpoint")
    return audit.audit_report(spark, f"{base}/report")


def stream_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh driven by the landing stream; returns the row counts of the final mart."""
    base = run_dir(spark, "stream_mart_refresh")
    initial = read_mart(spark, data_dir)
    run_stream_refresh(spark, f"{data_dir.rstrip('/')}/landing_files.parquet",
                       read_table(spark, data_dir, "facility_master"), initial,
                       f"{base}/mart", f"{base}/checkpoint")
    final = latest_mart(spark, f"{base}/mart", initial)
    out = None
    for t in MART_TABLES:
        part = step_count(final[t], t)
        out = part if out is None else out.unionByName(part)
    return out
