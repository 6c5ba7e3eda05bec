"""The amount audit as a stream over arriving extract lines.

The audit is a per-row filter, so the streaming query is stateless: each
line is judged once when it arrives and flagged lines are appended to a
Parquet report through the file sink, whose metadata log plus the checkpoint
give exactly-once output across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.operators.quality import TOLERANCE, audit_amounts
from martflow.sources.tables import read_table_stream


def run_amount_audit(spark: SparkSession, lines_path: str, report_dir: str, checkpoint_dir: str,
                     tolerance: float = TOLERANCE, max_files_per_trigger: int | None = None) -> None:
    """Audit every line not yet judged and append the flagged ones, then stop."""
    flagged = audit_amounts(read_table_stream(spark, lines_path, max_files_per_trigger),
                            tolerance)
    query = (flagged.writeStream.format("parquet")
                    .option("path", report_dir)
                    .option("checkpointLocation", checkpoint_dir)
                    .outputMode("append")
                    .trigger(availableNow=True)
                    .start())
    query.awaitTermination()


def audit_report(spark: SparkSession, report_dir: str) -> DataFrame:
    return spark.read.parquet(report_dir)
