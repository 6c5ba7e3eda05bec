"""Loading extract files into a stored fact, partitioned by issue month.

Every run adds the facts of the files that no earlier run has loaded, in a folder of its own with
one partition per issue month.  Nothing stored before is rewritten, so months that a file does not
touch keep their files.  A run counts once its log, written last, is complete: a run that stops
midway adds nothing to any month, and its files are loaded by the next one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.functions.dates import key_to_date
from martflow.operators.facts import build_dispatch_fact
from martflow.sources.tables import folder_exists, folder_names

LOG = "source_file string, mes date, hechos long, sin_miembro long, monto decimal(26,2), ultimo_id long"


def complete_runs(spark: SparkSession, store: str) -> list[str]:
    return [f"{store}/{n}" for n in sorted(folder_names(spark, store)) if folder_exists(spark, f"{store}/{n}/log/_SUCCESS")]


def load_log(spark: SparkSession, store: str) -> DataFrame:
    """One row per loaded file and issue month, with the file's facts in it."""
    runs = complete_runs(spark, store)
    return spark.read.schema(LOG).parquet(*[f"{r}/log" for r in runs]) if runs else spark.createDataFrame([], LOG)


def stored_facts(spark: SparkSession, store: str) -> DataFrame | None:
    """The fact over all complete runs, with its issue month ``mes``; None when nothing is stored."""
    out = None
    for run in complete_runs(spark, store):
        facts = spark.read.parquet(f"{run}/facts").withColumn("mes", F.col("mes").cast("date"))
        out = facts if out is None else out.unionByName(facts)
    return out


def load_files(lines: DataFrame, products: DataFrame, locations: DataFrame, strategies: DataFrame, store: str) -> DataFrame:
    """Load the extract files that ``store`` lacks; return the log of all with running month totals.

    A repeated (source_file, line_no) gives one fact.  Files count in the order of their names.
    """
    spark = lines.sparkSession
    log = load_log(spark, store)
    waiting = lines.join(log.select("source_file").distinct(), "source_file", "left_anti")
    if not waiting.isEmpty():
        run = f"{store}/{uuid.uuid4().hex}"
        last_id = log.agg(F.max("ultimo_id")).first()[0] or 0
        facts = build_dispatch_fact(waiting.dropDuplicates(["source_file", "line_no"]), products, locations, strategies,
                                    keep_line_id=True, keep=["total"])
        facts = (facts.withColumn("id_hecho", F.col("id_hecho") + last_id)
                      .withColumn("mes", F.trunc(key_to_date("id_fecha_emision_pecosa"), "month")))
        # Rebalancing gives each month few files and splits a month that is too large for one.
        facts.hint("rebalance", "mes").write.partitionBy("mes").parquet(f"{run}/facts")
        missing = (F.col("id_producto") == 0) | (F.col("id_ubicacion") == 0) | (F.col("id_estrategia") == 0)
        (spark.read.schema(facts.schema).parquet(f"{run}/facts").groupBy("source_file", "mes").agg(
            F.count(F.lit(1)).alias("hechos"), F.count_if(missing).alias("sin_miembro"),
            F.sum("total").cast("decimal(26,2)").alias("monto"), F.max("id_hecho").alias("ultimo_id")).write.parquet(f"{run}/log"))
        log = load_log(spark, store)
    until = Window.partitionBy("mes").orderBy("source_file")
    return log.select("source_file", "mes", "hechos", "sin_miembro", F.sum("hechos").over(until).alias("hechos_mes"),
                      F.sum("monto").over(until).cast("decimal(26,2)").alias("monto_mes"))
