"""Publishing landing drops: one cleaned file per accepted drop, and then the drop's archive.

The cleaned files are first written under the run's own folder.  Each is then renamed to its
final name in one step, so a file of that name is always complete.  Only after that do the drops
enter the archive, in one write that counts once it is whole.  A run that stops anywhere leaves
the drops that are not archived to the next run, which keeps the files it finds published.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators import cleaning
from martflow.schema import RAW_COLUMNS
from martflow.session import run_dir
from martflow.sources.tables import file_names, folder_exists, folder_names, rename_new

REPORT = ["file_name", "resultado", "archivo_limpio", "registros", "filas", "largos", "vacios"]
BOM = "﻿"


def csv_cell(c: Column) -> Column:
    """A ';' CSV field, quoted only where needed; null is empty and an empty text is quoted."""
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(c.isNull(), "").when((c == "") | c.rlike('[;"\r\n]'), quoted).otherwise(c)


def marked_records(landing: DataFrame) -> DataFrame:
    """Each record with its file's outcome, its kind and its line in the cleaned file."""
    width = F.col("width")
    padded = lambda fields: F.slice(F.concat(fields, F.array_repeat(F.lit(None).cast("string"), width)), 1, width)
    line = lambda fields: F.array_join(F.transform(padded(fields), csv_cell), ";")
    cells = F.transform("fields", cleaning.clean_cell)
    kind = (F.when(F.col("record_no") == 0, "header").when(F.size("fields") > width, "long")
             .when(cleaning.has_content(F.col("cells"), len(RAW_COLUMNS)), "row").otherwise("empty"))
    return cleaning.policy_files(landing).withColumn("cells", cells).withColumn("kind", kind).select(
        "file_name", "record_no", "outcome", "kind",
        F.when(F.col("kind") == "header", F.concat(F.lit(BOM), line(F.col("fields")))).otherwise(line(F.col("cells"))).alias("line"))


def report_of(records: DataFrame) -> DataFrame:
    """What each file held, what was kept of it and what was dropped."""
    failed = F.col("resultado") == "failed"
    of_kind = lambda kind: F.count_if(F.col("kind") == kind)
    return (records.groupBy("file_name").agg(
                F.first("outcome").alias("resultado"), F.count_if(F.col("kind") != "header").alias("registros"),
                of_kind("row").alias("rows"), of_kind("long").alias("largos"), of_kind("empty").alias("empty"))
            .withColumn("archivo_limpio", F.when(~failed, F.concat(F.lit("CLEAN_"), "file_name")))
            .withColumn("filas", F.when(failed, F.lit(0)).otherwise(F.col("rows")).cast("long"))
            .withColumn("vacios", F.when(failed, F.lit(0)).otherwise(F.col("empty")).cast("long")).select(*REPORT))


def archived(spark: SparkSession, folder: str) -> DataFrame | None:
    """The archived drops with their reports, or None; unfinished writes are passed over."""
    done = [f"{folder}/archive/{n}" for n in folder_names(spark, f"{folder}/archive")
            if folder_exists(spark, f"{folder}/archive/{n}/_SUCCESS")]
    return spark.read.parquet(*done).dropDuplicates(["file_name"]) if done else None


def publish(landing: DataFrame, folder: str) -> DataFrame:
    """Publish and archive the drops that ``folder`` has not archived yet.

    Cleaned files go to ``clean/``, drops to ``archive/``.  Failed drops stay where they are and are
    tried again by the next run; their over-long records are listed under ``rejected/``.  Returns
    one row per drop.
    """
    spark = landing.sparkSession
    before = archived(spark, folder)
    waiting = landing if before is None else landing.join(before, "file_name", "left_anti")
    work, run = run_dir(spark, "publishing"), uuid.uuid4().hex
    marked_records(waiting).write.parquet(f"{work}/records")
    records = spark.read.parquet(f"{work}/records")
    report_of(records).write.parquet(f"{work}/report")
    report = spark.read.parquet(f"{work}/report")
    kept = records.where((F.col("outcome") != "failed") & F.col("kind").isin("header", "row"))
    (kept.withColumn("drop", F.sha1("file_name")).repartition("drop").sortWithinPartitions("drop", "record_no")
         .select("drop", "line").write.partitionBy("drop").text(f"{work}/lines"))
    for row in report.where("archivo_limpio is not null").select("archivo_limpio", F.sha1("file_name").alias("drop")).toLocalIterator():
        own = f"{work}/lines/drop={row.drop}"
        rename_new(spark, f"{own}/{file_names(spark, own)[0]}", f"{folder}/clean/{row.archivo_limpio}")
    cleaning.rejected_records(cleaning.policy_files(waiting)).where("outcome = 'failed'").write.parquet(f"{folder}/rejected/{run}")
    (waiting.join(report.where("archivo_limpio is not null"), "file_name")
            .write.parquet(f"{folder}/archive/{run}"))
    if before is None:
        return report
    return report.unionByName(before.join(landing, "file_name", "left_semi").select(*REPORT))
