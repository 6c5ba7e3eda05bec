"""The statuses that distribution requests went through, kept as versions.

Rows of one request are cut into slices by their row number, so one request that holds a large
part of the feed is still read by several tasks.  Slices are compared with each other by their
first and last status alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.functions.text import business_key
from martflow.sources.tables import list_versions, write_version

REQUEST_KEY = ["nrocd", "codmef", "codigosiga"]
STATUS = ["situacion", "estadodespacho"]
COLUMNS = ["nro_solicitud", "version", *STATUS, "nropecosa", "fila_desde", "fila_hasta", "filas"]

#: Feed rows that one slice spans.
SLICE = 1_000_000


def versions(rows: DataFrame, slice_rows: int = SLICE) -> DataFrame:
    """One row per request and unbroken run of one status.

    ``rows`` has the request, ``fila``, status and note number, the feed rows it stands for
    (``filas``), and ``version`` where it is a stored version that goes on; null elsewhere.
    """
    rows = rows.withColumn("_slice", F.floor(F.col("fila") / slice_rows)).withColumn("_status", F.struct(*STATUS))
    inside = Window.partitionBy("nro_solicitud", "_slice").orderBy("fila")
    before = F.lag("_status").over(inside)
    changed = (before.isNotNull() & ~before.eqNullSafe(F.col("_status"))).cast("int")
    rows = rows.withColumn("_changed", changed).withColumn("_changes", F.sum("_changed").over(inside))

    across = Window.partitionBy("nro_solicitud").orderBy("_slice")
    slices = rows.groupBy("nro_solicitud", "_slice").agg(
        F.min_by("_status", "fila").alias("_first"), F.max_by("_status", "fila").alias("_last"),
        F.max("_changes").alias("_all"), F.max("version").alias("_stored"))
    last = F.lag("_last").over(across)
    starts = F.coalesce("_stored", (last.isNull() | ~last.eqNullSafe(F.col("_first"))).cast("int"))
    slices = slices.withColumn("_starts", starts).select(
        "nro_solicitud", "_slice", (F.sum(F.col("_starts") + F.col("_all")).over(across) - F.col("_all")).alias("_from"))

    noted = F.when(F.col("nropecosa").isNotNull(), F.col("fila"))
    found = (rows.drop("version").join(slices, ["nro_solicitud", "_slice"])
                 .groupBy("nro_solicitud", (F.col("_from") + F.col("_changes")).cast("int").alias("version"))
                 .agg(*[F.min_by(c, "fila").alias(c) for c in STATUS], F.max_by("nropecosa", noted).alias("nropecosa"),
                      F.min("fila").alias("fila_desde"), F.sum("filas").alias("filas")))
    following = found.select("nro_solicitud", (F.col("version") - 1).alias("version"), F.col("fila_desde").alias("fila_hasta"))
    return found.join(following, ["nro_solicitud", "version"], "left").select(*COLUMNS)


def stored_history(spark: SparkSession, store: str) -> DataFrame | None:
    """All versions in ``store`` as the latest run left them, or None before the first run."""
    runs = list_versions(spark, store)
    if not runs:
        return None
    others = [c for c in COLUMNS if c not in ("nro_solicitud", "version")]
    latest = F.max_by(F.struct(*others), F.col("leido_hasta"))
    return (spark.read.parquet(*runs).groupBy("nro_solicitud", "version").agg(latest.alias("_row"))
                 .select("nro_solicitud", "version", "_row.*").select(*COLUMNS))


def add_to_history(requests: DataFrame, store: str, slice_rows: int = SLICE) -> DataFrame:
    """Add the feed rows past the last one read to the history in ``store``; return all of it.

    Each run writes the versions that it starts, extends or closes, in a folder that counts once
    it is complete.  Rows read before are passed over.
    """
    spark = requests.sparkSession
    runs = list_versions(spark, store)
    read = spark.read.parquet(*runs).agg(F.max("leido_hasta")).first()[0] if runs else None
    rows = requests.select(business_key(*REQUEST_KEY).alias("nro_solicitud"), F.col("fila").cast("long").alias("fila"), *STATUS,
                           "nropecosa", F.lit(1).cast("long").alias("filas"), F.lit(None).cast("int").alias("version"))
    if read is not None:
        rows = rows.where(F.col("fila") > read)
    until = rows.agg(F.max("fila")).first()[0]
    if until is not None:
        if read is not None:
            current = stored_history(spark, store).where("fila_hasta is null").withColumnRenamed("fila_desde", "fila")
            going_on = current.join(rows.select("nro_solicitud").distinct(), "nro_solicitud", "left_semi")
            rows = reduce(DataFrame.unionByName, [rows, going_on.select(*rows.columns)])
        write_version(versions(rows, slice_rows).withColumn("leido_hasta", F.lit(until)), store)
    history = stored_history(spark, store)
    return versions(rows, slice_rows) if history is None else history
