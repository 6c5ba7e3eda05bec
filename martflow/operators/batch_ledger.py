"""Loading note batches into a fact that earlier runs have stored, with a log of what each did.

Every run applies the batches that the log lacks and adds one folder to the store: its fact rows,
new members, quarantined rows and, written last, its log.  A run without a complete log never
happened, so a stop loses and repeats nothing.  Stored rows are never rewritten: the fact is the
latest stored row of each key, and only the keys that new batches hold are looked up in it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.functions.codes import cold_chain_label
from martflow.functions.dates import days_between
from martflow.operators.batch_load import FACT_KEY, split_batches
from martflow.sources.tables import folder_exists, folder_names

#: Values of a fact that a later batch can change.
VALUES = ["fecha_pecosa", "cod_ue", "ruc_proveedor", "condicion_frio", "estrategia", "meta", "cantidad_despachada",
          "lead_time_dias"]
MEMBER = ["dimension", "codigo", "detalle"]
INSERTED, CHANGED, SAME = "insertado", "actualizado", "sin_cambio"

COUNTS = ["filas", "repetidas", "cuarentena", "insertados", "actualizados", "sin_cambio", "miembros_nuevos"]
LOG = "carga long, batch_no int, " + ", ".join(f"{c} long" for c in COUNTS)


def stored(spark: SparkSession, store: str, table: str) -> DataFrame | None:
    """``table`` over all complete runs, or None before the first one."""
    runs = [n for n in folder_names(spark, store) if folder_exists(spark, f"{store}/{n}/log/_SUCCESS")]
    return spark.read.parquet(*[f"{store}/{n}/{table}" for n in sorted(runs)]) if runs else None


def current_facts(rows: DataFrame) -> DataFrame:
    """The latest row of each key."""
    others = [c for c in rows.columns if c not in FACT_KEY]
    last = F.max_by(F.struct(*others), F.struct("carga", "batch_no"))
    return rows.where(F.col("estado") != SAME).groupBy(*FACT_KEY).agg(last.alias("_row")).select(*FACT_KEY, "_row.*")


def with_outcome(rows: DataFrame, facts: DataFrame | None) -> DataFrame:
    """What each row does to the fact: insert its key, change it, or leave it as it is (``estado``)."""
    if facts is not None:
        touched = facts.join(rows.select(*FACT_KEY).distinct(), FACT_KEY, "left_semi")
        rows = rows.unionByName(current_facts(touched).drop("estado"))
    values = F.struct(*VALUES)
    before = F.lag(values).over(Window.partitionBy(*FACT_KEY).orderBy("carga", "batch_no"))
    return rows.withColumn("estado", F.when(before.isNull(), INSERTED).when(before.eqNullSafe(values), SAME).otherwise(CHANGED))


def members_of(table: DataFrame, columns: dict[str, tuple[str, str | None]]) -> DataFrame:
    """The members that each row names, by dimension; ``columns`` has their code and detail columns."""
    named = F.explode(F.array(*[
        F.struct(F.lit(name).alias("dimension"), F.col(code).alias("codigo"),
                 (F.col(detail) if detail else F.lit(None).cast("string")).alias("detalle"))
        for name, (code, detail) in columns.items()]))
    kept = [c for c in ("batch_no",) if c in table.columns]
    return table.select(*kept, named.alias("_member")).select(*kept, "_member.*").where("codigo is not null")


def new_members(batches: DataFrame, known: DataFrame) -> DataFrame:
    """Members that no known one equals, with the first batch that names them."""
    named = members_of(batches, {"producto": ("codigo_siga", None), "ubicacion": ("cod_ue", None),
                                 "estrategia": ("estrategia", "meta"), "proveedor": ("ruc_proveedor", None)})
    first = named.groupBy(*MEMBER).agg(F.min("batch_no").alias("batch_no")).alias("new")
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"known.{c}")) for c in MEMBER]
    return first.join(known.alias("known"), same, "left_anti")


def load_new_batches(batches: DataFrame, products: DataFrame, locations: DataFrame, strategies: DataFrame,
                     store: str) -> DataFrame:
    """Apply the batches that ``store`` lacks in the order of their numbers; return the log of all batches.

    ``hechos`` is the number of facts stored after each batch.
    """
    spark = batches.sparkSession
    log = stored(spark, store, "log")
    log = spark.createDataFrame([], LOG) if log is None else log
    waiting = batches.join(log.select("batch_no"), "batch_no", "left_anti")
    if not waiting.isEmpty():
        run, number = f"{store}/{uuid.uuid4().hex}", (log.agg(F.max("carga")).first()[0] or 0) + 1
        sound, quarantined = split_batches(waiting)
        quarantined.write.parquet(f"{run}/quarantine")
        rows = sound.select(F.lit(number).cast("long").alias("carga"), "batch_no", *FACT_KEY, *[
            {"condicion_frio": cold_chain_label("es_refrigerado"),
             "lead_time_dias": days_between("fecha_pecosa", "fecha_creacion_registro")}.get(c, F.col(c)).alias(c)
            for c in VALUES])
        with_outcome(rows, stored(spark, store, "facts")).where(F.col("carga") == number).write.parquet(f"{run}/facts")
        known = (members_of(products, {"producto": ("codigo_siga", None)})
                 .unionByName(members_of(locations, {"ubicacion": ("codigo_destino", None)}))
                 .unionByName(members_of(strategies, {"estrategia": ("estrategia", "meta")})))
        earlier = stored(spark, store, "members")
        new_members(waiting, known if earlier is None else known.unionByName(earlier.select(*MEMBER))).write.parquet(
            f"{run}/members")

        # Each table adds its counts per batch; a batch may be missing from all but the first.
        outcome = lambda name: F.count_if(F.col("estado") == name)
        parts = [waiting.groupBy("batch_no").agg(F.count(F.lit(1)).alias("filas")),
                 spark.read.parquet(f"{run}/quarantine").groupBy("batch_no").agg(F.count(F.lit(1)).alias("cuarentena")),
                 spark.read.parquet(f"{run}/facts").groupBy("batch_no").agg(
                     outcome(INSERTED).alias("insertados"), outcome(CHANGED).alias("actualizados"), outcome(SAME).alias("sin_cambio")),
                 spark.read.parquet(f"{run}/members").groupBy("batch_no").agg(F.count(F.lit(1)).alias("miembros_nuevos"))]
        counts = parts[0]
        for part in parts[1:]:
            counts = counts.join(part, "batch_no", "left")
        distinct = F.col("cuarentena") + F.col("insertados") + F.col("actualizados") + F.col("sin_cambio")
        (counts.na.fill(0).withColumn("repetidas", F.col("filas") - distinct)
               .select(F.lit(number).cast("long").alias("carga"), F.col("batch_no").cast("int").alias("batch_no"), *COUNTS)
               .coalesce(1).write.parquet(f"{run}/log"))
        log = stored(spark, store, "log")
    # One row per batch, so a single task can add them up.
    return log.select("batch_no", *COUNTS, F.sum("insertados").over(Window.orderBy("carga", "batch_no")).alias("hechos"))
