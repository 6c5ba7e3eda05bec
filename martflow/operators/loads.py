"""Fact loads from the two staging feeds: note batches and distribution requests.

A sequence of row-by-row upserts where every listed column is overwritten is
the same as keeping, per key, the latest row.  That is one aggregate
(``max_by`` over the load order) with partial aggregation, so a key repeated
many times never lands whole in one task and no per-row merge is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.codes import PENDING_NOTE, cold_chain_label, warehouse_id
from martflow.functions.dates import date_key, days_between, parse_dmy
from martflow.functions.numbers import strict_integer
from martflow.functions.text import business_key
from martflow.operators.dimensions import lookup_min_id

BATCH_FACT_KEY = ["nro_pecosa", "codigo_siga"]
BATCH_FACT_COLUMNS = ["nro_pecosa", "codigo_siga", "fecha_pecosa", "cod_ue", "ruc_proveedor",
                      "condicion_frio", "estrategia", "meta", "cantidad_despachada",
                      "lead_time_dias"]


def batch_fact_rows(batches: DataFrame) -> DataFrame:
    """Loadable batch rows (SIGA code present) with the derived fact columns."""
    return (batches.where(F.col("codigo_siga").isNotNull())
                   .select("batch_no", "nro_pecosa", "codigo_siga", "fecha_pecosa", "cod_ue",
                           "ruc_proveedor",
                           cold_chain_label("es_refrigerado").alias("condicion_frio"),
                           "estrategia", "meta", "cantidad_despachada",
                           days_between("fecha_pecosa", "fecha_creacion_registro")
                           .alias("lead_time_dias")))


def rejected_batches(rows: DataFrame) -> DataFrame:
    """Batches that hold a non-null key twice, with how many keys repeat in each."""
    return (rows.where(F.col("nro_pecosa").isNotNull())
                .groupBy("batch_no", *BATCH_FACT_KEY).count()
                .where(F.col("count") > 1)
                .groupBy("batch_no").agg(F.count(F.lit(1)).alias("claves_repetidas"))
                .withColumn("motivo", F.lit("clave repetida en el lote")))


def upsert_dispatch_facts(batches: DataFrame, fact: DataFrame | None = None) -> DataFrame:
    """Merge note batches into the logistics fact keyed by (note, SIGA code).

    Batches apply in batch_no order after any rows already in ``fact``.  A
    batch holding a non-null key twice is rejected whole; a null note never
    conflicts and is always inserted.  On conflict the new row overwrites the
    date, destination, supplier, cold chain, strategy, goal, quantity and
    lead time, nulls included.
    """
    rows = batch_fact_rows(batches)
    accepted = rows.join(rejected_batches(rows).select("batch_no"), "batch_no", "left_anti")
    if fact is not None:
        # Existing rows rank before every batch.
        accepted = fact.select(*BATCH_FACT_COLUMNS).withColumn(
            "batch_no", F.lit(-(2 ** 31))).unionByName(accepted)
    keyed = accepted.where(F.col("nro_pecosa").isNotNull())
    latest = (keyed.groupBy(*BATCH_FACT_KEY)
                   .agg(F.max_by(F.struct(*[c for c in BATCH_FACT_COLUMNS
                                            if c not in BATCH_FACT_KEY]), F.col("batch_no"))
                        .alias("_r"))
                   .select(*BATCH_FACT_KEY, "_r.*"))
    unkeyed = accepted.where(F.col("nro_pecosa").isNull()).select(*BATCH_FACT_COLUMNS)
    return latest.select(*BATCH_FACT_COLUMNS).unionByName(unkeyed)


def request_key(requests: DataFrame) -> DataFrame:
    """Request number: order, destination and SIGA code joined by '_', null parts as ''."""
    return requests.select(F.col("fila").cast("long").alias("fila"),
                           business_key("nrocd", "codmef", "codigosiga").alias("nro_solicitud"))


def strict_request_integers(requests: DataFrame) -> DataFrame:
    """Quantity and order number as 64-bit integers; any bad value fails the job."""
    return requests.select(F.col("fila").cast("long").alias("fila"),
                           strict_integer("cantidad", "cantidad").alias("cantidad"),
                           strict_integer("nrocd", "nrocd").alias("nrocd"))


def lookup_request_ids(requests: DataFrame, locations: DataFrame, products: DataFrame,
                       strategies: DataFrame) -> DataFrame:
    """Location, product, strategy and date ids of each request; 0 on a miss."""
    df = lookup_min_id(requests, locations, "codmef", "codigo_destino", "id_ubicacion",
                       "id_ubicacion")
    df = lookup_min_id(df, products, "codigosiga", "codigo_siga", "id_producto", "id_producto")
    df = lookup_min_id(df, strategies, "estrategia", "estrategia", "id_estrategia",
                       "id_estrategia")
    return df.withColumn("id_tiempo",
                         F.coalesce(date_key(parse_dmy("fechacreacion")), F.lit(0)))


def request_fact_rows(requests: DataFrame, locations: DataFrame, products: DataFrame,
                      strategies: DataFrame) -> DataFrame:
    """The latest row of each request number, with ids, defaults and the warehouse."""
    keyed = requests.withColumn("nro_solicitud", business_key("nrocd", "codmef", "codigosiga"))
    # The strict cast runs on every row, so a bad quantity anywhere fails the load.
    keyed = keyed.withColumn("_cantidad", strict_integer("cantidad", "cantidad", "int"))
    latest = (keyed.groupBy("nro_solicitud")
                   .agg(F.max_by(F.struct(*[c for c in keyed.columns if c != "nro_solicitud"]),
                                 F.col("fila")).alias("_r"))
                   .select("nro_solicitud", "_r.*"))
    ids = lookup_request_ids(latest, locations, products, strategies)
    return ids.select(
        "nro_solicitud",
        F.coalesce(F.col("nropecosa"), F.lit(PENDING_NOTE)).alias("nro_pecosa"),
        F.col("id_tiempo").cast("int").alias("id_tiempo"),
        "id_producto", "id_ubicacion",
        F.lit(0).cast("long").alias("id_proveedor"),
        warehouse_id("refrigerado").alias("id_almacen"),
        "id_estrategia",
        F.coalesce(F.col("_cantidad"), F.lit(0)).alias("cantidad_despachada"),
        days_between(parse_dmy("fechapecosa"), parse_dmy("fechacreacion")).alias("lead_time_dias"))


REQUEST_FACT_UPDATE_COLUMNS = ["nro_pecosa", "id_tiempo", "id_producto", "id_ubicacion",
                               "id_proveedor", "id_almacen", "id_estrategia",
                               "cantidad_despachada", "lead_time_dias"]


def merge_request_facts(fact: DataFrame, rows: DataFrame) -> DataFrame:
    """Insert new request numbers and overwrite the columns of existing ones.

    A full outer join on the key; replaying the same rows changes nothing.
    """
    new = rows.select("nro_solicitud", F.lit(True).alias("_new"),
                      *[F.col(c).alias(f"_n_{c}") for c in REQUEST_FACT_UPDATE_COLUMNS])
    j = fact.join(new, "nro_solicitud", "full_outer")
    return j.select("nro_solicitud", *[
        F.when(F.col("_new"), F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c)
        for c in REQUEST_FACT_UPDATE_COLUMNS])


def resolve_fact_keys(batches: DataFrame, dates: DataFrame, products: DataFrame,
                      locations: DataFrame, suppliers: DataFrame, warehouses: DataFrame,
                      strategies: DataFrame) -> DataFrame:
    """A batch's six dimension keys by plain left joins.

    Misses stay null and duplicate members fan out, as the loader's SQL does;
    the strategy joins on (strategy, goal), so a null goal never matches.
    """
    label: Column = cold_chain_label("es_refrigerado")
    b = batches.withColumn("_label", label)
    d = dates.select(F.col("fecha").alias("_fecha"), date_key("fecha").alias("id_tiempo"))
    p = products.select(F.col("codigo_siga").alias("_siga"), "id_producto")
    loc = locations.select(F.col("codigo_destino").alias("_ue"), "id_ubicacion")
    s = suppliers.select(F.col("ruc_proveedor").alias("_ruc"), "id_proveedor")
    w = warehouses.select(F.col("condicion_frio").alias("_frio"), "id_almacen")
    e = strategies.select(F.col("estrategia").alias("_est"), F.col("meta").alias("_meta"),
                          "id_estrategia")
    out = (b.join(d, b["fecha_pecosa"] == d["_fecha"], "left")
            .join(p, b["codigo_siga"] == p["_siga"], "left")
            .join(loc, b["cod_ue"] == loc["_ue"], "left")
            .join(s, b["ruc_proveedor"] == s["_ruc"], "left")
            .join(w, b["_label"] == w["_frio"], "left")
            .join(e, (b["estrategia"] == e["_est"]) & (b["meta"] == e["_meta"]), "left"))
    return out.select("batch_no", "nro_pecosa", "codigo_siga", "id_tiempo", "id_producto",
                      "id_ubicacion", "id_proveedor", "id_almacen", "id_estrategia",
                      "cantidad_despachada",
                      days_between("fecha_pecosa", "fecha_creacion_registro")
                      .alias("lead_time_dias"))
