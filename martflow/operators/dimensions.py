"""Dimension lookups, insert-if-absent loads, surrogate keys and the calendar.

Dimensions are small next to the fact, so their joins are left to Spark's
size-checked broadcast (``spark.sql.autoBroadcastJoinThreshold`` and AQE);
when a dimension grows beyond the threshold the planner falls back to a
shuffle join on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.codes import UNSPECIFIED, cold_chain_label
from martflow.functions.dates import date_key, month_name_padded, parse_dmy_or_iso
from martflow.functions.numbers import decimal_or_null
from martflow.operators.numbering import number_rows
from martflow.schema import COORDINATE_TYPE, DATE_COLUMNS


def lookup_min_id(df: DataFrame, dim: DataFrame, left_key: str | Column, dim_key: str,
                  id_col: str, out: str, default: int = 0) -> DataFrame:
    """Keep every row of ``df`` and add the smallest dimension id whose key equals it.

    Exact comparison; a null key or a miss gives ``default``.  The dimension
    is first reduced to one row per key, so duplicate members never fan out.
    """
    reduced = (dim.where(F.col(dim_key).isNotNull())
                  .groupBy(F.col(dim_key).alias("_lk"))
                  .agg(F.min(id_col).alias("_lid")))
    left = df.withColumn("_lk", left_key if isinstance(left_key, Column) else F.col(left_key))
    return (left.join(reduced, "_lk", "left")
                .withColumn(out, F.coalesce(F.col("_lid"), F.lit(default)).cast("long"))
                .drop("_lk", "_lid"))


def next_id(dim: DataFrame, id_col: str) -> int:
    """1 + the largest existing id (1 for an empty dimension)."""
    top = dim.agg(F.max(id_col)).first()[0]
    return 1 if top is None else int(top) + 1


def insert_new_members(dim: DataFrame, candidates: DataFrame, key: list[str], id_col: str,
                       null_safe: bool = False) -> DataFrame:
    """All members of ``dim`` unchanged plus one new member per natural key it lacks.

    ``candidates`` already holds one row per natural key, with the member
    columns.  New ids are max(id) + 1, + 2, ... in ascending key order
    (nulls first); existing ids never change.
    """
    if null_safe:
        cond = None
        for k in key:
            c = candidates[k].eqNullSafe(dim[k])
            cond = c if cond is None else cond & c
        fresh = candidates.join(dim.select(*key), cond, "left_anti")
    else:
        fresh = candidates.join(dim.select(*key), key, "left_anti")
    numbered = number_rows(fresh, [F.col(k).asc_nulls_first() for k in key], out=id_col,
                           start=next_id(dim, id_col))
    return dim.unionByName(numbered.select(*dim.columns))


def load_dim_product(dim: DataFrame, batches: DataFrame) -> DataFrame:
    """Add one product per new SIGA code, described by its smallest (SISMED, description)."""
    cand = (batches.where(F.col("codigo_siga").isNotNull())
                   .groupBy("codigo_siga")
                   .agg(F.min(F.struct("codigo_sismed", "descripcion_producto")).alias("m"))
                   .select("codigo_siga", F.col("m.codigo_sismed").alias("codigo_sismed"),
                           F.col("m.descripcion_producto").alias("descripcion")))
    return insert_new_members(dim, cand, ["codigo_siga"], "id_producto")


def load_dim_location(dim: DataFrame, batches: DataFrame) -> DataFrame:
    """Add one location per new destination code, from its smallest geography tuple."""
    geo = ["departamento", "provincia", "distrito", "coordenada_norte", "coordenada_este"]
    cand = (batches.where(F.col("cod_ue").isNotNull())
                   .groupBy("cod_ue").agg(F.min(F.struct(*geo)).alias("m"))
                   .select(F.col("cod_ue").alias("codigo_destino"),
                           F.lit(None).cast("string").alias("disa_diresa"),
                           F.lit(None).cast("string").alias("punto_destino"),
                           F.col("m.departamento").alias("departamento"),
                           F.col("m.provincia").alias("provincia"),
                           F.col("m.distrito").alias("distrito"),
                           decimal_or_null("m.coordenada_norte", 12, 8, comma=True).alias("latitud"),
                           decimal_or_null("m.coordenada_este", 12, 8, comma=True).alias("longitud")))
    return insert_new_members(dim, cand, ["codigo_destino"], "id_ubicacion")


def load_dim_strategy(dim: DataFrame, batches: DataFrame) -> DataFrame:
    """Add each new (strategy, goal) pair; a null goal equals a null goal."""
    cand = (batches.where(F.col("estrategia").isNotNull())
                   .select("estrategia", "meta").distinct())
    return insert_new_members(dim, cand, ["estrategia", "meta"], "id_estrategia", null_safe=True)


def load_dim_supplier(batches: DataFrame) -> DataFrame:
    """Supplier dimension: member 0 'NO ESPECIFICADO', then one member per tax id."""
    spark = batches.sparkSession
    members = (batches.where(F.col("ruc_proveedor").isNotNull())
                      .groupBy("ruc_proveedor")
                      .agg(F.min("nombre_proveedor").alias("razon_social")))
    numbered = number_rows(members, ["ruc_proveedor"], out="id_proveedor", start=1)
    unknown = spark.createDataFrame([(0, None, UNSPECIFIED)],
                                    "id_proveedor bigint, ruc_proveedor string, razon_social string")
    return unknown.unionByName(numbered.select("id_proveedor", "ruc_proveedor", "razon_social"))


def load_dim_warehouse(batches: DataFrame) -> DataFrame:
    """Warehouse dimension: one member per cold-chain label present, ids in label order."""
    labels = batches.select(cold_chain_label("es_refrigerado").alias("condicion_frio")).distinct()
    return number_rows(labels, ["condicion_frio"], out="id_almacen").select(
        "id_almacen", "condicion_frio")


def load_dim_date(batches: DataFrame) -> DataFrame:
    """The batch loader's date dimension: each distinct note date, its year and padded month."""
    return (batches.where(F.col("fecha_pecosa").isNotNull())
                   .select(F.col("fecha_pecosa").alias("fecha")).distinct()
                   .select("fecha", F.year("fecha").alias("anio"),
                           month_name_padded("fecha").alias("mes")))


def distinct_members(df: DataFrame, cols: list[str]) -> DataFrame:
    """SELECT DISTINCT over a whole attribute tuple; nulls compare equal."""
    return df.select(*cols).distinct()


def calendar_between(first: Column, last: Column, source: DataFrame) -> DataFrame:
    """One row per day from ``first`` to ``last`` (aggregates over ``source``)."""
    bounds = source.agg(first.alias("lo"), last.alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("fecha"))
    return days.select(
        date_key("fecha").alias("id_tiempo"), "fecha",
        F.year("fecha").alias("anio"), F.month("fecha").alias("mes_num"),
        F.date_format("fecha", "MMMM").alias("mes_nombre"),
        F.quarter("fecha").alias("trimestre"),
        F.date_format("fecha", "EEEE").alias("dia_semana"))


def build_calendar(lines: DataFrame, date_cols: list[str] | None = None) -> DataFrame:
    """Dense calendar covering every real date in the extract's date columns, expiry included.

    The bounds come from one partial/final aggregate; no row is shuffled.
    """
    cols = date_cols or DATE_COLUMNS
    parsed = [parse_dmy_or_iso(c) for c in cols]
    lo = F.min(F.least(*parsed))
    hi = F.max(F.greatest(*parsed))
    return calendar_between(lo, hi, lines)
