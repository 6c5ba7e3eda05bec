"""The whole batch load of the logistics mart, and the supplier report on its facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.numbers import ratio_rounded
from martflow.operators import batch_ledger, batch_load
from martflow.plans import sql_parts as q
from martflow.plans.kpi import SLA_DAYS
from martflow.session import run_dir
from martflow.sources.tables import read_latest, read_table, write_version

REPORT_COLUMNS = ["nro_pecosa", "codigo_siga", "producto", "fecha_pecosa", "cod_ue", "departamento",
                  "ruc_proveedor", "razon_social", "condicion_frio", "estrategia", "meta",
                  "cantidad_despachada", "lead_time_dias"]


def load_batches(batches: DataFrame, products: DataFrame, locations: DataFrame, strategies: DataFrame,
                 folder: str) -> DataFrame:
    """Stage the batches, store dimensions, quarantine and fact under ``folder``, then empty staging.

    Staging is only emptied once the facts are stored, so a load that stops can start again.
    """
    spark = batches.sparkSession
    write_version(batches, f"{folder}/staging")
    staged = read_latest(spark, f"{folder}/staging")
    members = {}
    for name, dim in batch_load.load_dimensions(staged, products, locations, strategies).items():
        write_version(dim, f"{folder}/{name}")
        members[name] = read_latest(spark, f"{folder}/{name}")
    sound, quarantined = batch_load.split_batches(staged)
    write_version(quarantined, f"{folder}/quarantine")
    write_version(batch_load.fact_with_members(batch_load.merged(sound), members), f"{folder}/fact")
    write_version(staged.limit(0), f"{folder}/staging")
    return read_latest(spark, f"{folder}/fact")


def supplier_fill_rate(facts: DataFrame, exits: DataFrame, sla_days: int = SLA_DAYS) -> DataFrame:
    """Per supplier and month: units, notes, and the share of notes that left in time.

    A note that leaves in several trips has left with the last one.
    """
    group = ["ruc_proveedor", "mes"]
    notes = (facts.withColumn("mes", F.trunc("fecha_pecosa", "month").cast("date")).groupBy(*group, "nro_pecosa")
                  .agg(F.max("razon_social").alias("razon_social"), F.sum("cantidad_despachada").alias("unidades"),
                       F.min("fecha_pecosa").alias("emision")))
    left = (exits.where(F.col("nro_pecosa").isNotNull()).groupBy("nro_pecosa")
                 .agg(F.max("fecha_salida").alias("salida")))
    in_time = F.datediff("salida", "emision") <= sla_days
    return (notes.join(left, "nro_pecosa", "left").groupBy(*group)
                 .agg(F.max("razon_social").alias("razon_social"), F.sum("unidades").alias("unidades"),
                      F.count(F.lit(1)).alias("notas"), F.count_if(in_time).alias("notas_en_plazo"))
                 .select("ruc_proveedor", "razon_social", "mes", "unidades", "notas", "notas_en_plazo",
                         ratio_rounded("notas_en_plazo", "notas", scale=100).alias("pct_en_plazo")))


def load_logistics_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all batches into a new mart; one row per fact."""
    tables = [read_table(spark, data_dir, t) for t in (
        "dispatch_batches", "mart_products", "mart_locations", "mart_strategies")]
    return load_batches(*tables, run_dir(spark, "logistics_mart")).select(*REPORT_COLUMNS)


def load_new_batches(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Load the batches that the fact in ``store`` lacks; one row per batch with what it did."""
    tables = [read_table(spark, data_dir, t) for t in (
        "dispatch_batches", "mart_products", "mart_locations", "mart_strategies")]
    return batch_ledger.load_new_batches(*tables, store or run_dir(spark, "batch_ledger"))


def kpi_supplier_fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each supplier's notes moved a month, and how many left within the service level."""
    return supplier_fill_rate(load_logistics_mart(spark, data_dir), read_table(spark, data_dir, "warehouse_exits"))


# --- reference SQL (DuckDB) -------------------------------------------------------

def _members_sql(code: str, value: str, table: str, member_code: str, member_value: str, id_col: str,
                 order: list[str]) -> str:
    """Code and value of the smallest-id member, or else of the first batch that names the code."""
    by = ", ".join(f"{c} NULLS FIRST" for c in order)
    return f"""
  SELECT {member_code} AS code, {member_value} AS val FROM {table} WHERE {member_code} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY {member_code} ORDER BY {id_col}) = 1
  UNION ALL
  SELECT * FROM (SELECT {code}, {value} FROM dispatch_batches
                 WHERE {code} IS NOT NULL AND {code} NOT IN (SELECT {member_code} FROM {table}
                                                             WHERE {member_code} IS NOT NULL)
                 QUALIFY row_number() OVER (PARTITION BY {code} ORDER BY batch_no, {by}) = 1)"""


LOAD_LOGISTICS_MART_SQL = f"""
WITH complete AS (
  SELECT DISTINCT * FROM dispatch_batches
  WHERE nro_pecosa IS NOT NULL AND codigo_siga IS NOT NULL AND fecha_creacion_registro IS NOT NULL
), sound AS (
  SELECT * FROM complete QUALIFY count(*) OVER (PARTITION BY batch_no, nro_pecosa, codigo_siga) = 1
), f AS (
  SELECT * FROM sound QUALIFY row_number() OVER (PARTITION BY nro_pecosa, codigo_siga ORDER BY batch_no DESC) = 1
), p AS ({_members_sql('codigo_siga', 'descripcion_producto', 'mart_products', 'codigo_siga', 'descripcion',
                       'id_producto', ['codigo_sismed', 'descripcion_producto'])}
), l AS ({_members_sql('cod_ue', 'departamento', 'mart_locations', 'codigo_destino', 'departamento',
                       'id_ubicacion', ['departamento'])}
), s AS (
  SELECT ruc_proveedor AS code, nombre_proveedor AS val FROM dispatch_batches WHERE ruc_proveedor IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ruc_proveedor ORDER BY batch_no, nombre_proveedor NULLS LAST) = 1
)
SELECT nro_pecosa, codigo_siga, p.val AS producto, fecha_pecosa, cod_ue, l.val AS departamento, ruc_proveedor,
       s.val AS razon_social,
       CASE WHEN es_refrigerado = 1 THEN 'REFRIGERADO' ELSE 'CARGA SECA' END AS condicion_frio,
       estrategia, meta, cantidad_despachada,
       CAST(date_diff('day', fecha_creacion_registro, fecha_pecosa) AS INTEGER) AS lead_time_dias
FROM f LEFT JOIN p ON f.codigo_siga = p.code LEFT JOIN l ON f.cod_ue = l.code
       LEFT JOIN s ON f.ruc_proveedor = s.code
"""

KPI_SUPPLIER_FILL_RATE_SQL = f"""
WITH facts AS ({LOAD_LOGISTICS_MART_SQL}),
notes AS (
  SELECT ruc_proveedor, CAST(date_trunc('month', fecha_pecosa) AS DATE) AS mes, nro_pecosa,
         max(razon_social) AS razon_social, sum(cantidad_despachada) AS unidades, min(fecha_pecosa) AS emision
  FROM facts GROUP BY ALL
), left_on AS (SELECT nro_pecosa, max(fecha_salida) AS salida FROM warehouse_exits GROUP BY 1),
g AS (
  SELECT ruc_proveedor, max(razon_social) AS razon_social, mes, CAST(sum(unidades) AS BIGINT) AS unidades,
         count(*) AS notas, count(*) FILTER (WHERE date_diff('day', emision, salida) <= {SLA_DAYS}) AS notas_en_plazo
  FROM notes LEFT JOIN left_on USING (nro_pecosa) GROUP BY ruc_proveedor, mes
)
SELECT *, {q.ratio('notas_en_plazo', 'notas', 100)} AS pct_en_plazo FROM g
"""

_VALUES = ("fecha_pecosa, cod_ue, ruc_proveedor, es_refrigerado IS NOT DISTINCT FROM 1, estrategia, meta, "
           "cantidad_despachada, date_diff('day', fecha_creacion_registro, fecha_pecosa)")

LOAD_NEW_BATCHES_SQL = f"""
WITH rows AS (SELECT DISTINCT * FROM dispatch_batches),
sound AS (
  SELECT * FROM rows WHERE nro_pecosa IS NOT NULL AND codigo_siga IS NOT NULL AND fecha_creacion_registro IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY batch_no, nro_pecosa, codigo_siga) = 1
), outcome AS (
  SELECT batch_no, row_number() OVER w = 1 AS is_new, row({_VALUES}) AS now, lag(row({_VALUES})) OVER w AS before
  FROM sound WINDOW w AS (PARTITION BY nro_pecosa, codigo_siga ORDER BY batch_no)
), done AS (
  SELECT batch_no, count(*) AS sound, count(*) FILTER (WHERE is_new) AS insertados,
         count(*) FILTER (WHERE NOT is_new AND now IS DISTINCT FROM before) AS actualizados FROM outcome GROUP BY 1
), members AS (
  SELECT min(batch_no) AS batch_no FROM rows WHERE codigo_siga NOT IN (SELECT codigo_siga FROM mart_products WHERE codigo_siga IS NOT NULL) GROUP BY codigo_siga
  UNION ALL SELECT min(batch_no) FROM rows WHERE cod_ue NOT IN (SELECT codigo_destino FROM mart_locations WHERE codigo_destino IS NOT NULL) GROUP BY cod_ue
  UNION ALL SELECT min(batch_no) FROM rows WHERE ruc_proveedor IS NOT NULL GROUP BY ruc_proveedor
  UNION ALL SELECT min(batch_no) FROM rows r WHERE estrategia IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM mart_strategies s WHERE s.estrategia = r.estrategia AND s.meta IS NOT DISTINCT FROM r.meta) GROUP BY estrategia, meta
), added AS (SELECT batch_no, count(*) AS n FROM members GROUP BY 1),
given AS (SELECT batch_no, count(*) AS filas FROM dispatch_batches GROUP BY 1),
kept AS (SELECT batch_no, count(*) AS n FROM rows GROUP BY 1)
SELECT g.batch_no, filas, filas - k.n AS repetidas, k.n - coalesce(sound, 0) AS cuarentena,
       coalesce(insertados, 0) AS insertados, coalesce(actualizados, 0) AS actualizados,
       coalesce(sound - insertados - actualizados, 0) AS sin_cambio, coalesce(a.n, 0) AS miembros_nuevos,
       CAST(sum(coalesce(insertados, 0)) OVER (ORDER BY g.batch_no) AS BIGINT) AS hechos
FROM given g JOIN kept k USING (batch_no) LEFT JOIN done USING (batch_no) LEFT JOIN added a USING (batch_no)
"""
