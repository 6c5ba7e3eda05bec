"""The dashboard cube: service-level and risk measures with all subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.dates import days_between, key_to_date
from martflow.plans import sql_parts as q
from martflow.plans.kpi import SLA_DAYS
from martflow.sources.tables import read_table

DIMENSIONS = ["mes", "departamento", "estrategia", "codigo_siga"]


def cube(facts: DataFrame, locations: DataFrame, products: DataFrame, strategies: DataFrame,
         sla_days: int = SLA_DAYS) -> DataFrame:
    """Measures for every subset of month, department, strategy and product.

    Facts are first reduced to one row per note and finest group.  Only those rows are
    repeated for the 16 subsets, and notes are counted from them exactly.
    """
    issue = key_to_date("id_fecha_emision_pecosa")
    days = days_between(key_to_date("id_fecha_salida_almacen"), issue)
    high, medium = (F.col("riesgo_sal") >= F.lit(x).cast("decimal(5,2)") for x in (0.70, 0.40))
    rows = (facts.where(~F.col("anulado") & issue.isNotNull())
                 .join(locations.select("id_ubicacion", "departamento"), "id_ubicacion")
                 .join(products.select("id_producto", "codigo_siga"), "id_producto")
                 .join(strategies.select("id_estrategia", "estrategia"), "id_estrategia")
                 .withColumn("mes", F.trunc(issue, "month")).withColumn("dias", days))
    fine = rows.groupBy(*DIMENSIONS, "nro_pecosa").agg(
        F.count(F.lit(1)).alias("despachos"), F.sum("cantidad_despachada").alias("unidades"),
        F.sum("monto_total").alias("monto_total"), F.count("dias").alias("con_salida"),
        F.count_if(F.col("dias") <= sla_days).alias("dentro_sla"), F.count_if(high).alias("alto"),
        F.count_if(medium & ~high).alias("medio"), F.count_if(~medium).alias("bajo"),
        F.count_if(F.col("riesgo_sal").isNull()).alias("sin_score"))
    total = lambda c: F.sum(c).alias(c)
    subset = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in DIMENSIONS])
    return fine.cube(*DIMENSIONS).agg(
        subset.alias("agrupacion"), total("despachos"), F.count_distinct("nro_pecosa").alias("notas"),
        total("unidades"), F.sum("monto_total").cast("decimal(24,2)").alias("monto_total"),
        *[total(c) for c in ("con_salida", "dentro_sla", "alto", "medio", "bajo", "sin_score")]).select(
        "agrupacion", *DIMENSIONS, "despachos", "notas", "unidades", "monto_total", "con_salida",
        "dentro_sla", "alto", "medio", "bajo", "sin_score")


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """All subtotals that the executive dashboard shows."""
    return cube(*[read_table(spark, data_dir, f"mart_{t}") for t in ("facts", "locations", "products", "strategies")])


# --- reference SQL (DuckDB) -------------------------------------------------------

DASHBOARD_CUBE_SQL = f"""
WITH base AS (
  SELECT CAST(date_trunc('month', {q.key_date('id_fecha_emision_pecosa')}) AS DATE) AS mes, departamento, estrategia,
         codigo_siga, nro_pecosa, cantidad_despachada, monto_total, riesgo_sal,
         date_diff('day', {q.key_date('id_fecha_emision_pecosa')}, {q.key_date('id_fecha_salida_almacen')}) AS dias
  FROM mart_facts JOIN mart_locations USING (id_ubicacion) JOIN mart_products USING (id_producto)
       JOIN mart_strategies USING (id_estrategia)
  WHERE NOT anulado AND {q.key_date('id_fecha_emision_pecosa')} IS NOT NULL
)
SELECT concat_ws(',', {', '.join(f"CASE WHEN grouping({c}) = 0 THEN '{c}' END" for c in DIMENSIONS)}) AS agrupacion,
       mes, departamento, estrategia, codigo_siga, count(*) AS despachos, count(DISTINCT nro_pecosa) AS notas,
       CAST(sum(cantidad_despachada) AS BIGINT) AS unidades, CAST(sum(monto_total) AS DECIMAL(24,2)) AS monto_total,
       count(dias) AS con_salida, count(*) FILTER (WHERE dias <= {SLA_DAYS}) AS dentro_sla,
       count(*) FILTER (WHERE riesgo_sal >= 0.70) AS alto,
       count(*) FILTER (WHERE riesgo_sal >= 0.40 AND riesgo_sal < 0.70) AS medio,
       count(*) FILTER (WHERE riesgo_sal < 0.40) AS bajo, count(*) FILTER (WHERE riesgo_sal IS NULL) AS sin_score
FROM base GROUP BY CUBE (mes, departamento, estrategia, codigo_siga)
"""
