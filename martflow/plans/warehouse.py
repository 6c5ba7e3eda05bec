"""Warehouse jobs: staging, the calendar, the dispatch fact, dimension loads and
fact upserts, each over a folder of tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.codes import cold_chain_label, risk_band, warehouse_id
from martflow.functions.text import business_key
from martflow.operators import dimensions as dims
from martflow.operators import facts, loads, monthly_loads, staging
from martflow.plans import sql_parts as q
from martflow.schema import DATE_COLUMNS, FACT_DATE_KEYS, STAGED_COLUMNS, TEXT_DEFAULTS
from martflow.session import run_dir
from martflow.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# --- staging ----------------------------------------------------------------------

def stage_dispatch_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_dispatch_extract(read_table(spark, data_dir, "dispatch_lines"))


def stage_facility_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_facility_master(_t(spark, data_dir, "facility_master"))


def parse_dispatch_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.parse_dispatch_dates(read_table(spark, data_dir, "dispatch_lines"))


def coerce_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.coerce_amounts(read_table(spark, data_dir, "dispatch_lines"))


# --- calendar and fact ------------------------------------------------------------

def build_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.build_calendar(read_table(spark, data_dir, "dispatch_lines"))


def build_dispatch_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.build_dispatch_fact(read_table(spark, data_dir, "dispatch_lines"),
                                     _t(spark, data_dir, "mart_products"),
                                     _t(spark, data_dir, "mart_locations"),
                                     _t(spark, data_dir, "mart_strategies"))


def load_extracts_by_month(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Load the extract files that ``store`` lacks into the fact kept there by issue month."""
    return monthly_loads.load_files(read_table(spark, data_dir, "dispatch_lines"), _t(spark, data_dir, "mart_products"),
                                    _t(spark, data_dir, "mart_locations"), _t(spark, data_dir, "mart_strategies"),
                                    store or run_dir(spark, "fact_by_month"))


def role_playing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.role_playing_dates(_t(spark, data_dir, "mart_facts"))


def lead_time_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.lead_time_days(_t(spark, data_dir, "mart_facts"))


def risk_band_of_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.banded_scores(_t(spark, data_dir, "mart_facts"))


def star_join_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.star_join(_t(spark, data_dir, "mart_facts"), _t(spark, data_dir, "mart_locations"),
                           _t(spark, data_dir, "mart_products"),
                           _t(spark, data_dir, "mart_strategies"))


def assign_line_merge_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = staging.stage_dispatch_extract(read_table(spark, data_dir, "dispatch_lines"))
    return facts.line_merge_keys(staged)


# --- dimension loads --------------------------------------------------------------

def load_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.load_dim_product(_t(spark, data_dir, "mart_products"),
                                 _t(spark, data_dir, "dispatch_batches"))


def load_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.load_dim_location(_t(spark, data_dir, "mart_locations"),
                                  _t(spark, data_dir, "dispatch_batches"))


def load_dim_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.load_dim_strategy(_t(spark, data_dir, "mart_strategies"),
                                  _t(spark, data_dir, "dispatch_batches"))


def load_dim_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.load_dim_supplier(_t(spark, data_dir, "dispatch_batches"))


def load_dim_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.load_dim_warehouse(_t(spark, data_dir, "dispatch_batches"))


def load_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.load_dim_date(_t(spark, data_dir, "dispatch_batches"))


def distinct_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.distinct_members(_t(spark, data_dir, "dispatch_batches"),
                                 ["codigo_siga", "codigo_sismed", "descripcion_producto"])


def mart_dimensions(batches: DataFrame, products: DataFrame, locations: DataFrame,
                    strategies: DataFrame) -> dict[str, DataFrame]:
    """All six dimensions after loading one staging batch."""
    return {
        "dim_tiempo": dims.load_dim_date(batches),
        "dim_producto": dims.load_dim_product(products, batches),
        "dim_ubicacion": dims.load_dim_location(locations, batches),
        "dim_proveedor": dims.load_dim_supplier(batches),
        "dim_almacen": dims.load_dim_warehouse(batches),
        "dim_estrategia": dims.load_dim_strategy(strategies, batches),
    }


def load_mart_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members before and after loading the staged batches, per dimension."""
    batches = _t(spark, data_dir, "dispatch_batches")
    products = _t(spark, data_dir, "mart_products")
    locations = _t(spark, data_dir, "mart_locations")
    strategies = _t(spark, data_dir, "mart_strategies")
    loaded = mart_dimensions(batches, products, locations, strategies)
    before = {"dim_producto": products, "dim_ubicacion": locations, "dim_estrategia": strategies}
    counts = None
    for name, df in loaded.items():
        parts = [df.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("dimension"), F.lit(False).alias("previo"), "n")]
        if name in before:
            parts.append(before[name].agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(name).alias("dimension"), F.lit(True).alias("previo"), "n"))
        for p in parts:
            counts = p if counts is None else counts.unionByName(p)
    g = counts.groupBy("dimension").agg(
        F.sum(F.when(F.col("previo"), F.col("n")).otherwise(0)).alias("miembros_previos"),
        F.sum(F.when(~F.col("previo"), F.col("n")).otherwise(0)).alias("miembros"))
    return g.select("dimension", "miembros_previos",
                    (F.col("miembros") - F.col("miembros_previos")).alias("miembros_nuevos"),
                    "miembros")


def resolve_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    batches = _t(spark, data_dir, "dispatch_batches")
    d = mart_dimensions(batches, _t(spark, data_dir, "mart_products"),
                        _t(spark, data_dir, "mart_locations"),
                        _t(spark, data_dir, "mart_strategies"))
    return loads.resolve_fact_keys(batches, d["dim_tiempo"], d["dim_producto"],
                                   d["dim_ubicacion"], d["dim_proveedor"], d["dim_almacen"],
                                   d["dim_estrategia"])


# --- request feed -----------------------------------------------------------------

def request_business_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.request_key(_t(spark, data_dir, "order_requests"))


def cold_chain_warehouse_id(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _t(spark, data_dir, "order_requests")
    return r.select(F.col("fila").cast("long").alias("fila"), "refrigerado",
                    warehouse_id("refrigerado").alias("id_almacen"))


def cold_chain_label_of_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _t(spark, data_dir, "dispatch_batches")
    return b.select("batch_no", "nro_pecosa", "codigo_siga", "es_refrigerado",
                    cold_chain_label("es_refrigerado").alias("condicion_frio"))


def cast_strict_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.strict_request_integers(_t(spark, data_dir, "order_requests"))


def lookup_dimension_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _t(spark, data_dir, "order_requests")
    out = loads.lookup_request_ids(r, _t(spark, data_dir, "mart_locations"),
                                   _t(spark, data_dir, "mart_products"),
                                   _t(spark, data_dir, "mart_strategies"))
    return out.select(F.col("fila").cast("long").alias("fila"), "id_ubicacion", "id_producto",
                      "id_estrategia", F.col("id_tiempo").cast("int").alias("id_tiempo"))


def upsert_facts_by_request(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.request_fact_rows(_t(spark, data_dir, "order_requests"),
                                   _t(spark, data_dir, "mart_locations"),
                                   _t(spark, data_dir, "mart_products"),
                                   _t(spark, data_dir, "mart_strategies"))


def rejected_dispatch_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged batches rejected whole because they hold a non-null key twice."""
    return loads.rejected_batches(loads.batch_fact_rows(_t(spark, data_dir, "dispatch_batches")))


def upsert_dispatch_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.upsert_dispatch_facts(_t(spark, data_dir, "dispatch_batches"))


# --- reference SQL (DuckDB) -------------------------------------------------------

def _staged_select() -> str:
    cols = ["source_file", "line_no"]
    for c in STAGED_COLUMNS:
        v = q.clean_text(c)
        if c in TEXT_DEFAULTS:
            v = f"coalesce({v}, '{TEXT_DEFAULTS[c]}')"
        if c in DATE_COLUMNS:
            v = f"strftime({q.dmy_or_iso(v)}, '%Y-%m-%d')"
        elif c == "anulados":
            u = f"upper({q.strip(v)})"
            v = f"CASE WHEN {u} = 'NO' THEN false WHEN {u} = 'SI' THEN true END"
        elif c == "cantidades":
            v = q.int_or_null(v)
        elif c == "precio_unitario":
            v = q.decimal_or_null(v, 14, 6)
        elif c == "total":
            v = q.decimal_or_null(v, 16, 2)
        cols.append(f"{v} AS {c}")
    return ",\n       ".join(cols)


STAGE_DISPATCH_EXTRACT_SQL = f"SELECT {_staged_select()}\nFROM dispatch_lines"

STAGE_FACILITY_MASTER_SQL = f"""
SELECT CAST(fila AS INTEGER) AS fila, cod_ue, nombre,
       upper({q.strip('departamento')}) AS departamento,
       upper({q.strip('provincia')}) AS provincia,
       upper({q.strip('distrito')}) AS distrito,
       {q.double_or_null('norte', comma=True)} AS latitud,
       {q.double_or_null('este', comma=True)} AS longitud
FROM facility_master
"""

_MISSING_DATE = q.quoted_list(staging.MISSING_DATE_TOKENS)


def _parse_dates_select() -> str:
    parts = ["source_file", "line_no"]
    rej = []
    for c in DATE_COLUMNS:
        parts.append(f"{q.dmy(c)} AS {c}")
        rej.append(f"(NOT ({q.is_blank(c)} OR {q.strip(c)} IN ({_MISSING_DATE})) "
                   f"AND {q.dmy(c)} IS NULL)")
    parts.append("coalesce(" + " OR ".join(rej) + ", false) AS rechazada")
    return ",\n       ".join(parts)


PARSE_DISPATCH_DATES_SQL = f"SELECT {_parse_dates_select()}\nFROM dispatch_lines"

COERCE_AMOUNTS_SQL = f"""
SELECT source_file, line_no, {q.lenient_double('cantidades')} AS cantidad,
       {q.lenient_double('precio_unitario')} AS precio, {q.lenient_double('total')} AS total
FROM dispatch_lines
"""

_ALL_DATES = ", ".join(q.dmy_or_iso(c) for c in DATE_COLUMNS)

BUILD_CALENDAR_SQL = f"""
WITH b AS (
  SELECT min(least({_ALL_DATES})) AS lo, max(greatest({_ALL_DATES})) AS hi FROM dispatch_lines
), d AS (
  SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS fecha
  FROM b WHERE lo IS NOT NULL
)
SELECT {q.date_key('fecha')} AS id_tiempo, fecha, CAST(year(fecha) AS INTEGER) AS anio,
       CAST(month(fecha) AS INTEGER) AS mes_num, strftime(fecha, '%B') AS mes_nombre,
       CAST(quarter(fecha) AS INTEGER) AS trimestre, strftime(fecha, '%A') AS dia_semana
FROM d
"""

ROLE_PLAYING_DATES_SQL = "SELECT id_hecho, " + ", ".join(
    f"{q.key_date(k)} AS {role}" for role, k in FACT_DATE_KEYS.items()) + " FROM mart_facts"

LEAD_TIME_DAYS_SQL = f"""
SELECT id_hecho, CAST(date_diff('day', {q.key_date('id_fecha_emision_pecosa')},
                                {q.key_date('id_fecha_salida_almacen')}) AS INTEGER)
       AS dias_emision_salida
FROM mart_facts
"""

RISK_BAND_SQL = """
SELECT id_hecho, riesgo_sal,
       CASE WHEN riesgo_sal >= 0.70 THEN 'ALTO RIESGO'
            WHEN riesgo_sal >= 0.40 THEN 'RIESGO MEDIO' ELSE 'BAJO RIESGO' END
       AS categoria_riesgo_sla
FROM mart_facts
"""

STAR_JOIN_FACTS_SQL = """
SELECT f.id_hecho, l.codigo_destino, l.punto_destino, l.departamento,
       p.codigo_siga, p.descripcion, s.estrategia, s.meta
FROM mart_facts f
JOIN mart_locations l ON f.id_ubicacion = l.id_ubicacion
JOIN mart_products p ON f.id_producto = p.id_producto
JOIN mart_strategies s ON f.id_estrategia = s.id_estrategia
"""

LOAD_DIM_DATE_SQL = """
SELECT fecha, CAST(year(fecha) AS INTEGER) AS anio, rpad(strftime(fecha, '%B'), 9, ' ') AS mes
FROM (SELECT DISTINCT fecha_pecosa AS fecha FROM dispatch_batches WHERE fecha_pecosa IS NOT NULL)
"""

LOAD_DIM_SUPPLIER_SQL = """
SELECT CAST(0 AS BIGINT) AS id_proveedor, CAST(NULL AS VARCHAR) AS ruc_proveedor,
       'NO ESPECIFICADO' AS razon_social
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY ruc_proveedor) AS BIGINT), ruc_proveedor, razon_social
FROM (SELECT ruc_proveedor, min(nombre_proveedor) AS razon_social FROM dispatch_batches
      WHERE ruc_proveedor IS NOT NULL GROUP BY ruc_proveedor)
"""

LOAD_DIM_WAREHOUSE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY condicion_frio) AS BIGINT) AS id_almacen, condicion_frio
FROM (SELECT DISTINCT CASE WHEN es_refrigerado = 1 THEN 'REFRIGERADO' ELSE 'CARGA SECA' END
      AS condicion_frio FROM dispatch_batches)
"""

DISTINCT_DIMENSION_MEMBERS_SQL = """
SELECT DISTINCT codigo_siga, codigo_sismed, descripcion_producto FROM dispatch_batches
"""

LOAD_DIM_PRODUCT_SQL = """
WITH cand AS (
  SELECT codigo_siga, codigo_sismed, descripcion_producto AS descripcion
  FROM dispatch_batches WHERE codigo_siga IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY codigo_siga ORDER BY codigo_sismed NULLS FIRST,
                                                               descripcion_producto NULLS FIRST) = 1
), fresh AS (
  SELECT * FROM cand WHERE codigo_siga NOT IN (SELECT codigo_siga FROM mart_products
                                               WHERE codigo_siga IS NOT NULL)
)
SELECT id_producto, codigo_siga, codigo_sismed, descripcion FROM mart_products
UNION ALL
SELECT CAST((SELECT coalesce(max(id_producto), 0) FROM mart_products)
            + row_number() OVER (ORDER BY codigo_siga) AS BIGINT),
       codigo_siga, codigo_sismed, descripcion
FROM fresh
"""

LOAD_DIM_LOCATION_SQL = f"""
WITH cand AS (
  SELECT cod_ue, departamento, provincia, distrito, coordenada_norte AS norte,
         coordenada_este AS este
  FROM dispatch_batches WHERE cod_ue IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cod_ue ORDER BY departamento NULLS FIRST,
          provincia NULLS FIRST, distrito NULLS FIRST, coordenada_norte NULLS FIRST,
          coordenada_este NULLS FIRST) = 1
), fresh AS (
  SELECT * FROM cand WHERE cod_ue NOT IN (SELECT codigo_destino FROM mart_locations
                                          WHERE codigo_destino IS NOT NULL)
)
SELECT id_ubicacion, codigo_destino, disa_diresa, punto_destino, departamento, provincia,
       distrito, latitud, longitud FROM mart_locations
UNION ALL
SELECT CAST((SELECT coalesce(max(id_ubicacion), 0) FROM mart_locations)
            + row_number() OVER (ORDER BY cod_ue) AS BIGINT),
       cod_ue, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), departamento, provincia, distrito,
       {q.decimal_or_null('norte', 12, 8, comma=True)},
       {q.decimal_or_null('este', 12, 8, comma=True)}
FROM fresh
"""

LOAD_DIM_STRATEGY_SQL = """
WITH cand AS (
  SELECT DISTINCT estrategia, meta FROM dispatch_batches WHERE estrategia IS NOT NULL
), fresh AS (
  SELECT c.* FROM cand c WHERE NOT EXISTS (
    SELECT 1 FROM mart_strategies s
    WHERE s.estrategia IS NOT DISTINCT FROM c.estrategia AND s.meta IS NOT DISTINCT FROM c.meta)
)
SELECT id_estrategia, estrategia, meta FROM mart_strategies
UNION ALL
SELECT CAST((SELECT coalesce(max(id_estrategia), 0) FROM mart_strategies)
            + row_number() OVER (ORDER BY estrategia, meta NULLS FIRST) AS BIGINT),
       estrategia, meta
FROM fresh
"""

REQUEST_BUSINESS_KEY_SQL = f"""
SELECT CAST(fila AS BIGINT) AS fila, {q.business_key('nrocd', 'codmef', 'codigosiga')} AS nro_solicitud
FROM order_requests
"""

COLD_CHAIN_WAREHOUSE_ID_SQL = """
SELECT CAST(fila AS BIGINT) AS fila, refrigerado,
       CAST(CASE WHEN refrigerado IN ('SI', 'DARES - REFRIGERADOS') THEN 2 ELSE 1 END AS BIGINT)
       AS id_almacen
FROM order_requests
"""

COLD_CHAIN_LABEL_SQL = """
SELECT batch_no, nro_pecosa, codigo_siga, es_refrigerado,
       CASE WHEN es_refrigerado = 1 THEN 'REFRIGERADO' ELSE 'CARGA SECA' END AS condicion_frio
FROM dispatch_batches
"""

CAST_STRICT_INTEGERS_SQL = f"""
SELECT CAST(fila AS BIGINT) AS fila, {q.int_or_null('cantidad', 'BIGINT')} AS cantidad,
       {q.int_or_null('nrocd', 'BIGINT')} AS nrocd
FROM order_requests
"""

_LOOKUPS = f"""
  loc AS (SELECT codigo_destino, min(id_ubicacion) AS id FROM mart_locations GROUP BY 1),
  prod AS (SELECT codigo_siga, min(id_producto) AS id FROM mart_products GROUP BY 1),
  est AS (SELECT estrategia, min(id_estrategia) AS id FROM mart_strategies GROUP BY 1)
"""

LOOKUP_DIMENSION_IDS_SQL = f"""
WITH {_LOOKUPS}
SELECT CAST(r.fila AS BIGINT) AS fila,
       CAST(coalesce(loc.id, 0) AS BIGINT) AS id_ubicacion,
       CAST(coalesce(prod.id, 0) AS BIGINT) AS id_producto,
       CAST(coalesce(est.id, 0) AS BIGINT) AS id_estrategia,
       coalesce({q.date_key(q.dmy('r.fechacreacion'))}, 0) AS id_tiempo
FROM order_requests r
LEFT JOIN loc ON r.codmef = loc.codigo_destino
LEFT JOIN prod ON r.codigosiga = prod.codigo_siga
LEFT JOIN est ON r.estrategia = est.estrategia
"""

UPSERT_FACTS_BY_REQUEST_SQL = f"""
WITH {_LOOKUPS},
  k AS (SELECT *, {q.business_key('nrocd', 'codmef', 'codigosiga')} AS nro_solicitud
        FROM order_requests),
  latest AS (SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY nro_solicitud
                                                        ORDER BY fila DESC) = 1)
SELECT r.nro_solicitud, coalesce(r.nropecosa, 'PENDIENTE') AS nro_pecosa,
       coalesce({q.date_key(q.dmy('r.fechacreacion'))}, 0) AS id_tiempo,
       CAST(coalesce(prod.id, 0) AS BIGINT) AS id_producto,
       CAST(coalesce(loc.id, 0) AS BIGINT) AS id_ubicacion,
       CAST(0 AS BIGINT) AS id_proveedor,
       CAST(CASE WHEN r.refrigerado IN ('SI', 'DARES - REFRIGERADOS') THEN 2 ELSE 1 END AS BIGINT)
       AS id_almacen,
       CAST(coalesce(est.id, 0) AS BIGINT) AS id_estrategia,
       coalesce({q.int_or_null('r.cantidad')}, 0) AS cantidad_despachada,
       CAST(date_diff('day', {q.dmy('r.fechacreacion')}, {q.dmy('r.fechapecosa')}) AS INTEGER)
       AS lead_time_dias
FROM latest r
LEFT JOIN loc ON r.codmef = loc.codigo_destino
LEFT JOIN prod ON r.codigosiga = prod.codigo_siga
LEFT JOIN est ON r.estrategia = est.estrategia
"""

UPSERT_DISPATCH_FACTS_SQL = """
WITH rows AS (
  SELECT batch_no, nro_pecosa, codigo_siga, fecha_pecosa, cod_ue, ruc_proveedor,
         CASE WHEN es_refrigerado = 1 THEN 'REFRIGERADO' ELSE 'CARGA SECA' END AS condicion_frio,
         estrategia, meta, cantidad_despachada,
         CAST(date_diff('day', fecha_creacion_registro, fecha_pecosa) AS INTEGER) AS lead_time_dias
  FROM dispatch_batches WHERE codigo_siga IS NOT NULL
), rejected AS (
  SELECT DISTINCT batch_no FROM rows WHERE nro_pecosa IS NOT NULL
  GROUP BY batch_no, nro_pecosa, codigo_siga HAVING count(*) > 1
), ok AS (
  SELECT * FROM rows WHERE batch_no NOT IN (SELECT batch_no FROM rejected)
)
SELECT nro_pecosa, codigo_siga, fecha_pecosa, cod_ue, ruc_proveedor, condicion_frio,
       estrategia, meta, cantidad_despachada, lead_time_dias
FROM ok WHERE nro_pecosa IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY nro_pecosa, codigo_siga ORDER BY batch_no DESC) = 1
UNION ALL
SELECT nro_pecosa, codigo_siga, fecha_pecosa, cod_ue, ruc_proveedor, condicion_frio,
       estrategia, meta, cantidad_despachada, lead_time_dias
FROM ok WHERE nro_pecosa IS NULL
"""


REJECTED_DISPATCH_BATCHES_SQL = """
SELECT batch_no, CAST(count(*) AS BIGINT) AS claves_repetidas,
       'clave repetida en el lote' AS motivo
FROM (SELECT batch_no, nro_pecosa, codigo_siga FROM dispatch_batches
      WHERE codigo_siga IS NOT NULL AND nro_pecosa IS NOT NULL
      GROUP BY batch_no, nro_pecosa, codigo_siga HAVING count(*) > 1)
GROUP BY batch_no
"""
