"""Matching jobs: name keys, the three match tiers, enrichment and its metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.functions.text import NAME_NOISE, normalize_name
from martflow.operators import matching
from martflow.operators.facts import update_by_key
from martflow.plans import sql_parts as q
from martflow.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def normalize_facility_names(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _t(spark, data_dir, "facility_master")
    return m.select(m["fila"].cast("int").alias("fila"), normalize_name("nombre").alias("nombre_norm"))


def facility_name_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.master_tokens(_t(spark, data_dir, "facility_master"))


def match_locations_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.match_by_code(_t(spark, data_dir, "mart_locations"),
                                  _t(spark, data_dir, "facility_master"))


def match_locations_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.match_by_name(_t(spark, data_dir, "mart_locations"),
                                  _t(spark, data_dir, "facility_master"))


def match_locations_by_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.match_by_tokens(_t(spark, data_dir, "mart_locations"),
                                    _t(spark, data_dir, "facility_master"))


def enrich_location_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.enrich_locations(_t(spark, data_dir, "mart_locations"),
                                     _t(spark, data_dir, "facility_master"))


def location_match_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.match_metrics(enrich_location_dimension(spark, data_dir))


def match_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched locations with the number of competing master rows per tier."""
    return matching.match_rivals(_t(spark, data_dir, "mart_locations"), _t(spark, data_dir, "facility_master"))


def enriched_location_dimension(locations: DataFrame, master: DataFrame) -> DataFrame:
    """The location dimension with the five geography columns written back (nulls overwrite)."""
    return update_by_key(locations, matching.enrich_locations(locations, master), "id_ubicacion",
                         matching.GEOGRAPHY)


# --- reference SQL (DuckDB) -------------------------------------------------------

def normalize_sql(x: str) -> str:
    s = f"translate(lower(coalesce({x}, '')), 'áéíóúñ', 'aeioun')"
    for p in NAME_NOISE:
        s = f"regexp_replace({s}, '\\b{p}\\b', '', 'g')"
    s = f"regexp_replace({s}, '[^a-z0-9\\s]', '', 'g')"
    s = f"regexp_replace({s}, '\\s+', ' ', 'g')"
    return f"trim({s})"


def tokens_sql(x: str) -> str:
    return f"list_filter(string_split({x}, ' '), lambda t: length(t) >= 4)"


NORMALIZE_FACILITY_NAMES_SQL = f"""
SELECT CAST(fila AS INTEGER) AS fila, {normalize_sql('nombre')} AS nombre_norm FROM facility_master
"""

FACILITY_NAME_TOKENS_SQL = f"""
SELECT CAST(fila AS INTEGER) AS fila, {tokens_sql(normalize_sql('nombre'))} AS tokens
FROM facility_master
"""

MATCH_LOCATIONS_BY_CODE_SQL = """
SELECT l.id_ubicacion, CAST(min(m.fila) AS INTEGER) AS fila
FROM mart_locations l LEFT JOIN facility_master m ON l.codigo_destino = m.cod_ue
WHERE l.id_ubicacion > 0 GROUP BY l.id_ubicacion
"""

_MASTER_NORM = f"(SELECT fila, {normalize_sql('nombre')} AS nn FROM facility_master)"
_LOC_NORM = (f"(SELECT id_ubicacion, {normalize_sql('punto_destino')} AS nn "
             f"FROM mart_locations WHERE id_ubicacion > 0)")

MATCH_LOCATIONS_BY_NAME_SQL = f"""
SELECT l.id_ubicacion, CAST(min(m.fila) AS INTEGER) AS fila
FROM {_LOC_NORM} l LEFT JOIN {_MASTER_NORM} m ON l.nn = m.nn AND l.nn <> ''
GROUP BY l.id_ubicacion
"""

MATCH_LOCATIONS_BY_TOKENS_SQL = f"""
WITH l AS (SELECT id_ubicacion, {tokens_sql('nn')} AS tk FROM {_LOC_NORM})
SELECT l.id_ubicacion, CAST(min(m.fila) AS INTEGER) AS fila
FROM l LEFT JOIN {_MASTER_NORM} m
  ON len(l.tk) > 0 AND list_bool_and(list_transform(l.tk, lambda t: contains(m.nn, t)))
GROUP BY l.id_ubicacion
"""


def _enrich_sql() -> str:
    return f"""
WITH l AS (SELECT id_ubicacion, codigo_destino, {normalize_sql('punto_destino')} AS nn
           FROM mart_locations WHERE id_ubicacion > 0),
m AS (SELECT CAST(fila AS INTEGER) AS fila, cod_ue, {normalize_sql('nombre')} AS nn,
             upper({q.strip('departamento')}) AS departamento,
             upper({q.strip('provincia')}) AS provincia, upper({q.strip('distrito')}) AS distrito,
             {q.decimal_or_null('norte', 12, 8, comma=True)} AS latitud,
             {q.decimal_or_null('este', 12, 8, comma=True)} AS longitud
      FROM facility_master),
t1 AS (SELECT l.id_ubicacion, min(m.fila) AS f FROM l JOIN m ON l.codigo_destino = m.cod_ue
       GROUP BY 1),
t2 AS (SELECT l.id_ubicacion, min(m.fila) AS f FROM l JOIN m ON l.nn = m.nn AND l.nn <> ''
       GROUP BY 1),
t3 AS (SELECT l.id_ubicacion, min(m.fila) AS f
       FROM (SELECT id_ubicacion, {tokens_sql('nn')} AS tk FROM l) l
       JOIN m ON len(l.tk) > 0 AND list_bool_and(list_transform(l.tk, lambda t: contains(m.nn, t)))
       GROUP BY 1),
x AS (SELECT l.id_ubicacion, coalesce(t1.f, t2.f, t3.f) AS fila,
             CASE WHEN t1.f IS NOT NULL THEN 'codigo' WHEN t2.f IS NOT NULL THEN 'nombre'
                  WHEN t3.f IS NOT NULL THEN 'tokens' ELSE 'externo' END AS match_tier
      FROM l LEFT JOIN t1 USING (id_ubicacion) LEFT JOIN t2 USING (id_ubicacion)
             LEFT JOIN t3 USING (id_ubicacion))
SELECT x.id_ubicacion, x.match_tier,
       CASE WHEN x.match_tier = 'externo' THEN 'INSTITUCIÓN EXTERNA / NO APLICA'
            ELSE m.departamento END AS departamento,
       CASE WHEN x.match_tier = 'externo' THEN 'LABORATORIO PRIVADO / PROVEEDOR'
            ELSE m.provincia END AS provincia,
       CASE WHEN x.match_tier = 'externo' THEN 'LABORATORIO PRIVADO / PROVEEDOR'
            ELSE m.distrito END AS distrito,
       m.latitud, m.longitud
FROM x LEFT JOIN m ON x.fila = m.fila
"""


ENRICH_LOCATION_DIMENSION_SQL = _enrich_sql()

LOCATION_MATCH_METRICS_SQL = f"""
WITH e AS ({_enrich_sql()})
SELECT r.resultado, CAST(count(e.match_tier) AS BIGINT) AS filas
FROM (VALUES ('codigo', 1), ('nombre', 2), ('externo', 3)) r(resultado, o)
LEFT JOIN e ON r.resultado = CASE WHEN e.match_tier = 'tokens' THEN 'nombre' ELSE e.match_tier END
GROUP BY r.resultado, r.o ORDER BY r.o
"""
