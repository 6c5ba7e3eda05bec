"""Following up what was sent: lots by destination, the statuses of requests, and demand ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.operators import demand, lots, request_history
from martflow.plans import sql_parts as q
from martflow.plans.warehouse import STAGE_DISPATCH_EXTRACT_SQL
from martflow.session import run_dir
from martflow.sources.tables import read_table


def trace_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the stock of each product lot is, for recalls."""
    return lots.trace_lots(read_table(spark, data_dir, "dispatch_lines"), read_table(spark, data_dir, "mart_locations"))


def untraceable_lot_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispatched lines that a recall cannot find by lot."""
    return lots.untraceable_lines(read_table(spark, data_dir, "dispatch_lines"))


def request_status_history(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Add the request feed to the history kept in ``store``; one row per status that a request had."""
    return request_history.add_to_history(read_table(spark, data_dir, "order_requests"),
                                          store or run_dir(spark, "request_history"))


def forecast_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units expected next month per directorate and product, with a year of past forecasts."""
    return demand.forecast(demand.monthly_units(*[
        read_table(spark, data_dir, t) for t in ("mart_facts", "mart_locations", "mart_products")]))


# --- reference SQL (DuckDB) -------------------------------------------------------

_LOT_LINES = f"""
staged AS ({STAGE_DISPATCH_EXTRACT_SQL}),
lot_lines AS (
  SELECT DISTINCT ON (source_file, line_no) *,
         {q.without_white_space('upper(lotes)')} AS lote,
         CAST({lots.EXIT} AS DATE) AS salida, CAST({lots.EXPIRY} AS DATE) AS vence
  FROM staged WHERE NOT (coalesce(anulados, false) AND {lots.EXIT} IS NULL)
)"""

TRACE_LOTS_SQL = f"""
WITH {_LOT_LINES}, places AS (
  SELECT codigo_siga, lote, codigo_destino,
         CAST(coalesce(sum(cantidades) FILTER (WHERE salida IS NOT NULL), 0) AS BIGINT) AS unidades_enviadas,
         CAST(coalesce(sum(cantidades) FILTER (WHERE salida IS NULL), 0) AS BIGINT) AS unidades_en_almacen,
         min(salida) AS primera_salida, max(salida) AS ultima_salida, min(vence) AS vence_desde, max(vence) AS vence_hasta
  FROM lot_lines WHERE codigo_siga IS NOT NULL AND lote <> '' GROUP BY 1, 2, 3
), members AS (
  SELECT codigo_destino, punto_destino, departamento FROM mart_locations
  QUALIFY row_number() OVER (PARTITION BY codigo_destino ORDER BY id_ubicacion) = 1
)
SELECT codigo_siga, lote, p.codigo_destino, punto_destino, departamento, unidades_enviadas, unidades_en_almacen,
       primera_salida, ultima_salida, vence_desde, vence_hasta
FROM places p LEFT JOIN members m ON p.codigo_destino = m.codigo_destino
"""

UNTRACEABLE_LOT_LINES_SQL = f"""
WITH {_LOT_LINES}
SELECT source_file, line_no, codigo_siga, lote, producto, codigo_destino, cantidades, salida AS fecha_salida
FROM lot_lines WHERE codigo_siga IS NULL OR coalesce(lote, '') = ''
"""

REQUEST_STATUS_HISTORY_SQL = f"""
WITH r AS (
  SELECT *, {q.business_key('nrocd', 'codmef', 'codigosiga')} AS nro_solicitud FROM order_requests
), marked AS (
  SELECT *, CASE WHEN row_number() OVER w > 1 AND lag(situacion) OVER w IS NOT DISTINCT FROM situacion
                      AND lag(estadodespacho) OVER w IS NOT DISTINCT FROM estadodespacho THEN 0 ELSE 1 END AS starts
  FROM r WINDOW w AS (PARTITION BY nro_solicitud ORDER BY fila)
), numbered AS (
  SELECT *, CAST(sum(starts) OVER (PARTITION BY nro_solicitud ORDER BY fila) AS INTEGER) AS version FROM marked
)
SELECT nro_solicitud, version, any_value(situacion) AS situacion, any_value(estadodespacho) AS estadodespacho,
       arg_max(nropecosa, fila) FILTER (WHERE nropecosa IS NOT NULL) AS nropecosa, min(fila) AS fila_desde,
       lead(min(fila)) OVER (PARTITION BY nro_solicitud ORDER BY version) AS fila_hasta, count(*) AS filas
FROM numbered GROUP BY nro_solicitud, version
"""

FORECAST_PRODUCT_DEMAND_SQL = f"""
WITH m AS (
  SELECT disa_diresa, codigo_siga, CAST(date_trunc('month', {q.key_date('id_fecha_emision_pecosa')}) AS DATE) AS mes,
         sum(cantidad_despachada) AS units
  FROM mart_facts JOIN mart_locations USING (id_ubicacion) JOIN mart_products USING (id_producto)
  WHERE NOT anulado AND {q.key_date('id_fecha_emision_pecosa')} IS NOT NULL AND codigo_siga IS NOT NULL GROUP BY ALL
), months AS (
  SELECT CAST(unnest(generate_series(greatest(min(mes), max(mes) - INTERVAL 11 MONTH), max(mes) + INTERVAL 1 MONTH,
                                     INTERVAL 1 MONTH)) AS DATE) AS mes, max(mes) AS last FROM m
), series AS (SELECT disa_diresa, codigo_siga, min(mes) AS since FROM m GROUP BY 1, 2)
SELECT s.disa_diresa, s.codigo_siga, f.mes,
       CASE WHEN f.mes <= f.last THEN CAST(coalesce(sum(m.units) FILTER (WHERE m.mes = f.mes), 0) AS BIGINT) END AS unidades,
       greatest(0.0, coalesce(sum(m.units) FILTER (WHERE m.mes < f.mes AND m.mes >= f.mes - INTERVAL 12 MONTH), 0) / 12.0) AS pronostico
FROM series s JOIN months f ON s.since < f.mes
JOIN m ON m.codigo_siga = s.codigo_siga AND m.disa_diresa IS NOT DISTINCT FROM s.disa_diresa
GROUP BY s.disa_diresa, s.codigo_siga, s.since, f.mes, f.last
"""
