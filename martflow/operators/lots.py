"""Tracing product lots to the destinations that hold them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.text import WHITESPACE_CHARS
from martflow.operators.batch_load import with_member
from martflow.operators.staging import stage_dispatch_extract
from martflow.schema import LINE_ID_COLUMNS

EXIT, EXPIRY = "fec_salida_de_pecosa_y_producto_del_almacen", "fec_vencimiento"
PLACE = ["codigo_siga", "lote", "codigo_destino"]


def lot_code(c: str) -> Column:
    """The lot in capitals, without any white space."""
    return F.translate(F.upper(F.col(c)), WHITESPACE_CHARS, "")


def lot_lines(lines: DataFrame) -> DataFrame:
    """Extract lines whose stock exists, each once, with their ``lote``.

    Lines cancelled before they left the warehouse are left out.
    """
    staged = stage_dispatch_extract(lines, iso_dates=False).select(
        *LINE_ID_COLUMNS, "codigo_siga", lot_code("lotes").alias("lote"), "codigo_destino", "producto", "cantidades",
        "anulados", EXIT, EXPIRY)
    cancelled = F.coalesce("anulados", F.lit(False)) & F.col(EXIT).isNull()
    return staged.where(~cancelled).dropDuplicates(LINE_ID_COLUMNS)


def is_traceable() -> Column:
    return F.col("codigo_siga").isNotNull() & (F.coalesce("lote", F.lit("")) != "")


def trace_lots(lines: DataFrame, locations: DataFrame) -> DataFrame:
    """Units sent and still in the warehouse, per product, lot and destination."""
    units = lambda sent: F.coalesce(F.sum(F.when(sent, F.col("cantidades"))), F.lit(0)).cast("long")
    left = F.col(EXIT).isNotNull()
    places = lot_lines(lines).where(is_traceable()).groupBy(*PLACE).agg(
        units(left).alias("unidades_enviadas"), units(~left).alias("unidades_en_almacen"),
        F.min(EXIT).alias("primera_salida"), F.max(EXIT).alias("ultima_salida"),
        F.min(EXPIRY).alias("vence_desde"), F.max(EXPIRY).alias("vence_hasta"))
    named = with_member(places, locations, {"codigo_destino": "codigo_destino"}, "id_ubicacion",
                        {"punto_destino": "punto_destino", "departamento": "departamento"})
    return named.select(*PLACE, "punto_destino", "departamento", "unidades_enviadas", "unidades_en_almacen",
                        "primera_salida", "ultima_salida", "vence_desde", "vence_hasta")


def untraceable_lines(lines: DataFrame) -> DataFrame:
    """Lines without a product code or lot: a recall has to check them one by one."""
    return lot_lines(lines).where(~is_traceable()).select(
        *LINE_ID_COLUMNS, "codigo_siga", "lote", "producto", "codigo_destino", "cantidades",
        F.col(EXIT).alias("fecha_salida"))
