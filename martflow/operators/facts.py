"""The dispatch fact: building it from extract lines, date roles, star joins,
merge keys and the update of risk scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.codes import risk_band
from martflow.functions.dates import date_key, days_between, issue_month, key_to_date
from martflow.functions.text import business_key
from martflow.operators.dimensions import lookup_min_id
from martflow.operators.numbering import rank_within_key
from martflow.operators.staging import stage_dispatch_extract
from martflow.schema import FACT_COLUMNS, FACT_DATE_KEYS, SCORE_TYPE


def build_dispatch_fact(lines: DataFrame, products: DataFrame, locations: DataFrame,
                        strategies: DataFrame, keep_line_id: bool = False,
                        keep: list[str] | None = None) -> DataFrame:
    """The 23-column fact, one row per extract line (repeats kept).

    Lines are standardized as in staging, then looked up in the three
    dimensions (smallest id per key, 0 on a miss).  The whole build is one
    scan, three broadcast lookups and a projection.  ``keep_line_id`` adds
    source_file and line_no after the fact columns, and ``keep`` names further staged ones.
    """
    staged = stage_dispatch_extract(lines, iso_dates=False)
    d = {c: F.col(c) for c in ["fec_pedido", "fec_emision_pecosa", "fecha_cargo_pecosa",
                                   "fec_salida_de_pecosa_y_producto_del_almacen",
                                   "fec_vencimiento", "fec_de_conciliacion",
                                   "fec_anulacion_de_pecosa"]}
    staged = lookup_min_id(staged, products, "codigo_siga", "codigo_siga", "id_producto", "id_producto")
    staged = lookup_min_id(staged, locations, "codigo_destino", "codigo_destino", "id_ubicacion",
                           "id_ubicacion")
    staged = lookup_min_id(staged, strategies, "estrategias", "estrategia", "id_estrategia",
                           "id_estrategia")
    emision = d["fec_emision_pecosa"]
    return staged.select(
        (F.monotonically_increasing_id() + 1).alias("id_hecho"),
        "id_producto", "id_ubicacion", "id_estrategia",
        date_key(d["fec_pedido"]).alias("id_fecha_pedido"),
        date_key(emision).alias("id_fecha_emision_pecosa"),
        date_key(d["fecha_cargo_pecosa"]).alias("id_fecha_cargo_pecosa"),
        date_key(d["fec_salida_de_pecosa_y_producto_del_almacen"]).alias("id_fecha_salida_almacen"),
        date_key(d["fec_vencimiento"]).alias("id_fecha_vencimiento"),
        F.coalesce(date_key(d["fec_de_conciliacion"]), F.lit(-1)).alias("id_fecha_conciliacion"),
        F.coalesce(date_key(d["fec_anulacion_de_pecosa"]), F.lit(-1)).alias("id_fecha_anulacion"),
        F.col("n_pecosa").alias("nro_pecosa"), F.col("n_cd").alias("nro_cd"),
        F.col("n_cargo_pecosa").alias("nro_cargo_pecosa"), F.col("lotes").alias("nro_lote"),
        F.col("responsable").alias("responsable_coordinacion"),
        F.col("nombre_del_recepcionista").alias("nombre_recepcionista_sistema"),
        F.coalesce(F.col("anulados"), F.lit(False)).alias("anulado"),
        F.col("cantidades").alias("cantidad_despachada"),
        F.col("precio_unitario").try_cast("decimal(12,6)").alias("precio_unitario"),
        F.col("total").try_cast("decimal(14,2)").alias("monto_total"),
        days_between(d["fec_vencimiento"], emision).alias("dias_vida_util_lote_emision"),
        F.lit(None).cast(SCORE_TYPE).alias("riesgo_sal"),
        *([F.col("source_file"), F.col("line_no")] if keep_line_id else []),
        *(keep or []))


def with_issue_month(fact: DataFrame) -> DataFrame:
    """Add the yyyyMM issue month used to partition the stored fact."""
    return fact.withColumn("mes_emision",
                           issue_month(key_to_date("id_fecha_emision_pecosa")))


def write_fact(fact: DataFrame, path: str) -> None:
    """Store the fact partitioned by issue month; a late line lands in its issue month."""
    (with_issue_month(fact).write.mode("errorifexists")
        .partitionBy("mes_emision").parquet(path))


def role_playing_dates(fact: DataFrame) -> DataFrame:
    """Each of the seven date keys resolved to its calendar date (null when not a real day).

    The calendar join is replaced by the key's own encoding: one projection,
    no join per role.
    """
    return fact.select("id_hecho", *[key_to_date(k).alias(role)
                                     for role, k in FACT_DATE_KEYS.items()])


def lead_time_days(fact: DataFrame) -> DataFrame:
    """Signed days from note issue to warehouse exit; negatives kept."""
    return fact.select("id_hecho", days_between(key_to_date("id_fecha_salida_almacen"),
                                                key_to_date("id_fecha_emision_pecosa"))
                       .alias("dias_emision_salida"))


def banded_scores(fact: DataFrame) -> DataFrame:
    return fact.select("id_hecho", "riesgo_sal",
                       risk_band("riesgo_sal").alias("categoria_riesgo_sla"))


def star_join(fact: DataFrame, locations: DataFrame, products: DataFrame,
              strategies: DataFrame) -> DataFrame:
    """Facts inner-joined to their location, product and strategy members."""
    return (fact.select("id_hecho", "id_ubicacion", "id_producto", "id_estrategia")
                .join(locations.select("id_ubicacion", "codigo_destino", "punto_destino",
                                       "departamento"), "id_ubicacion")
                .join(products.select("id_producto", "codigo_siga", "descripcion"), "id_producto")
                .join(strategies.select("id_estrategia", "estrategia", "meta"), "id_estrategia")
                .select("id_hecho", "codigo_destino", "punto_destino", "departamento",
                        "codigo_siga", "descripcion", "estrategia", "meta"))


def line_merge_keys(staged: DataFrame) -> DataFrame:
    """Stable merge key of every distinct extract line.

    base_key = note, SIGA code and lot joined by '_'; identical copies of a
    line count once; lines of one base key are numbered in (file, line) order.
    """
    lines = (staged.dropDuplicates(["source_file", "line_no"])
                   .select("source_file", "line_no",
                           business_key("n_pecosa", "codigo_siga", "lotes").alias("base_key")))
    ranked = rank_within_key(lines, "base_key", ["source_file", "line_no"])
    return ranked.select("source_file", "line_no", "base_key", "ocurrencia",
                         F.concat_ws("_", "base_key", F.col("ocurrencia").cast("string"))
                         .alias("merge_key"))


def update_by_key(target: DataFrame, changes: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Overwrite ``cols`` of matching target rows with the change values, nulls included.

    Update only: change rows without a target row are ignored, and the row
    count and column order of ``target`` are kept.
    """
    ch = changes.select(F.col(key), F.lit(True).alias("_hit"),
                        *[F.col(c).alias(f"_new_{c}") for c in cols])
    joined = target.join(ch, key, "left")
    return joined.select(*[
        F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
        if c in cols else F.col(c) for c in target.columns])


def write_back_scores(fact: DataFrame, scores: DataFrame) -> DataFrame:
    """Set riesgo_sal by id_hecho only where it is still null; scored rows never change.

    Applying the same scores twice gives the same table.
    """
    s = scores.select("id_hecho", F.col("riesgo_sal").cast(SCORE_TYPE).alias("_score"))
    return (fact.join(s, "id_hecho", "left")
                .withColumn("riesgo_sal", F.coalesce(F.col("riesgo_sal"), F.col("_score")))
                .select(*FACT_COLUMNS))
