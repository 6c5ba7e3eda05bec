"""Loading note batches into the logistics mart: new members, sound rows and the merged fact.

Applying batches one by one gives each new member the attributes of the first batch that names
it, and each fact the values of the last batch that holds it.  Both are plain aggregates over
all waiting batches, so a backlog loads in one pass, with the result of a loop over its batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.codes import cold_chain_label
from martflow.functions.dates import date_key, days_between
from martflow.operators import dimensions as dims

FACT_KEY = ["nro_pecosa", "codigo_siga"]
REQUIRED = [*FACT_KEY, "fecha_creacion_registro"]

MISSING_VALUE = "dato obligatorio ausente"
CONFLICTING_KEY = "clave con filas distintas en el lote"


def first_named(batches: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """One row per key: the smallest attributes, nulls first, in the first batch that names it."""
    first = F.min(F.struct("batch_no", *attributes))
    return (batches.where(F.col(key).isNotNull()).groupBy(key).agg(first.alias("_first"))
                   .select(key, *[F.col(f"_first.{c}").alias(c) for c in attributes]))


def load_dimensions(batches: DataFrame, products: DataFrame, locations: DataFrame,
                    strategies: DataFrame) -> dict[str, DataFrame]:
    """The six dimensions with the members that the batches add; existing members stay as they are."""
    geography = ["departamento", "provincia", "distrito", "coordenada_norte", "coordenada_este"]
    suppliers = first_named(batches.withColumn("_unnamed", F.col("nombre_proveedor").isNull()),
                            "ruc_proveedor", ["_unnamed", "nombre_proveedor"])
    return {
        "dim_tiempo": dims.load_dim_date(batches),
        "dim_producto": dims.load_dim_product(
            products, first_named(batches, "codigo_siga", ["codigo_sismed", "descripcion_producto"])),
        "dim_ubicacion": dims.load_dim_location(locations, first_named(batches, "cod_ue", geography)),
        "dim_proveedor": dims.load_dim_supplier(suppliers),
        "dim_almacen": dims.load_dim_warehouse(batches),
        "dim_estrategia": dims.load_dim_strategy(strategies, batches),
    }


def split_batches(batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sound rows, one per batch and key, and quarantined rows with their ``motivo``.

    Identical rows count once.  A row lacking a required value is quarantined, and so is every
    row of a key that has differing rows in one batch.
    """
    rows = batches.distinct()
    complete = F.lit(True)
    for c in REQUIRED:
        complete = complete & F.col(c).isNotNull()
    others = [c for c in batches.columns if c not in ("batch_no", *FACT_KEY)]
    keys = (rows.where(complete).groupBy("batch_no", *FACT_KEY)
                .agg(F.count(F.lit(1)).alias("_rows"), F.min(F.struct(*others)).alias("_row")))
    sound = keys.where("_rows = 1").select("batch_no", *FACT_KEY, "_row.*")
    conflicts = keys.where("_rows > 1").select("batch_no", *FACT_KEY)
    quarantined = (rows.where(~complete).withColumn("motivo", F.lit(MISSING_VALUE)).unionByName(
        rows.where(complete).join(conflicts, ["batch_no", *FACT_KEY], "left_semi")
            .withColumn("motivo", F.lit(CONFLICTING_KEY))))
    return sound, quarantined


def merged(sound: DataFrame) -> DataFrame:
    """The last batch's row of each key."""
    others = [c for c in sound.columns if c not in FACT_KEY]
    return (sound.groupBy(*FACT_KEY).agg(F.max_by(F.struct(*others), F.col("batch_no")).alias("_row"))
                 .select(*FACT_KEY, "_row.*"))


def with_member(facts: DataFrame, members: DataFrame, on: dict[str, str], id_col: str,
                attributes: dict[str, str] | None = None) -> DataFrame:
    """Add the id and attributes of the smallest-id member whose columns equal the fact's.

    ``on`` maps fact columns to member columns and compares nulls as equal, except in the first
    column, where a null finds no member.  Without a member, the id is 0 and attributes are null.
    """
    attributes = attributes or {}
    first = next(iter(on.values()))
    one = (members.where(F.col(first).isNotNull())
                  .groupBy(*[F.col(c).alias(f"_{c}") for c in on.values()])
                  .agg(F.min(F.struct(id_col, *attributes)).alias("_member")))
    same: Column = F.lit(True)
    for i, (fact_col, member_col) in enumerate(on.items()):
        left, right = F.col(fact_col), F.col(f"_{member_col}")
        same = same & (left.eqNullSafe(right) if i else left == right)
    return (facts.join(one, same, "left")
                 .withColumns({id_col: F.coalesce(F.col(f"_member.{id_col}"), F.lit(0)).cast("long"),
                               **{out: F.col(f"_member.{c}") for c, out in attributes.items()}})
                 .drop("_member", *[f"_{c}" for c in on.values()]))


def fact_with_members(facts: DataFrame, members: dict[str, DataFrame]) -> DataFrame:
    """Merged rows with their dimension keys and the names that reports show."""
    out = facts.select(
        *FACT_KEY, "fecha_pecosa", "cod_ue", "ruc_proveedor", "estrategia", "meta", "cantidad_despachada",
        cold_chain_label("es_refrigerado").alias("condicion_frio"), date_key("fecha_pecosa").alias("id_tiempo"),
        days_between("fecha_pecosa", "fecha_creacion_registro").alias("lead_time_dias"))
    out = with_member(out, members["dim_producto"], {"codigo_siga": "codigo_siga"}, "id_producto",
                      {"descripcion": "producto"})
    out = with_member(out, members["dim_ubicacion"], {"cod_ue": "codigo_destino"}, "id_ubicacion",
                      {"departamento": "departamento"})
    out = with_member(out, members["dim_proveedor"], {"ruc_proveedor": "ruc_proveedor"}, "id_proveedor",
                      {"razon_social": "razon_social"})
    out = with_member(out, members["dim_almacen"], {"condicion_frio": "condicion_frio"}, "id_almacen")
    return with_member(out, members["dim_estrategia"], {"estrategia": "estrategia", "meta": "meta"}, "id_estrategia")
