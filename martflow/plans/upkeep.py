"""Keeping the mart sound: merging duplicate members and holding back extract lines that break rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators import quality, staging
from martflow.plans import sql_parts as q
from martflow.plans.quality import AUDIT_AMOUNT_DISCREPANCIES_SQL
from martflow.plans.warehouse import STAGE_DISPATCH_EXTRACT_SQL
from martflow.schema import DATE_COLUMNS, LINE_ID_COLUMNS, STAGED_COLUMNS, STAGED_TYPES
from martflow.session import run_dir
from martflow.sources.tables import read_table

#: Natural key of each dimension; only its first column must not be null.
NATURAL_KEYS = {"products": ["codigo_siga"], "locations": ["codigo_destino"], "strategies": ["estrategia", "meta"]}

CONVERTED = [*DATE_COLUMNS, *STAGED_TYPES]

#: Longest text that the mart takes, by staged column; other text columns take 50 characters.
LENGTHS = dict.fromkeys(["disa_diresa", "punto_destino", "estrategias", "responsable", "referencia_cd",
                         "nombre_del_recepcionista", "producto"], 255) | dict.fromkeys(
    ["n_cd", "n_pecosa", "n_cargo_pecosa", "lotes"], 100)
LIMITED = {c: LENGTHS.get(c, 50) for c in STAGED_COLUMNS if c not in [*CONVERTED, "referencia_siga"]}


# --- duplicate members ------------------------------------------------------------

def replaced_members(members: DataFrame, key: list[str]) -> DataFrame:
    """``removed`` and ``survivor`` ids of members that share a natural key; the smallest id survives."""
    id_col = members.columns[0]
    coded = members.where(F.col(key[0]).isNotNull())
    first = coded.groupBy(*[F.col(c).alias(f"_{c}") for c in key]).agg(F.min(id_col).alias("survivor"))
    same = F.lit(True)
    for c in key:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return (coded.join(first, same).where(F.col(id_col) != F.col("survivor"))
                 .select(F.col(id_col).alias("removed"), "survivor"))


def merge_members(facts: DataFrame, dimensions: dict[str, DataFrame], folder: str) -> DataFrame:
    """Store the dimensions without duplicates, the ids replaced, and the fact with its new keys."""
    spark = facts.sparkSession
    for name, members in dimensions.items():
        id_col = members.columns[0]
        replaced_members(members, NATURAL_KEYS[name]).write.parquet(f"{folder}/replaced_{name}")
        replaced = spark.read.parquet(f"{folder}/replaced_{name}")
        members.join(replaced, F.col(id_col) == F.col("removed"), "left_anti").write.parquet(f"{folder}/{name}")
        facts = (facts.join(replaced, F.col(id_col) == F.col("removed"), "left")
                      .withColumn(id_col, F.coalesce("survivor", id_col)).drop("removed", "survivor"))
    facts.write.parquet(f"{folder}/facts")
    return spark.read.parquet(f"{folder}/facts")


def merge_duplicate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension keys of every fact once duplicate members are merged."""
    dimensions = {name: read_table(spark, data_dir, f"mart_{name}") for name in NATURAL_KEYS}
    facts = merge_members(read_table(spark, data_dir, "mart_facts"), dimensions, run_dir(spark, "merged_members"))
    return facts.select("id_hecho", "id_producto", "id_ubicacion", "id_estrategia")


# --- lines held back --------------------------------------------------------------

#: Up to this many keys are broadcast; more are joined by a shuffle.
BROADCAST_KEYS = 2_000_000


def broadcast_if_few(keys: DataFrame) -> DataFrame:
    """Spares the wide lines joined with these keys a shuffle, unless there are very many keys."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


def distinct_lines(lines: DataFrame) -> DataFrame:
    """The distinct lines; only those whose hash occurs again are shuffled and compared."""
    hashed = lines.withColumn("_hash", F.xxhash64(*lines.columns))
    repeated = broadcast_if_few(hashed.groupBy("_hash").count().where("count > 1").select("_hash"))
    single, copies = (hashed.join(repeated, "_hash", how).select(*lines.columns) for how in ("left_anti", "left_semi"))
    return single.unionByName(copies.distinct())


def checked_lines(lines: DataFrame, products: DataFrame, locations: DataFrame, strategies: DataFrame) -> DataFrame:
    """Distinct raw lines with ``reglas``, the rules that each one breaks in alphabetical order."""
    raw = lines.columns
    rows = quality.with_amount_check(distinct_lines(lines))
    rows = rows.select(F.struct(*raw).alias("_raw"), (F.abs("diferencia") > quality.TOLERANCE).alias("_importe"),
                       *[staging.clean_text(c).alias(c) for c in STAGED_COLUMNS])
    filled = [F.coalesce(F.col(c) != "", F.lit(False)).alias(f"_has_{c}") for c in CONVERTED]
    rows = rows.select("_raw", "_importe", *filled,
                       *[staging.typed_value(c, F.col(c), iso_dates=False) for c in STAGED_COLUMNS])
    for members, column, code in ((locations, "codigo_destino", "codigo_destino"),
                                  (strategies, "estrategias", "estrategia"), (products, "codigo_siga", "codigo_siga")):
        known = members.select(F.col(code).alias(f"_known_{column}")).where(F.col(code).isNotNull()).distinct()
        rows = rows.join(broadcast_if_few(known), F.col(column) == F.col(f"_known_{column}"), "left")

    def any_of(tests: list[Column]) -> Column:
        return F.greatest(*[F.coalesce(t, F.lit(False)) for t in tests])

    rules = {
        "conversion": any_of([F.col(f"_has_{c}") & F.col(c).isNull() for c in CONVERTED]),
        "destino": F.col("_known_codigo_destino").isNull(),
        "estrategia": F.col("_known_estrategias").isNull(),
        "importe": F.col("_importe"),
        "largo": any_of([F.length(c) > n for c, n in LIMITED.items()]),
        "producto": F.col("_known_codigo_siga").isNull(),
        "salida": F.col("fec_salida_de_pecosa_y_producto_del_almacen") < F.col("fec_emision_pecosa"),
    }
    return rows.select("_raw.*", F.array_compact(F.array(*[F.when(t, F.lit(r)) for r, t in rules.items()])).alias("reglas"))


def quarantine_lines(checked: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Store sound and quarantined lines apart, in one pass, and return both.

    Each task keeps a file open for either kind, so that it need not sort its lines first.
    """
    spark = checked.sparkSession
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, max(2, int(before)))
    try:
        checked.withColumn("en_cuarentena", F.size("reglas") > 0).write.partitionBy("en_cuarentena").parquet(folder)
    finally:
        spark.conf.set(setting, before)
    stored = spark.read.schema(checked.schema.add("en_cuarentena", "boolean")).parquet(folder)
    return (stored.where("not en_cuarentena").drop("reglas", "en_cuarentena"),
            stored.where("en_cuarentena").drop("en_cuarentena"))


def lines_per_rule(quarantined: DataFrame) -> DataFrame:
    return quarantined.select(F.explode("reglas").alias("regla")).groupBy("regla").agg(F.count(F.lit(1)).alias("lineas"))


def quarantine_staged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract lines that the mart load must not take, with every rule they break."""
    checked = checked_lines(read_table(spark, data_dir, "dispatch_lines"), *[
        read_table(spark, data_dir, f"mart_{t}") for t in ("products", "locations", "strategies")])
    _, quarantined = quarantine_lines(checked, run_dir(spark, "line_quarantine"))
    return quarantined.select(*LINE_ID_COLUMNS, "reglas")


# --- reference SQL (DuckDB) -------------------------------------------------------

MERGE_DUPLICATE_MEMBERS_SQL = """
WITH p AS (SELECT id_producto AS id, min(id_producto) OVER (PARTITION BY codigo_siga) AS kept
           FROM mart_products WHERE codigo_siga IS NOT NULL),
l AS (SELECT id_ubicacion AS id, min(id_ubicacion) OVER (PARTITION BY codigo_destino) AS kept
      FROM mart_locations WHERE codigo_destino IS NOT NULL),
s AS (SELECT id_estrategia AS id, min(id_estrategia) OVER (PARTITION BY estrategia, meta) AS kept
      FROM mart_strategies WHERE estrategia IS NOT NULL)
SELECT id_hecho, coalesce(p.kept, id_producto) AS id_producto, coalesce(l.kept, id_ubicacion) AS id_ubicacion,
       coalesce(s.kept, id_estrategia) AS id_estrategia
FROM mart_facts LEFT JOIN p ON id_producto = p.id LEFT JOIN l ON id_ubicacion = l.id
                LEFT JOIN s ON id_estrategia = s.id
"""


def _quarantine_sql() -> str:
    lost = " OR ".join(f"(coalesce({q.clean_text('r.' + c)}, '') <> '' AND t.{c} IS NULL)" for c in CONVERTED)
    long = " OR ".join(f"coalesce(length(t.{c}) > {n}, false)" for c, n in LIMITED.items())
    known = lambda c, table, code: f"t.{c} IS NULL OR t.{c} NOT IN (SELECT {code} FROM {table} WHERE {code} IS NOT NULL)"
    rules = {
        "conversion": lost, "destino": known("codigo_destino", "mart_locations", "codigo_destino"),
        "estrategia": known("estrategias", "mart_strategies", "estrategia"),
        "importe": "(t.source_file, t.line_no) IN (SELECT (source_file, line_no) FROM flagged)", "largo": long,
        "producto": known("codigo_siga", "mart_products", "codigo_siga"),
        "salida": "t.fec_salida_de_pecosa_y_producto_del_almacen < t.fec_emision_pecosa",
    }
    cases = ", ".join(f"CASE WHEN {test} THEN '{rule}' END" for rule, test in rules.items())
    return f"""
WITH staged AS (SELECT DISTINCT * FROM ({STAGE_DISPATCH_EXTRACT_SQL})),
flagged AS ({AUDIT_AMOUNT_DISCREPANCIES_SQL}),
raw AS (SELECT DISTINCT * FROM dispatch_lines)
SELECT * FROM (
  SELECT t.source_file, t.line_no, list_filter([{cases}], lambda x: x IS NOT NULL) AS reglas
  FROM staged t JOIN raw r ON t.source_file = r.source_file AND t.line_no = r.line_no)
WHERE len(reglas) > 0
"""


QUARANTINE_STAGED_LINES_SQL = _quarantine_sql()
