"""The nightly mart refresh as one composition of the library's operators.

clean new drops -> stage -> load the product, location and strategy
dimensions -> build facts -> merge them into the fact by file and line number
-> enrich locations -> score unscored facts.

Every output table is written as a new version under the mart folder and
read back, which cuts the lineage between steps (and makes each step
restartable on its own).  Replaying a batch changes nothing: dimensions
insert only absent keys, facts merge on their line keeping their id and
score, enrichment is a pure function of its inputs and scored facts are
never rescored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators import cleaning, dimensions, facts as fact_ops, matching
from martflow.operators.numbering import number_rows
from martflow.operators.staging import stage_dispatch_extract
from martflow.plans.risk import score_pending
from martflow.schema import FACT_COLUMNS
from martflow.session import run_dir
from martflow.sources.tables import read_latest, read_table, write_version

#: What identifies an extract line for good.
LINE = ["source_file", "line_no"]

MART_TABLES = ["mart_facts", "mart_locations", "mart_products", "mart_strategies"]


def lines_of_drops(cleaned: DataFrame) -> DataFrame:
    """Cleaned drop records as extract lines (the header is line 1)."""
    return cleaned.select(F.col("file_name").alias("source_file"),
                          (F.col("record_no") + 1).cast("int").alias("line_no"),
                          *cleaning.RAW_COLUMNS)


def load_dimensions_from_lines(staged: DataFrame, products: DataFrame, locations: DataFrame,
                               strategies: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Insert the products, destinations and programmes of staged lines that are new."""
    prod = (staged.where(F.col("codigo_siga").isNotNull()).groupBy("codigo_siga")
                  .agg(F.min(F.struct("codigo_sismed", "producto")).alias("m"))
                  .select("codigo_siga", F.col("m.codigo_sismed").alias("codigo_sismed"),
                          F.col("m.producto").alias("descripcion")))
    loc = (staged.where(F.col("codigo_destino").isNotNull()).groupBy("codigo_destino")
                 .agg(F.min(F.struct("disa_diresa", "punto_destino")).alias("m"))
                 .select("codigo_destino", F.col("m.disa_diresa").alias("disa_diresa"),
                         F.col("m.punto_destino").alias("punto_destino"),
                         *[F.lit(None).cast(locations.schema[c].dataType).alias(c)
                           for c in matching.GEOGRAPHY]))
    est = (staged.where(F.col("estrategias").isNotNull())
                 .select(F.col("estrategias").alias("estrategia"),
                         F.lit(None).cast("string").alias("meta")).distinct())
    return (dimensions.insert_new_members(products, prod, ["codigo_siga"], "id_producto"),
            dimensions.insert_new_members(locations, loc, ["codigo_destino"], "id_ubicacion"),
            dimensions.insert_new_members(strategies, est, ["estrategia", "meta"], "id_estrategia",
                                          null_safe=True))


def merge_facts(fact: DataFrame, fact_lines: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Insert the facts of new lines, overwrite those of known lines keeping their id and score.

    A line is known by its file and number, which never change, so neither a replay nor another
    file with the same note, product and lot touches the wrong fact.  ``fact_lines`` says which
    fact each line became; ``new`` carries ``source_file``, ``line_no`` and the fact columns.
    Returns the merged facts and lines.  New facts get ids after the largest stored one.
    """
    stored = fact_lines.join(fact.select("id_hecho"), "id_hecho", "left_semi")
    known = new.drop("id_hecho").join(stored, LINE, "left")
    fresh = number_rows(known.where("id_hecho is null").drop("id_hecho"), LINE, out="id_hecho",
                        start=dimensions.next_id(fact, "id_hecho"))
    changes = known.where("id_hecho is not null")
    changed = [c for c in FACT_COLUMNS if c not in ("id_hecho", "riesgo_sal")]
    merged = fact_ops.update_by_key(fact.select(*FACT_COLUMNS), changes, "id_hecho", changed)
    return (merged.unionByName(fresh.select(*FACT_COLUMNS)),
            stored.select(*LINE, "id_hecho").unionByName(fresh.select(*LINE, "id_hecho")))


def refresh(spark: SparkSession, landing: DataFrame, master: DataFrame,
            mart: dict[str, DataFrame], out_dir: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Run one refresh over ``landing`` against ``mart``; write and return the new mart.

    Returns the new tables (read back from ``out_dir``) and a step report.
    """
    def persist(name: str, df: DataFrame) -> DataFrame:
        return spark.read.parquet(write_version(df, f"{out_dir}/{name}"))

    cleaned = persist("lineas_limpias", cleaning.clean_drops(landing))
    lines = lines_of_drops(cleaned)
    staged = stage_dispatch_extract(lines)
    products, locations, strategies = load_dimensions_from_lines(
        staged, mart["mart_products"], mart["mart_locations"], mart["mart_strategies"])
    products = persist("mart_products", products)
    strategies = persist("mart_strategies", strategies)
    locations = persist("mart_locations_cargadas", locations)

    distinct_lines = lines.dropDuplicates(["source_file", "line_no"])
    new = fact_ops.build_dispatch_fact(distinct_lines, products, locations, strategies,
                                       keep_line_id=True).select(*LINE, *FACT_COLUMNS)
    fact_lines = mart.get("mart_fact_lines")
    if fact_lines is None:
        fact_lines = spark.createDataFrame([], "source_file string, line_no int, id_hecho long")
    merged, fact_lines = merge_facts(mart["mart_facts"], fact_lines, new)
    merged, fact_lines = persist("mart_facts_fusionados", merged), persist("mart_fact_lines", fact_lines)

    enriched = matching.enrich_locations(locations, master)
    locations = persist("mart_locations", fact_ops.update_by_key(
        locations, enriched, "id_ubicacion", matching.GEOGRAPHY))
    scored = persist("mart_facts", fact_ops.write_back_scores(
        merged, score_pending(merged, locations, strategies, f"{out_dir}/risk_model")))

    report = _report(spark, mart, cleaned, products, locations, strategies, scored)
    return ({"mart_facts": scored, "mart_locations": locations, "mart_products": products,
             "mart_strategies": strategies, "mart_fact_lines": fact_lines}, report)


def step_count(df: DataFrame, step: str) -> DataFrame:
    """One report row: the step name and the row count of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("filas")).select(F.lit(step).alias("paso"), "filas")


def _report(spark, before, cleaned, products, locations, strategies, scored) -> DataFrame:
    parts = [
        step_count(cleaned, "lineas_limpias"),
        step_count(products.join(before["mart_products"], "id_producto", "left_anti"),
               "productos_nuevos"),
        step_count(locations.join(before["mart_locations"], "id_ubicacion", "left_anti"),
               "ubicaciones_nuevas"),
        step_count(strategies.join(before["mart_strategies"], "id_estrategia", "left_anti"),
               "estrategias_nuevas"),
        step_count(scored.join(before["mart_facts"], "id_hecho", "left_anti"), "hechos_insertados"),
        step_count(scored.where(F.col("riesgo_sal").isNotNull())
               .join(before["mart_facts"].where(F.col("riesgo_sal").isNotNull()), "id_hecho",
                     "left_anti"), "hechos_puntuados"),
        step_count(scored, "hechos_total"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_mart(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, data_dir, t) for t in MART_TABLES}


def latest_mart(spark: SparkSession, mart_dir: str, fallback: dict[str, DataFrame]
                ) -> dict[str, DataFrame]:
    """The newest written version of each mart table, or ``fallback`` where none exists."""
    out = {}
    for t in MART_TABLES:
        df = read_latest(spark, f"{mart_dir}/{t}")
        out[t] = df if df is not None else fallback[t]
    lines = read_latest(spark, f"{mart_dir}/mart_fact_lines")
    return out if lines is None else out | {"mart_fact_lines": lines}


def refresh_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nightly refresh from the folder's landing drops; returns the step report."""
    out_dir = run_dir(spark, "refresh_mart")
    _, report = refresh(spark, read_table(spark, data_dir, "landing_files"),
                        read_table(spark, data_dir, "facility_master"),
                        read_mart(spark, data_dir), out_dir)
    return report

