"""Late-delivery models retrained every quarter, each on what was known by then.

A version is the first day of a quarter.  Its rates and its forest are learned from deliveries
that had left the warehouse before that day, and are stored together; the facts issued in the
quarter are scored from the stored copy.  A stored version is never trained again, so later
facts change no earlier one.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.dates import days_between, key_to_date
from martflow.operators import risk
from martflow.schema import SCORE_TYPE
from martflow.session import run_dir
from martflow.sources.tables import folder_exists, folder_names


def deliveries(facts: DataFrame, locations: DataFrame, strategies: DataFrame) -> DataFrame:
    """Facts with a real issue date, their quarter, exit date and label (null if none is known)."""
    issue, exit_ = key_to_date("id_fecha_emision_pecosa"), key_to_date("id_fecha_salida_almacen")
    late = (days_between(exit_, issue) > risk.SLA_DAYS).cast("int")
    return (risk.with_categories(facts, locations, strategies).where(issue.isNotNull())
                .withColumn("version", F.trunc(issue, "quarter")).withColumn("salida", exit_)
                .withColumn("label", F.when(~F.col("anulado"), late)))


def rates_by_version(known: DataFrame, last: datetime.date) -> DataFrame:
    """The rates of every version up to ``last``, from one count per category and exit quarter.

    A quarter's counts enter all later versions, so no version reads the deliveries again.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("categoria"))
                                for f in risk.RATE_FEATURES])).alias("c")
    counts = (known.select(F.trunc("salida", "quarter").alias("quarter"), "label", cells)
                   .where(F.col("c.categoria").isNotNull() & (F.col("quarter") < F.lit(last)))
                   .groupBy("quarter", "c.feature", "c.categoria")
                   .agg(F.sum("label").alias("tardios"), F.count(F.lit(1)).alias("filas")))
    later = F.explode(F.expr("sequence(quarter + interval 3 months, date'%s', interval 3 months)" % last))
    return (counts.select(later.alias("version"), "feature", "categoria", "tardios", "filas")
                  .groupBy("version", "feature", "categoria").agg(F.sum("tardios").alias("tardios"), F.sum("filas").alias("filas"))
                  .select("version", "feature", "categoria", (F.col("tardios") / F.col("filas")).alias("tasa"), "filas"))


def save_version(model: PipelineModel, rates: DataFrame, store: str, version: datetime.date) -> None:
    """Store a model with its rates; the version counts once the rates, written last, are complete."""
    folder = f"{store}/{version}/{uuid.uuid4().hex}"
    model.save(f"{folder}/model")
    rates.write.parquet(f"{folder}/rates")


def load_version(spark: SparkSession, store: str, version: datetime.date) -> tuple[PipelineModel, DataFrame] | None:
    """The stored model and rates of a version, or None; unfinished attempts are passed over."""
    for name in sorted(folder_names(spark, f"{store}/{version}")):
        folder = f"{store}/{version}/{name}"
        if folder_exists(spark, f"{folder}/rates/_SUCCESS"):
            return PipelineModel.load(f"{folder}/model"), spark.read.parquet(f"{folder}/rates")
    return None


def trained_on(known: DataFrame, rates: DataFrame) -> PipelineModel:
    """A forest that depends on the rows alone, not on how other rows deal them to tasks."""
    spark = known.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    features = risk.feature_frame(known, rates)
    return risk.train_model(features.repartition(tasks, "id_hecho").sortWithinPartitions("id_hecho"))


def score_quarters(facts: DataFrame, locations: DataFrame, strategies: DataFrame, store: str) -> DataFrame:
    """Scores of all facts, each by the model stored for the quarter of its issue.

    Versions that ``store`` lacks are trained and saved first.  A quarter before which no
    delivery was known gives no rows.
    """
    spark = facts.sparkSession
    folder = run_dir(spark, "risk_versions")
    found = deliveries(facts, locations, strategies)
    found.write.partitionBy("version").parquet(f"{folder}/deliveries")
    rows = spark.read.schema(found.schema).parquet(f"{folder}/deliveries")
    known = rows.where("label is not null")
    quarters = sorted(r.version for r in rows.select("version").distinct().collect())
    if not quarters:
        return _no_scores(spark)
    rates = rates_by_version(known, quarters[-1])
    rates.write.partitionBy("version").parquet(f"{folder}/rates")
    rates = spark.read.schema(rates.schema).parquet(f"{folder}/rates")
    for version in quarters:
        if load_version(spark, store, version) is None:
            by_then = known.where(F.col("salida") < F.lit(version))
            if by_then.isEmpty():
                continue
            own = rates.where(F.col("version") == F.lit(version)).drop("version")
            save_version(trained_on(by_then, own), own, store, version)
        model, saved = load_version(spark, store, version)
        features = risk.feature_frame(rows.where(F.col("version") == F.lit(version)), saved)
        scored = risk.class_one_probability(model.transform(features))
        scored.select("id_hecho", F.lit(version).alias("version"), *risk.RATE_FEATURES.values(),
                      F.round("_p", 2).cast(SCORE_TYPE).alias("riesgo_sal"), "label").write.parquet(f"{folder}/scores/{version}")
    done = folder_names(spark, f"{folder}/scores")
    return spark.read.parquet(*[f"{folder}/scores/{name}" for name in done]) if done else _no_scores(spark)


def _no_scores(spark: SparkSession) -> DataFrame:
    rates = ", ".join(f"{c} double" for c in risk.RATE_FEATURES.values())
    return spark.createDataFrame([], f"id_hecho long, version date, {rates}, riesgo_sal decimal(5,2), label int")
