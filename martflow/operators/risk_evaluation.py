"""How well stored risk scores foretold late deliveries.

Scores have two decimals, so facts are first counted per quarter and score.  All measures follow
from these few counts, and the facts are read once and never sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.dates import days_between, key_to_date
from martflow.operators.risk import SLA_DAYS

#: Lowest score of the high and of the medium band.
HIGH, MEDIUM = 0.70, 0.40


def evaluate(facts: DataFrame, sla_days: int = SLA_DAYS) -> DataFrame:
    """One row per quarter of issue, and one with a null ``trimestre`` for all of them."""
    issue, exit_ = key_to_date("id_fecha_emision_pecosa"), key_to_date("id_fecha_salida_almacen")
    done = facts.where(~F.col("anulado") & F.col("riesgo_sal").isNotNull() & issue.isNotNull() & exit_.isNotNull())
    by_score = (done.groupBy(F.trunc(issue, "quarter").alias("trimestre"), "riesgo_sal")
                    .agg(F.count(F.lit(1)).alias("n"), F.count_if(days_between(exit_, issue) > sla_days).alias("late")))
    both = F.explode(F.array(F.struct(F.lit(False).alias("total"), F.col("trimestre")),
                             F.struct(F.lit(True).alias("total"), F.lit(None).cast("date").alias("trimestre"))))
    counts = (by_score.select(both.alias("group"), "riesgo_sal", "n", "late").groupBy("group.total", "group.trimestre", "riesgo_sal")
                      .agg(F.sum("n").alias("n"), F.sum("late").alias("late")).withColumn("in_time", F.col("n") - F.col("late")))
    lower = Window.partitionBy("total", "trimestre").orderBy("riesgo_sal").rowsBetween(Window.unboundedPreceding, -1)
    score = F.col("riesgo_sal").cast("double")
    counts = counts.withColumn("won", F.col("late") * (F.coalesce(F.sum("in_time").over(lower), F.lit(0)) + F.col("in_time") / 2))
    high, low = F.col("riesgo_sal") >= HIGH, F.col("riesgo_sal") < MEDIUM
    bands = {"alto": high, "medio": ~high & ~low, "bajo": low}
    measures = counts.groupBy("total", "trimestre").agg(
        F.sum("n").alias("evaluados"), F.sum("late").alias("tardios"),
        F.try_divide(F.sum("won"), (F.sum("late") * F.sum("in_time")).cast("double")).alias("auc"),
        (F.sum(F.col("late") * F.pow(score - 1, F.lit(2)) + F.col("in_time") * F.pow(score, F.lit(2))) / F.sum("n")).alias("brier"),
        *[F.sum(F.when(inside, F.col(c)).otherwise(0)).alias(name + suffix)
          for name, inside in bands.items() for c, suffix in (("n", ""), ("late", "_tardios"))])
    # The row for all facts is there even when there are none.
    total = facts.sparkSession.range(1).select(F.lit(True).alias("total")).join(measures.where("total"), "total", "left")
    whole = [c for c in measures.columns if c not in ("total", "trimestre", "auc", "brier")]
    return measures.where("not total").unionByName(total.na.fill(0, whole)).drop("total")
