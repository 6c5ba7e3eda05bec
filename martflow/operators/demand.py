"""Monthly demand per health directorate and product, and forecasts of it.

A forecast is the mean of the 12 months before it; months before the first fact of a series count
as months without demand.  Most series have few facts, so the month that opens one says little
about the next, and a mean over the months since then would repeat it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.dates import key_to_date
from martflow.session import shared_dir

SERIES = ["disa_diresa", "codigo_siga"]

#: Months that a forecast looks back on, and past months that get one.
WINDOW, PAST = 12, 12


def monthly_units(facts: DataFrame, locations: DataFrame, products: DataFrame) -> DataFrame:
    """Units per series and issue month (``t``, counted from year 0)."""
    issue = key_to_date("id_fecha_emision_pecosa")
    return (facts.where(~F.col("anulado") & issue.isNotNull())
                 .select("id_ubicacion", "id_producto", "cantidad_despachada", (F.year(issue) * 12 + F.month(issue) - 1).alias("t"))
                 .join(locations.select("id_ubicacion", "disa_diresa"), "id_ubicacion")
                 .join(products.where("codigo_siga is not null").select("id_producto", "codigo_siga"), "id_producto")
                 .groupBy(*SERIES, "t").agg(F.coalesce(F.sum("cantidad_despachada"), F.lit(0)).alias("units")))


def forecast(units: DataFrame) -> DataFrame:
    """Forecasts for the last ``PAST`` months of ``monthly_units`` and the month after them.

    Each month's units are dealt to the forecasts that look back on it, so that one aggregate
    per series and forecast month gives all of them.
    """
    shared_dir(units.sparkSession)
    units = units.checkpoint()  # few rows, used twice
    first, last = units.agg(F.coalesce(F.min("t"), F.lit(0)), F.coalesce(F.max("t"), F.lit(0))).first()
    end = last + 1
    begin = max(end - PAST, first)
    row = F.struct("t", "units")
    # Every month from the series' first fact on has a forecast, also long after its last one.
    months = F.sequence(F.greatest(F.col("t"), F.lit(begin)), F.lit(end))
    ahead = units.select(*SERIES, row.alias("of"), F.explode(months).alias("t"))
    of = F.col("of")
    looked_at = (of["t"] < F.col("t")) & (of["t"] >= F.col("t") - WINDOW)
    out = ahead.groupBy(*SERIES, "t").agg(
        F.min("of.t").alias("since"), F.coalesce(F.sum(F.when(looked_at, of["units"])), F.lit(0)).alias("before"),
        F.coalesce(F.sum(F.when(of["t"] == F.col("t"), of["units"])), F.lit(0)).alias("now"))
    return out.where("since < t").select(
        *SERIES, F.make_date(F.floor(F.col("t") / 12).cast("int"), (F.col("t") % 12 + 1).cast("int"), F.lit(1)).alias("mes"),
        F.when(F.col("t") < end, F.col("now")).cast("long").alias("unidades"), F.greatest(F.col("before") / WINDOW, F.lit(0.0)).alias("pronostico"))
