"""Quarterly models: later facts change no earlier version.  The facts are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from martflow.operators import risk_versions

CATEGORIES = "id_ubicacion long, departamento string, provincia string"


@pytest.fixture(scope="module")
def star(spark):
    rng, rows = random.Random(6), []
    for i in range(600):
        month, place = rng.randint(0, 11), rng.randint(1, 4)
        issue = 20240000 + (month + 1) * 100 + rng.randint(1, 28)
        late = rng.random() < place / 5
        left = (month + 1 + late) % 12 + 1
        exit_ = 20240000 + 10000 * (month + 1 + late > 11) + left * 100 + 1 if rng.random() < 0.8 else None
        rows.append((i, place, 1, issue if i % 50 else -1, exit_, i % 17 == 0, i % 9, None if i % 11 == 0 else float(i), None))
    facts = spark.createDataFrame(rows, "id_hecho long, id_ubicacion long, id_estrategia long, id_fecha_emision_pecosa int, "
                                  "id_fecha_salida_almacen int, anulado boolean, cantidad_despachada int, monto_total double, riesgo_sal double")
    locations = spark.createDataFrame([(i, f"D{i % 2}", None if i == 3 else f"P{i}") for i in range(1, 5)], CATEGORIES)
    return facts, locations, spark.createDataFrame([(1, "E")], "id_estrategia long, estrategia string")


def scores(star, store, until=99999999):
    facts = star[0].where(F.col("id_fecha_emision_pecosa") < until)
    return {r.id_hecho: tuple(r) for r in risk_versions.score_quarters(facts, *star[1:], store).collect()}


def test_later_facts_change_no_earlier_version(star, tmp_dir):
    early = scores(star, f"{tmp_dir}/early", until=20240900)
    every = scores(star, f"{tmp_dir}/every")
    assert early and len(every) > len(early)
    for i, row in early.items():
        if row[1].month <= 7:
            assert every[i] == row
    again = scores(star, f"{tmp_dir}/every")
    assert again == every
    assert all(0 <= row[5] <= 1 for row in every.values())


def test_one_class_gives_plain_scores(star, tmp_dir):
    facts, *dims = star
    issue = F.col("id_fecha_emision_pecosa")
    for left, score in ((20240315, 1.0), (20240203, 0.0)):  # all late, and all in time
        learned = facts.where(issue.between(20240105, 20240128) | (issue > 20240700)).withColumn(
            "id_fecha_salida_almacen", F.when(issue < 20240200, left))
        got = scores((learned, *dims), f"{tmp_dir}/{left}")
        assert got and {float(row[5]) for row in got.values()} == {score}
    assert scores((facts.limit(0), *dims), tmp_dir) == {}
