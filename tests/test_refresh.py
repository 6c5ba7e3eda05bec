import os

from pyspark.sql import functions as F

from martflow.plans import refresh
from martflow.sources.tables import read_table


def test_refresh_replay_changes_nothing(spark, sf0001, tmp_dir):
    landing = read_table(spark, sf0001, "landing_files")
    master = read_table(spark, sf0001, "facility_master")
    mart0 = refresh.read_mart(spark, sf0001)
    mart1, rep1 = refresh.refresh(spark, landing, master, mart0, os.path.join(tmp_dir, "m1"))
    steps = {r["paso"]: r["filas"] for r in rep1.collect()}
    assert steps["hechos_total"] == mart0["mart_facts"].count() + steps["hechos_insertados"]
    assert mart1["mart_facts"].where("riesgo_sal IS NULL").join(
        mart1["mart_locations"], "id_ubicacion").join(
        mart1["mart_strategies"], "id_estrategia").count() == 0
    mart2, rep2 = refresh.refresh(spark, landing, master, mart1, os.path.join(tmp_dir, "m2"))
    again = {r["paso"]: r["filas"] for r in rep2.collect()}
    assert again["hechos_insertados"] == 0 and again["hechos_puntuados"] == 0
    for t in refresh.MART_TABLES:
        a, b = mart1[t], mart2[t]
        assert a.count() == b.count()
        assert a.exceptAll(b.select(*a.columns)).count() == 0, t


def test_scored_rows_keep_their_score(spark, sf0001, tmp_dir):
    landing = read_table(spark, sf0001, "landing_files")
    master = read_table(spark, sf0001, "facility_master")
    mart0 = refresh.read_mart(spark, sf0001)
    mart1, _ = refresh.refresh(spark, landing, master, mart0, os.path.join(tmp_dir, "m"))
    before = mart0["mart_facts"].where("riesgo_sal IS NOT NULL").select("id_hecho", "riesgo_sal")
    after = mart1["mart_facts"].select("id_hecho", "riesgo_sal")
    assert before.exceptAll(after).count() == 0


def test_lines_of_one_key_keep_their_facts(spark, sf0001):
    base = read_table(spark, sf0001, "mart_facts")
    one = base.limit(1).drop("id_hecho", "cantidad_despachada").withColumn("riesgo_sal", F.lit(None).cast("decimal(5,2)"))
    none = spark.createDataFrame([], "source_file string, line_no int, id_hecho long")

    def lines(file, numbers):
        rows = spark.createDataFrame([(file, n, n * 10) for n in numbers], "source_file string, line_no int, cantidad_despachada int")
        return rows.join(one).withColumn("id_hecho", F.lit(0).cast("long"))

    found = lambda df: sorted((r.id_hecho, r.cantidad_despachada) for r in df.collect())
    a, b = lines("a.csv", range(2, 14)), lines("b.csv", range(2, 5))
    merged, known = refresh.merge_facts(base, none, a)
    merged, known = merged.checkpoint(), known.checkpoint()
    replayed, _ = refresh.merge_facts(merged, known, a)
    assert found(replayed) == found(merged)
    both, _ = refresh.merge_facts(merged, known, b)
    at_once, _ = refresh.merge_facts(base, none, a.unionByName(b))
    assert found(both) == found(at_once)
    assert both.count() == base.count() + 15
