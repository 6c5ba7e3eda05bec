import datetime as dt
import os

from pyspark.sql import functions as F

from martflow.operators import facts, loads
from martflow.plans import warehouse
from martflow.sources.tables import list_versions, read_latest, read_table, write_version


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_batch_replay_changes_no_keyed_row(spark, odd):
    batches = read_table(spark, odd, "dispatch_batches")
    once = loads.upsert_dispatch_facts(batches)
    twice = loads.upsert_dispatch_facts(batches, fact=once)
    keyed = "nro_pecosa IS NOT NULL"
    assert _rows(once.where(keyed)) == _rows(twice.where(keyed))


def test_repeated_key_rejects_whole_batch(spark):
    # Invented batches: batch 2 repeats a key, so none of its rows apply.
    rows = [(1, "N1", "S1", 5, 0), (2, "N1", "S1", 7, 1), (2, "N1", "S1", 8, 1),
            (2, "N2", "S2", 9, 0), (3, None, "S3", 1, 0), (3, "N1", "S1", 4, None)]
    df = spark.createDataFrame(rows, "batch_no int, nro_pecosa string, codigo_siga string, "
                                     "cantidad_despachada int, es_refrigerado int") \
        .withColumn("fecha_pecosa", F.lit(None).cast("date")) \
        .withColumn("fecha_creacion_registro", F.lit(None).cast("date"))
    for c in ["cod_ue", "ruc_proveedor", "estrategia", "meta"]:
        df = df.withColumn(c, F.lit(None).cast("string"))
    out = {(r["nro_pecosa"], r["codigo_siga"]): r for r in loads.upsert_dispatch_facts(df).collect()}
    assert out[("N1", "S1")]["cantidad_despachada"] == 4
    assert out[("N1", "S1")]["condicion_frio"] == "CARGA SECA"
    assert ("N2", "S2") not in out and (None, "S3") in out
    rejected = loads.rejected_batches(loads.batch_fact_rows(df)).collect()
    assert [(r["batch_no"], r["claves_repetidas"]) for r in rejected] == [(2, 1)]


def test_request_merge_replay_is_noop(spark, odd):
    rows = warehouse.upsert_facts_by_request(spark, odd)
    empty = rows.limit(0)
    once = loads.merge_request_facts(empty, rows)
    twice = loads.merge_request_facts(once, rows)
    assert _rows(once) == _rows(twice) == _rows(rows)


def test_fact_written_by_issue_month(spark, sf0001, tmp_dir):
    fact = warehouse.build_dispatch_fact(spark, sf0001)
    path = os.path.join(tmp_dir, "fact")
    facts.write_fact(fact, path)
    back = spark.read.parquet(path)
    assert back.count() == read_table(spark, sf0001, "dispatch_lines").count()
    bad = back.where(F.col("mes_emision") != (F.col("id_fecha_emision_pecosa") / 100).cast("int"))
    assert bad.count() == 0
    assert back.select("id_hecho").distinct().count() == back.count()
    assert back.where("id_hecho <= 0").count() == 0


def test_versioned_table_replace(spark, tmp_dir):
    root = os.path.join(tmp_dir, "t")
    assert read_latest(spark, root) is None
    write_version(spark.range(3), root)
    write_version(spark.range(5), root)
    assert len(list_versions(spark, root)) == 2
    assert read_latest(spark, root).count() == 5


def test_fact_keys_by_hand(spark):
    from martflow.operators.loads import resolve_fact_keys
    day = dt.date(2024, 3, 5)
    batches = spark.createDataFrame(
        [(1, "n1", "P", day, dt.date(2024, 3, 1), "D", "R", 1, "E", "M", 4), (1, "n2", None, None, day, "?", None, None, "E", None, 5)],
        "batch_no int, nro_pecosa string, codigo_siga string, fecha_pecosa date, fecha_creacion_registro date, cod_ue string, "
        "ruc_proveedor string, es_refrigerado int, estrategia string, meta string, cantidad_despachada int")
    table = lambda rows, columns: spark.createDataFrame(rows, columns)
    got = resolve_fact_keys(
        batches, table([(day,)], "fecha date"), table([(7, "P"), (8, "P"), (9, None)], "id_producto long, codigo_siga string"),
        table([(3, "D")], "id_ubicacion long, codigo_destino string"), table([(5, "R")], "id_proveedor long, ruc_proveedor string"),
        table([(1, "CARGA SECA"), (2, "REFRIGERADO")], "id_almacen long, condicion_frio string"),
        table([(6, "E", "M"), (4, "E", None)], "id_estrategia long, estrategia string, meta string")).collect()
    # The product has two members, so its row comes twice; a null goal finds no strategy.
    assert sorted(map(tuple, got), key=repr) == [
        (1, "n1", "P", 20240305, 7, 3, 5, 2, 6, 4, 4), (1, "n1", "P", 20240305, 8, 3, 5, 2, 6, 4, 4),
        (1, "n2", None, None, None, None, None, 1, None, 5, None)]
