import os

from pyspark.sql import functions as F

from martflow.plans import landing, streams
from martflow.sources.tables import read_table
from martflow.streaming import ingest


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_equals_batch_clean(spark, odd):
    got = streams.ingest_new_drops(spark, odd)
    want = landing.clean_raw_drops(spark, odd)
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_ingest_second_run_adds_nothing(spark, sf0001, tmp_dir):
    src = read_table(spark, sf0001, "landing_files")
    land = os.path.join(tmp_dir, "landing")
    out, ck = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ck")
    src.limit(3).write.mode("append").parquet(land)
    ingest.run_ingest(spark, land, out, ck)
    first = ingest.ingested_rows(spark, out).count()
    ingest.run_ingest(spark, land, out, ck)
    assert ingest.ingested_rows(spark, out).count() == first
    # New drops arrive: only they are cleaned.
    src.exceptAll(src.limit(3)).write.mode("append").parquet(land)
    ingest.run_ingest(spark, land, out, ck)
    want = landing.clean_raw_drops(spark, sf0001)
    got = ingest.ingested_rows(spark, out)
    assert _rows(got.select(*want.columns)) == _rows(want)
    log = ingest.processed_files(spark, out)
    assert log.count() == src.count() == log.select("file_name").distinct().count()


def test_replayed_batch_is_idempotent(spark, sf0001, tmp_dir):
    src = read_table(spark, sf0001, "landing_files")
    out = os.path.join(tmp_dir, "out")
    ingest.clean_batch(spark, src, 0, out)
    n = ingest.ingested_rows(spark, out).count()
    ingest.clean_batch(spark, src, 0, out)
    assert ingest.ingested_rows(spark, out).count() == n
    ingest.clean_batch(spark, src, 1, out)
    assert ingest.ingested_rows(spark, out).count() == n


def test_empty_landing_is_noop(spark, sf0001, tmp_dir):
    src = read_table(spark, sf0001, "landing_files")
    land = os.path.join(tmp_dir, "landing")
    src.limit(0).write.parquet(land)
    out, ck = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ck")
    ingest.run_ingest(spark, land, out, ck)
    assert ingest.ingested_rows(spark, out).count() == 0
