"""Batch load, member repair, line quarantine, supplier report and dashboard cube."""

import pytest
from pyspark.sql import functions as F

from martflow.plans import dashboard, logistics, upkeep
from martflow.schema import RAW_COLUMNS
from martflow.sources.tables import read_latest, read_table
from tests.oracle import duck, rows_equal

CASES = [
    (logistics.load_logistics_mart, logistics.LOAD_LOGISTICS_MART_SQL),
    (logistics.kpi_supplier_fill_rate, logistics.KPI_SUPPLIER_FILL_RATE_SQL),
    (dashboard.dashboard_cube, dashboard.DASHBOARD_CUBE_SQL),
    (upkeep.merge_duplicate_members, upkeep.MERGE_DUPLICATE_MEMBERS_SQL),
    (upkeep.quarantine_staged_lines, upkeep.QUARANTINE_STAGED_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    rows_equal(job(spark, data_dir), duck(data_dir), sql)


def test_replaying_the_last_batch_changes_nothing(spark, odd, tmp_dir):
    tables = [read_table(spark, odd, t) for t in ("dispatch_batches", "mart_products", "mart_locations", "mart_strategies")]
    last = tables[0].where(F.col("batch_no") == tables[0].agg(F.max("batch_no")).first()[0])
    once = logistics.load_batches(*tables, f"{tmp_dir}/once")
    twice = logistics.load_batches(tables[0].unionByName(last), *tables[1:], f"{tmp_dir}/twice")
    assert once.count() and once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()
    assert read_latest(spark, f"{tmp_dir}/once/staging").isEmpty()


def test_merging_members_twice_changes_nothing(spark, odd, tmp_dir):
    dimensions = {name: read_table(spark, odd, f"mart_{name}") for name in upkeep.NATURAL_KEYS}
    once = upkeep.merge_members(read_table(spark, odd, "mart_facts"), dimensions, f"{tmp_dir}/once")
    kept = {name: spark.read.parquet(f"{tmp_dir}/once/{name}") for name in dimensions}
    assert kept["products"].count() < dimensions["products"].count()
    twice = upkeep.merge_members(once, kept, f"{tmp_dir}/twice")
    assert once.exceptAll(twice.select(*once.columns)).isEmpty()


def test_checking_lines_shuffles_only_copies(spark):
    # Made-up lines: every cell holds the line's number, and the last line occurs twice.
    numbers = spark.createDataFrame([(0,), (1,), (2,), (2,)], "n int")
    lines = numbers.select(F.lit("f").alias("source_file"), F.col("n").alias("line_no"),
                           *[F.col("n").cast("string").alias(c) for c in RAW_COLUMNS])
    members = [numbers.select(F.col("n").cast("string").alias(c)).distinct() for c in ("codigo_siga", "codigo_destino", "estrategia")]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        checked = upkeep.checked_lines(lines, *members)
        assert sorted(r.line_no for r in checked.collect()) == [0, 1, 2]
        assert "SortMergeJoin" not in checked._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
