from pyspark.sql import functions as F

from martflow.operators.numbering import number_rows, rank_within_key


def test_dense_numbering_is_exact_and_partition_free(spark):
    # A third of the rows share one key, to check a hot key is ranked correctly.
    df = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(
            F.concat(F.lit("k"), (F.col("id") % 97).cast("string"))).alias("key"),
        F.col("id").alias("ord"))
    for parts in (1, 3, 8):
        got = number_rows(df, ["key", "ord"], out="n", num_partitions=parts).collect()
        ordered = sorted((r["key"], r["ord"]) for r in got)
        by_n = [(r["key"], r["ord"]) for r in sorted(got, key=lambda r: r["n"])]
        assert by_n == ordered
        assert sorted(r["n"] for r in got) == list(range(1, 3001))


def test_rank_within_key_counts_across_partitions(spark):
    # A third of the rows share one key and some have none.
    rows = [("hot" if i % 3 == 0 else None if i % 11 == 0 else f"k{i % 97}", i) for i in range(3000)]
    expected, seen = {}, {}
    for key, i in rows:
        expected[i] = seen[key] = seen.get(key, 0) + 1
    df = spark.createDataFrame(rows, "key string, ord long")
    for parts in (1, 3, 16):
        ranked = rank_within_key(df, "key", ["ord"], num_partitions=parts).collect()
        assert {r["ord"]: r["ocurrencia"] for r in ranked} == expected
        assert len(ranked) == len(rows)


def test_numbering_starts_where_asked(spark):
    got = number_rows(spark.range(5).withColumnRenamed("id", "v"), ["v"], out="n", start=41)
    assert sorted(r["n"] for r in got.collect()) == [41, 42, 43, 44, 45]
