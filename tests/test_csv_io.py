import os

import pytest

from martflow.sources import csv_io


def test_typed_read_fails_whole_on_bad_value(spark, tmp_dir):
    header = ";".join(f.name for f in csv_io.staged_schema().fields)
    good = ";".join(["f.csv", "2"] + ["x"] * 21 + ["true"] + ["y"] * 5 + ["3", "1.5", "2.00"])
    bad = good.replace(";3;1.5;", ";3 UND;1.5;")
    path = os.path.join(tmp_dir, "extract")
    os.makedirs(path)
    with open(os.path.join(path, "part.csv"), "w", encoding="utf-8") as f:
        f.write(header + "\n" + good + "\n" + bad + "\n")
    read = csv_io.read_typed_extract(spark, path)
    for use in (read.collect, read.count, read.select("producto").collect):
        with pytest.raises(Exception) as err:
            use()
        assert "cantidades" in str(err.value) and "part.csv, line 2 of f.csv" in str(err.value)


def test_report_not_written_when_empty(spark, tmp_dir):
    df = spark.createDataFrame([], "a string")
    path = os.path.join(tmp_dir, "report")
    assert csv_io.write_csv_report(df, path) is False
    assert not os.path.exists(path)
    assert csv_io.read_csv_text(spark, path, df.columns).count() == 0


def test_report_round_trip_keeps_odd_text(spark, tmp_dir):
    # Invented values: separators, quotes, line breaks, spaces, empty and null.
    rows = [("a;b", 'say "x"', "two\nlines"), ("  lead", "", None), ("trail  ", "\r", "ok")]
    df = spark.createDataFrame(rows, "c1 string, c2 string, c3 string")
    path = os.path.join(tmp_dir, "report")
    assert csv_io.write_csv_report(df, path)
    back = csv_io.read_csv_text(spark, path, df.columns).collect()
    assert sorted(tuple(r) for r in back) == sorted(rows, key=lambda r: tuple(x or "" for x in r))
