from pathlib import Path

import pytest
from pyspark.sql import functions as F

from martflow.operators import monthly_loads
from martflow.operators.staging import stage_dispatch_extract
from martflow.sources.tables import read_table


def files_of(store):
    return {str(p): p.stat().st_mtime_ns for p in Path(store).rglob("*.parquet")}


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_several_loads_equal_one_and_rewrite_nothing(spark, odd, tmp_dir, monkeypatch):
    lines = read_table(spark, odd, "dispatch_lines")
    dims = [read_table(spark, odd, f"mart_{n}") for n in ("products", "locations", "strategies")]
    names = sorted(r[0] for r in lines.select("source_file").distinct().collect())
    early = lines.where(F.col("source_file") <= names[len(names) // 2])
    once, twice = f"{tmp_dir}/once", f"{tmp_dir}/twice"
    wanted = rows(monthly_loads.load_files(lines, *dims, once))

    monthly_loads.load_files(early, *dims, twice)
    before = files_of(twice)
    with monkeypatch.context() as stopping:  # the facts are written, but the log is not
        stopping.setattr(monthly_loads.F, "count_if", lambda _: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            monthly_loads.load_files(lines, *dims, twice)
    assert monthly_loads.stored_facts(spark, twice).select("source_file").distinct().count() == len(names) // 2 + 1
    assert rows(monthly_loads.load_files(lines, *dims, twice)) == wanted
    after = files_of(twice)
    assert before.items() <= after.items()
    assert rows(monthly_loads.load_files(lines, *dims, twice)) == wanted and files_of(twice) == after

    facts = monthly_loads.stored_facts(spark, twice)
    assert facts.select("id_hecho").distinct().count() == facts.count()
    staged = stage_dispatch_extract(lines, iso_dates=False).dropDuplicates(["source_file", "line_no"])
    totals = staged.groupBy(F.trunc("fec_emision_pecosa", "month").alias("mes")).agg(F.count("*"), F.sum("total")).collect()
    last = {mes: (n, total) for _, mes, _, _, n, total in sorted(wanted, key=lambda r: r[0])}
    assert last == {r[0]: (r[1], r[2]) for r in totals}
