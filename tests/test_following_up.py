import datetime as dt

import pytest
from pyspark.sql import functions as F

from martflow.operators import batch_ledger, demand, lots, request_history
from martflow.plans import follow_up
from martflow.schema import RAW_COLUMNS
from martflow.sources.tables import read_table


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_batches_in_several_runs_equal_one(spark, odd, tmp_dir, monkeypatch):
    batches, *dims = [read_table(spark, odd, t) for t in (
        "dispatch_batches", "mart_products", "mart_locations", "mart_strategies")]
    once, pieces = f"{tmp_dir}/once", f"{tmp_dir}/pieces"
    wanted = rows(batch_ledger.load_new_batches(batches, *dims, once))
    numbers = sorted(r[0] for r in batches.select("batch_no").distinct().collect())
    batch_ledger.load_new_batches(batches.where(F.col("batch_no") <= numbers[0]), *dims, pieces)
    with monkeypatch.context() as stopping:  # facts are written, but members and the log are not
        stopping.setattr(batch_ledger, "new_members", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            batch_ledger.load_new_batches(batches, *dims, pieces)
    batch_ledger.load_new_batches(batches.where(F.col("batch_no") <= numbers[len(numbers) // 2]), *dims, pieces)
    assert rows(batch_ledger.load_new_batches(batches, *dims, pieces)) == wanted
    assert rows(batch_ledger.load_new_batches(batches, *dims, pieces)) == wanted
    facts = [rows(batch_ledger.current_facts(batch_ledger.stored(spark, s, "facts")).select(*batch_ledger.FACT_KEY, *batch_ledger.VALUES))
             for s in (once, pieces)]
    assert facts[0] == facts[1] and len(facts[0]) == max(r[-1] for r in wanted)


def test_history_by_hand_and_in_pieces(spark, tmp_dir):
    feed = [(1, "a", "X", None, "n1"), (2, "a", "X", None, None), (3, "b", None, None, None), (4, "a", "Y", None, "n2"),
            (5, "a", "X", None, None), (6, "b", None, None, "n3"), (9, "a", "X", None, "n4"), (12, "b", "X", "Z", None)]
    requests = spark.createDataFrame([(f, k, None, None, s, e, n) for f, k, s, e, n in feed],
                                     "fila long, nrocd string, codmef string, codigosiga string, situacion string, estadodespacho string, nropecosa string")
    wanted = sorted([("a__", 1, "X", None, "n1", 1, 4, 2), ("a__", 2, "Y", None, "n2", 4, 5, 1), ("a__", 3, "X", None, "n4", 5, None, 2),
                     ("b__", 1, None, None, "n3", 3, 12, 2), ("b__", 2, "X", "Z", None, 12, None, 1)], key=repr)
    for slice_rows in (1, 3, 1000):
        store = f"{tmp_dir}/{slice_rows}"
        for until in (0, 2, 5, 5, 12):
            history = request_history.add_to_history(requests.where(F.col("fila") <= until), store, slice_rows)
        assert rows(history) == wanted
        assert rows(request_history.add_to_history(requests, f"{store}-once", slice_rows)) == wanted


def test_lots_by_hand(spark):
    def line(n, **cells):
        given = {"codigo_siga": "P", "lotes": "L1", "codigo_destino": "D", "cantidades": "5", "anulados": "NO"} | cells
        return ("f", n, *[given.get(c) for c in RAW_COLUMNS])
    lines = [line(2, **{lots.EXIT: "02/01/2024"}), line(2, **{lots.EXIT: "02/01/2024"}), line(3, lotes=" l\t1 "), line(4, anulados="SI"),
             line(5, lotes=None), line(6, codigo_destino=None, anulados="SI", **{lots.EXIT: "03/01/2024"})]
    df = spark.createDataFrame(lines, "source_file string, line_no int, " + ", ".join(f"{c} string" for c in RAW_COLUMNS))
    places = spark.createDataFrame([(2, "D", "two", "x"), (1, "D", "one", "y"), (3, None, "none", "z")],
                                   "id_ubicacion long, codigo_destino string, punto_destino string, departamento string")
    assert rows(lots.trace_lots(df, places)) == sorted([
        ("P", "L1", "D", "one", "y", 5, 5, dt.date(2024, 1, 2), dt.date(2024, 1, 2), None, None),
        ("P", "L1", None, None, None, 5, 0, dt.date(2024, 1, 3), dt.date(2024, 1, 3), None, None)], key=repr)
    assert [r.line_no for r in lots.untraceable_lines(df).collect()] == [5]


def test_forecast_of_equal_months_and_against_the_month_before(spark, sf001):
    units = spark.createDataFrame([("d", "p", t, 7) for t in range(24276, 24300)], "disa_diresa string, codigo_siga string, t int, units long")
    assert {(r.unidades, r.pronostico) for r in demand.forecast(units).collect()} == {(7, 7.0), (None, 7.0)}
    found = {(r[0], r[1], r.mes): r for r in follow_up.forecast_product_demand(spark, sf001).collect()}
    own = naive = 0
    months = demand.monthly_units(*[read_table(spark, sf001, t) for t in ("mart_facts", "mart_locations", "mart_products")])
    known = {(r[0], r[1], dt.date(r.t // 12, r.t % 12 + 1, 1)): r.units for r in months.collect()}
    for (place, product, month), row in found.items():
        if row.unidades is not None:
            before = (month - dt.timedelta(days=1)).replace(day=1)
            own += (row.pronostico - row.unidades) ** 2
            naive += (known.get((place, product, before), 0) - row.unidades) ** 2
    assert 0 < own <= naive


def test_evaluation_without_facts_has_one_row(spark, odd):
    from martflow.operators.risk_evaluation import evaluate
    (row,) = evaluate(read_table(spark, odd, "mart_facts").limit(0)).collect()
    assert tuple(row) == (None, 0, 0, None, None, 0, 0, 0, 0, 0, 0)
