import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from martflow.functions import codes, dates, numbers, text


def _one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_dmy_dates(spark):
    rows = [("5/3/2024",), ("05/03/2024",), (" 5/3/2024\t",), ("31/02/2024",), ("2024-03-05",),
            ("NA",), (None,), ("1/1/20245",)]
    got = _one(spark, dates.parse_dmy("s"), "s string", rows)
    d = dt.date(2024, 3, 5)
    assert got == [d, d, d, None, None, None, None, None]
    iso = _one(spark, dates.parse_dmy_or_iso("s"), "s string", rows)
    assert iso[4] == d and iso[3] is None


def test_date_keys(spark):
    rows = [(20240229,), (20230229,), (-1,), (0,), (None,), (2024011,)]
    got = _one(spark, dates.key_to_date("k"), "k int", rows)
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None]
    back = _one(spark, dates.date_key(F.lit(dt.date(2024, 1, 5))), "k int", [(1,)])
    assert back == [20240105]


def test_negative_lead_time_kept(spark):
    got = _one(spark, dates.days_between(dates.key_to_date("a"), dates.key_to_date("b")),
               "a int, b int", [(20240101, 20240110)])
    assert got == [-9]


def test_padded_month(spark):
    got = _one(spark, dates.month_name_padded("d"), "d date",
               [(dt.date(2024, 5, 1),), (dt.date(2024, 9, 1),)])
    assert got == ["May      ", "September"]


def test_risk_band_edges(spark):
    rows = [(Decimal("0.39"),), (Decimal("0.40"),), (Decimal("0.69"),), (Decimal("0.70"),), (None,)]
    got = _one(spark, codes.risk_band("s"), "s decimal(5,2)", rows)
    assert got == ["BAJO RIESGO", "RIESGO MEDIO", "RIESGO MEDIO", "ALTO RIESGO", "BAJO RIESGO"]


def test_half_even_rounding_on_doubles(spark):
    # x * 100 rounded to even on doubles: 2.675 * 100 is exactly 267.5, so it goes to 268.
    rows = [(0.125,), (0.375,), (2.675,), (-0.004,), (1.005,)]
    got = _one(spark, numbers.round_half_even_2("x"), "x double", rows)
    assert got == [0.12, 0.38, 2.68, 0.0, 1.0]
    assert str(got[3]) == "0.0"


def test_exact_ratio_rounding(spark):
    rows = [(1, 8), (107, 40), (-107, 40), (2, 3), (5, 0)]
    got = _one(spark, numbers.ratio_rounded("n", "d"), "n long, d long", rows)
    assert got == [0.13, 2.68, -2.68, 0.67, None]
    pct = _one(spark, numbers.ratio_rounded("n", "d", scale=100), "n long, d long", [(1, 3)])
    assert pct == [33.33]


def test_lenient_and_strict_numbers(spark):
    rows = [("1,200",), ("12 UND",), ("0,5",), (" 5",), ("1e3",), (None,), ("",), ("-2.5",)]
    got = _one(spark, numbers.lenient_double("s"), "s string", rows)
    assert got == [0.0, 0.0, 0.0, 5.0, 1000.0, 0.0, 0.0, -2.5]
    ints = _one(spark, numbers.int_or_null("s"), "s string", [(" 42 ",), ("4.0",), ("+7",)])
    assert ints == [42, None, 7]


def test_null_tokens_and_sanitize(spark):
    rows = [("NA",), (" NA ",), ("",), ("null",), ("a\r\nb",), (" x　",), ("  ",)]
    nulls = _one(spark, text.null_tokens("s"), "s string", rows)
    assert nulls == [None, " NA ", None, None, "a\r\nb", " x　", "  "]
    clean = _one(spark, text.sanitize("s"), "s string", rows)
    assert clean == ["NA", "NA", "", "null", "a  b", "x", ""]


def test_blank(spark):
    got = _one(spark, text.is_blank("s"), "s string", [(None,), ("",), (" \t",), ("x",)])
    assert got == [True, True, True, False]


def test_business_key_keeps_positions(spark):
    got = _one(spark, text.business_key("a", "b", "c"), "a string, b string, c string",
               [("1", None, "3"), (None, None, None), (" 1", "2", "3")])
    assert got == ["1__3", "__", " 1_2_3"]


def test_warehouse_and_cold_chain(spark):
    flags = [("SI",), ("DARES - REFRIGERADOS",), ("NO",), ("Si",), (None,), ("N.A.",)]
    assert _one(spark, codes.warehouse_id("f"), "f string", flags) == [2, 2, 1, 1, 1, 1]
    labels = _one(spark, codes.cold_chain_label("f"), "f int", [(1,), (0,), (None,)])
    assert labels == ["REFRIGERADO", "CARGA SECA", "CARGA SECA"]


def test_strict_integer_fails_with_column_and_value(spark):
    df = spark.createDataFrame([("12",), ("1,200",)], "c string")
    try:
        df.select(numbers.strict_integer("c", "cantidad")).collect()
    except Exception as err:
        assert "cantidad" in str(err) and "1,200" in str(err)
    else:
        raise AssertionError("a bad integer must fail the job")
