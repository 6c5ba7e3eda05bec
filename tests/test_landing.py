import csv
import datetime as dt
import io

import pandas as pd
import pytest

from martflow.functions.text import NULL_TOKENS
from martflow.operators import cleaning
from martflow.plans import landing as jobs
from martflow.schema import RAW_COLUMNS
from martflow.sources.tables import read_table

HEADER = ";".join(["DISA_DIRESA", "Codigo Destino", "Punto_Destino", "Estrategias", "Responsable",
                   "Año_CD"] + [f"C{i}" for i in range(7, 18)]
                  + ["Fecha Entrega Cargo PECOSA"] + [f"C{i}" for i in range(19, 38)])


def _line(*first, width=37):
    cells = list(first) + [""] * (width - len(first))
    return ";".join(cells)


def made_up_landing():
    # Invented drops for the test: odd encodings, quoting, blank and malformed lines.
    utf8_bom = ("﻿" + HEADER + "\r\n" + _line("Dirección", "001", '"A;B"', "NA") + "\r\n"
                + _line(" x ", "002", '"say ""hi"""', "N/A") + "\r\n"
                + ";" * 36 + "\r\n"
                + _line("a", "003", '"two\r\nlines"') + "\r\n").encode("utf-8")
    cp1252 = (HEADER + "\r\n" + _line("Año €", "004") + "\r\n").encode("cp1252")
    latin1_only = (HEADER + "\r\n" + _line("x", "005") + "\r\n").encode("cp1252") + b"\x81\r\n"
    lenient_long = (HEADER + "\r\n" + _line("ok", "006") + "\r\n" + _line("long", "007", width=39)
                    + "\r\n" + "short;008\r\n").encode("utf-8")
    strict_long = (HEADER + "\r\n" + _line("ok", "009") + "\r\n"
                   + _line("long", "010", width=38) + "\r\n").encode("utf-8")
    files = [("a_utf8.csv", utf8_bom), ("b_cp1252.csv", cp1252), ("c_latin.csv", latin1_only),
             ("REPORTE_CD1_d.csv", lenient_long), ("e_strict.csv", strict_long),
             ("f_empty.csv", b"")]
    t0 = dt.datetime(2024, 1, 1)
    return pd.DataFrame({"file_name": [f for f, _ in files],
                         "arrived_at": [t0 + dt.timedelta(hours=i) for i in range(len(files))],
                         "content": [bytearray(b) for _, b in files]})


def plain_python_clean(pdf: pd.DataFrame) -> list[tuple]:
    """Plain-Python statement of the cleaning rules, one file at a time."""
    out = []
    for name, content in zip(pdf.file_name, pdf.content):
        raw = bytes(content)
        for enc in ("utf-8", "cp1252", "latin-1"):
            try:
                text = raw.decode(enc)
                break
            except UnicodeDecodeError:
                continue
        text = text.removeprefix("﻿")
        recs = list(csv.reader(io.StringIO(text, newline=""), delimiter=";", quotechar='"'))
        if not recs:
            continue
        header, data = recs[0], recs[1:]
        lenient = any(k in name.lower() for k in ("cd1", "dataset"))
        bad = [r for r in data if len(r) > len(header)]
        if bad and not lenient:
            continue
        for i, r in enumerate(data, start=1):
            if len(r) > len(header):
                continue
            cells = []
            for j in range(37):
                v = r[j] if j < len(r) else None
                if v is not None and v in NULL_TOKENS:
                    v = None
                if v is not None:
                    v = v.replace("\r", " ").replace("\n", " ").strip()
                cells.append(v)
            if all(v is None or v.strip() == "" for v in cells):
                continue
            out.append((name, i, *cells))
    return sorted(out, key=repr)


@pytest.fixture()
def landing(spark):
    return spark.createDataFrame(made_up_landing())


def test_clean_matches_plain_python(spark, landing):
    got = sorted([tuple(r) for r in cleaning.clean_drops(landing).collect()], key=repr)
    assert got == plain_python_clean(made_up_landing())


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_clean_matches_plain_python_on_tables(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = sorted([tuple(r) for r in jobs.clean_raw_drops(spark, data_dir).collect()], key=repr)
    pdf = read_table(spark, data_dir, "landing_files").toPandas()
    assert got == plain_python_clean(pdf)


def test_encodings_and_policy(spark, landing):
    enc = {r["file_name"]: (r["encoding"], r["has_bom"]) for r in landing.select(
        "file_name", jobs.detect_encoding("content").alias("encoding"),
        jobs.has_bom("content").alias("has_bom")).collect()}
    assert enc["a_utf8.csv"] == ("utf-8", True)
    assert enc["b_cp1252.csv"] == ("cp1252", False)
    assert enc["c_latin.csv"] == ("latin-1", False)
    pol = {r["file_name"]: (r["lenient"], r["bad_records"], r["outcome"])
           for r in cleaning.split_malformed(cleaning.policy_files(landing)).collect()}
    assert pol["REPORTE_CD1_d.csv"] == (True, 1, "skipped_lines")
    assert pol["e_strict.csv"] == (False, 1, "failed")
    assert pol["a_utf8.csv"] == (False, 0, "ok")
    rej = cleaning.rejected_records(cleaning.policy_files(landing)).collect()
    assert sorted((r["file_name"], r["record_no"]) for r in rej) == [
        ("REPORTE_CD1_d.csv", 2), ("e_strict.csv", 2)]


def test_cp1252_decoding(spark, landing):
    rows = cleaning.clean_drops(landing).where("file_name = 'b_cp1252.csv'").collect()
    assert rows[0]["disa_diresa"] == "Año €"


def test_raw_records_keep_spaces_and_null_tokens(spark, landing):
    rows = {(r["file_name"], r["record_no"]): r for r in cleaning.raw_records(landing).collect()}
    r = rows[("a_utf8.csv", 2)]
    assert r["disa_diresa"] == " x " and r["estrategias"] is None
    assert r["punto_destino"] == 'say "hi"'
    assert rows[("a_utf8.csv", 1)]["punto_destino"] == "A;B"
    assert rows[("a_utf8.csv", 4)]["punto_destino"] == "two\r\nlines"
    assert ("a_utf8.csv", 3) in rows
    kept = {(r["file_name"], r["record_no"])
            for r in cleaning.raw_records(landing, drop_empty=True).collect()}
    assert ("a_utf8.csv", 3) not in kept and ("a_utf8.csv", 2) in kept


def test_headers(spark, landing):
    h = {(r["file_name"], r["posicion"]): r for r in cleaning.source_headers(landing).collect()}
    assert h[("a_utf8.csv", 2)]["columna"] == "codigo_destino"
    assert h[("a_utf8.csv", 6)]["columna"] == "anio_cd"
    assert h[("a_utf8.csv", 18)]["staged"] is False
    assert h[("a_utf8.csv", 17)]["staged"] is True


def test_header_column_names(spark):
    df = spark.createDataFrame([("AñoPECOSA",), ("MESPECOSA",), ("Fec_emisión_PECOSA",),
                                ("CANTIDADES",), ("Codigo Destino",)], "h string")
    got = [r[0] for r in df.select(cleaning.header_column("h")).collect()]
    assert got == ["anio_pecosa", "mes_pecosa", "fec_emision_pecosa", "cantidades",
                   "codigo_destino"]


def test_sanitize_idempotent(spark, odd):
    once = jobs.sanitize_cells(spark, odd)
    twice = jobs.sanitize_text_columns(once)
    assert once.exceptAll(twice).count() == 0


def test_sanitize_matches_sql(spark, odd):
    from tests.oracle import duck, rows_equal
    rows_equal(jobs.sanitize_cells(spark, odd), duck(odd), jobs.SANITIZE_CELLS_SQL)


def test_raw_columns_width():
    assert len(RAW_COLUMNS) == 37


def test_headers_map_alike_in_any_encoding_and_place(spark):
    names = ["AñoPECOSA", "Fec llegada de producto", "FEC de llegada a destino según DARES", "Cantidades"]
    files = [(f"{code}{step}", dt.datetime(2024, 1, 1), bytearray(";".join(names[::step]).encode(code)))
             for code in ("utf-8", "utf-8-sig", "cp1252") for step in (1, -1)]
    landing = spark.createDataFrame(files, "file_name string, arrived_at timestamp, content binary")
    got = {(r.encabezado, r.columna, r.staged) for r in cleaning.source_headers(landing).collect()}
    assert got == set(zip(names, ["anio_pecosa", "fec_llegada_de_producto", "fec_de_llegada_a_destino_segun_dares", "cantidades"],
                          [True, True, False, True], strict=True))
