"""Published files, their report, and runs that stop midway.  The drops are made up for the test."""

import csv
import datetime
from pathlib import Path

import pytest

from martflow.operators import cleaning, publishing
from martflow.schema import RAW_COLUMNS
from martflow.sources.tables import read_table

HEADER = ";".join(f"Columna {i}" for i in range(37))
DROPS = {
    "a.csv": ("x;\"two; parts\";NA;\"say \"\"hi\"\"\";\" \"\r\n;;\r\n \r\nlast;ñ\r\n", "cp1252"),
    "bad.csv": ("ok\r\n" + ";" * 40 + "\r\n", "utf-8"),
    "CD1 b.csv": ("ok\r\n" + ";" * 40 + "\r\n;NULL\r\n", "utf-8-sig"),
    "empty.csv": ("", "utf-8"),
}


@pytest.fixture()
def landing(spark):
    when = datetime.datetime(2024, 1, 1)
    rows = [(n, when, bytearray((HEADER + "\r\n" + text).encode(code))) for n, (text, code) in DROPS.items()]
    return spark.createDataFrame(rows, "file_name string, arrived_at timestamp, content binary")


def published(folder):
    found = {}
    for path in sorted(Path(folder, "clean").glob("CLEAN_*")):
        assert path.read_bytes().startswith(b"\xef\xbb\xbf")
        with path.open(encoding="utf-8-sig", newline="") as f:
            found[path.name] = list(csv.reader(f, delimiter=";"))
    return found


def test_files_and_report(landing, tmp_dir):
    report = {r.file_name: tuple(r)[1:] for r in publishing.publish(landing, tmp_dir).collect()}
    assert report == {"a.csv": ("ok", "CLEAN_a.csv", 4, 2, 0, 2), "bad.csv": ("failed", None, 2, 0, 1, 0),
                      "CD1 b.csv": ("skipped_lines", "CLEAN_CD1 b.csv", 3, 1, 1, 1), "empty.csv": ("ok", "CLEAN_empty.csv", 0, 0, 0, 0)}
    files = published(tmp_dir)
    assert set(files) == {"CLEAN_a.csv", "CLEAN_CD1 b.csv", "CLEAN_empty.csv"}
    assert all(rows[0] == HEADER.split(";") for rows in files.values())
    assert [r[:5] for r in files["CLEAN_a.csv"][1:]] == [["x", "two; parts", "", 'say "hi"', ""], ["last", "ñ", "", "", ""]]
    assert files["CLEAN_empty.csv"][1:] == []


def test_published_rows_are_the_cleaned_rows(spark, odd, tmp_dir):
    landing = read_table(spark, odd, "landing_files")
    publishing.publish(landing, tmp_dir)
    wanted = {}
    for r in cleaning.clean_drops(landing).orderBy("file_name", "record_no").collect():
        wanted.setdefault(f"CLEAN_{r.file_name}", []).append([r[c] or "" for c in RAW_COLUMNS])
    assert {n: rows[1:] for n, rows in published(tmp_dir).items() if rows[1:]} == wanted


def test_a_stopped_run_is_taken_up(landing, tmp_dir, monkeypatch):
    names = []

    def stop(spark, source, target, move=publishing.rename_new):
        if len(names) == 2:
            raise RuntimeError("stopped")
        names.append(target)
        return move(spark, source, target)

    monkeypatch.setattr(publishing, "rename_new", stop)
    with pytest.raises(RuntimeError):
        publishing.publish(landing, tmp_dir)
    assert publishing.archived(landing.sparkSession, tmp_dir) is None and len(published(tmp_dir)) == 2
    monkeypatch.undo()
    first = sorted(map(tuple, publishing.publish(landing, tmp_dir).collect()))
    files = published(tmp_dir)
    archive = publishing.archived(landing.sparkSession, tmp_dir)
    assert len(files) == archive.count() == 3
    assert archive.where("file_name = 'bad.csv'").count() == 0
    assert sorted(map(tuple, publishing.publish(landing, tmp_dir).collect())) == first
    assert published(tmp_dir) == files
