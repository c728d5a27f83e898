"""Loading landed station text files, with stations and levels made up for the test."""

import datetime as dt
import os

from upperair.plans.ingest import load_station_files
from upperair.session import shared_dir
from upperair.sources.archive import archive_decode_errors, failed_files, read_landing
from upperair.sources.tables import read_store

GOOD, BROKEN, SILENT = "USM00000001", "USM00000002", "USM00000003"


def header(station, hour=12):
    return f"#{station} 2025 06 01 {hour:02d} 1130    2 source-1 source-2  400000 -1000000"


def level(pascal, tenths):
    return f"10 -9999 {pascal:6d}  1500 {tenths:5d}  -9999    50   180   100 "


def test_files_are_loaded_reported_and_quarantined(spark, tmp_path):
    landing, root, quarantine = (str(tmp_path / n) for n in ("landing", "store", "quarantine"))
    texts = {
        "full/good.txt": [header(GOOD), level(85000, 100), level(50000, -100), header(GOOD, 15), level(85000, 7)],
        "year/good.txt": [header(GOOD), level(85000, 120), level(85000, 130)],
        "full/broken.txt": [header(BROKEN), level(85000, 100), "<html>not found</html>"],
        "full/silent.txt": [],
    }
    for path, lines in texts.items():
        os.makedirs(os.path.dirname(f"{landing}/{path}"), exist_ok=True)
        with open(f"{landing}/{path}", "w", newline="") as f:
            f.write("".join(line + "\r\n" for line in lines))
    stations = [GOOD, GOOD, BROKEN, SILENT]
    files = spark.createDataFrame(
        [(p, s, dt.datetime(2025, 9, 1 + i)) for i, (p, s) in enumerate(zip(texts, stations))],
        "path string, station string, landed_at timestamp",
    )
    listed = spark.createDataFrame([(i, s) for i, s in enumerate(set(stations))], "line_no bigint, line string")
    before = set(os.listdir(shared_dir(spark)))
    for attempt in ("first", "again"):
        result = load_station_files(spark, landing, files, listed, root, f"{quarantine}-{attempt}", f"{quarantine}-report-{attempt}")
        stored = read_store(spark, root).select("pressure", "t").collect()
        assert sorted(map(tuple, stored)) == [(500.0, -10.0), (850.0, 12.0)]
    assert result["days"] == []
    assert {tuple(r) for r in result["report"].collect()} == {(GOOD, "ok", 2), (BROKEN, "failed", 0), (SILENT, "empty", 0)}
    bad = spark.read.parquet(f"{quarantine}-first").collect()
    assert [(r["path"], r["line_no"]) for r in bad] == [("full/broken.txt", 3)]
    assert set(os.listdir(shared_dir(spark))) == before


def test_failed_files_are_those_with_quarantined_lines(spark):
    texts = {
        "good": [header(GOOD), level(85000, 1), " "],
        "level first": [level(85000, 1), header(GOOD)],
        "no header": [level(85000, 1)],
        "bad header": ["#" + GOOD, level(85000, 1)],
        "cut level": [header(GOOD), level(85000, 1)[:40]],
        "blank": ["", "  "],
    }
    rows = [(p, i, line) for p, lines in texts.items() for i, line in enumerate(lines, 1)]
    lines = spark.createDataFrame(rows, "path string, line_no bigint, line string")
    found = {r["path"] for r in failed_files(lines).collect()}
    assert found == {"level first", "no header", "bad header", "cut level"}
    assert found == {r["path"] for r in archive_decode_errors(lines).collect()}


def test_lines_are_numbered_where_they_are_read(spark, tmp_path, capsys):
    (tmp_path / "a.txt").write_text("one\ntwo\n")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the files were large
    try:
        lines = read_landing(spark, str(tmp_path))
        lines.explain()
        assert sorted(map(tuple, lines.collect())) == [("a.txt", 1, "one"), ("a.txt", 2, "two")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in capsys.readouterr().out
