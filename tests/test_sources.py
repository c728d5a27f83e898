"""Decoding of archive text, the station inventory and the station list."""

import datetime as dt

import pytest

from upperair.sources import archive, catalog

UTC = dt.timezone.utc


def level(p, h, t, dep, wdir, wspd):
    """A level line in the archive layout (columns 10-15, 17-21, 23-27, 35-39, 41-45, 47-51)."""
    return f"10 -8888 {p:6d} {h:5d}A{t:5d}A-9999 {dep:5d}{wdir:6d}{wspd:6d}"


# A made-up archive file: two soundings, an unknown hour, a damaged header,
# a truncated line, a carriage return, a blank line and a stray error page line.
FILE_A = [
    "#USM00000001 2025 01 08 00 2315    3 feed arcv",
    level(100000, 111, -20, 15, 250, 55),
    level(85000, 1458, -9999, 30, 260, 70) + "\r",
    "",
    "#USM00000001 2025 01 08 12 1115    1 feed arcv",
    level(50000, -9999, -205, -8888, 270, 150),
    "#USM00000001 2025 01 08 99 9999    1 feed arcv",
    level(70000, 3000, -50, 20, 0, 0),
    "#USM00000001 2025 02 30 00 0000    1 feed arcv",
    level(70000, 3000, -50, 20, 0, 0),
    "<html>error</html>",
    "20  4148   3690 -999",
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [("a.txt", i + 1, text) for i, text in enumerate(FILE_A)]
    rows += [("b.txt", 1, level(90000, 1, 1, 1, 1, 1))]
    return spark.createDataFrame(rows, "path string, line_no bigint, line string")


def decoded(lines, bucket_lines):
    levels, errors = archive.decode_archive(lines, bucket_lines)
    return (sorted(levels.collect(), key=lambda r: (r.path, r.seq)),
            sorted((r.path, r.line_no) for r in errors.collect()))


def test_archive_levels_and_errors(lines):
    levels, errors = decoded(lines, archive.BUCKET_LINES)
    assert [(r.path, r.seq) for r in levels] == [("a.txt", 2), ("a.txt", 3), ("a.txt", 6)]
    first, second, third = levels
    assert first.station == "USM00000001"
    assert first.time == dt.datetime(2025, 1, 8, 0)
    assert (first.pressure, first.gph, first.t, first.td, first.wdir, first.wspd) == (
        1000.0, 111.0, -2.0, -3.5, 250.0, 5.5)
    assert (second.t, second.td) == (None, None)
    assert third.time == dt.datetime(2025, 1, 8, 12)
    assert (third.gph, third.t, third.td) == (None, -20.5, None)
    # damaged header, its level, the error page and the truncated line; b.txt has no header
    assert errors == [("a.txt", 9), ("a.txt", 10), ("a.txt", 11), ("a.txt", 12), ("b.txt", 1)]


@pytest.mark.parametrize("bucket_lines", [1, 2, 3, 5])
def test_header_carry_across_buckets(lines, bucket_lines):
    assert decoded(lines, bucket_lines) == decoded(lines, archive.BUCKET_LINES)


def record(stnid, lat, lon, elev, state, city, first, last, count):
    """An inventory line: stnid 1-11, lat 12-20, lon 21-30, elev 31-37, state 38-40,
    city 41-70, first year 71-76, last year 77-81, count 82-89."""
    return f"{stnid:<11}{lat:>9}{lon:>10}{elev:>7} {state:<2}{city:<30}{first:>6}{last:>5}{count:>8}"


# A made-up inventory: three leading lines, then records, a blank line,
# a short line and one with tabs.
INVENTORY = [
    "title", "header", "-----",
    record("USM00072201", "25.7500", "-80.3833", "4.0", "FL", "MIAMI", 1948, 2025, 12345),
    record("RQM00078526", "18.4333", "-66.0000", "3.0", "PR", "SAN JUAN", 1950, 2024, 23456),
    record("CAM00071000", "-98.8888", "-998.8888", "-998.8", "", "TORONTO ÉTÉ", 1960, 2025, 345),
    "",
    "USM00000002  10.0000",
    "GQM00091212\t\t13.48 144.80   75.0    GUAM                           1950 2025     100",
]


@pytest.fixture(scope="module")
def inventory_lines(spark):
    return spark.createDataFrame(list(enumerate(INVENTORY, start=1)), "line_no bigint, line string")


def test_inventory_fields(inventory_lines):
    rows = catalog.read_station_inventory(inventory_lines).collect()
    assert len(rows) == 5
    miami, juan, toronto, short, guam = rows
    assert (miami.stnid, miami.lat, miami.state, miami.city, miami.end_year, miami.data) == (
        "USM00072201", 25.75, "FL", "MIAMI", 2025, 12345)
    assert (toronto.lat, toronto.lon, toronto.elev, toronto.state, toronto.city) == (
        -98.8888, -998.8888, -998.8, None, "TORONTO ÉTÉ")
    assert (short.stnid, short.lat, short.lon, short.end_year) == ("USM00000002", 10.0, None, None)
    assert guam.stnid == "GQM00091212"
    errors = [r.line_no for r in catalog.inventory_decode_errors(inventory_lines).collect()]
    assert sorted(errors) == [8, 9]


def test_active_stations(inventory_lines):
    inv = catalog.read_station_inventory(inventory_lines)
    assert [r.stnid for r in catalog.active_stations(inv).collect()] == ["USM00072201"]
    assert catalog.active_stations(inv, prefixes=()).count() == 0
    assert [r.stnid for r in catalog.active_stations(inv, ("CAM",)).collect()] == ["CAM00071000"]


def test_station_list(spark):
    # Made-up station list with comments, blanks, indentation and a repeat.
    lines = ["# comment", "", "  USM1  ", "\tUSM2\r", "  # USM3 later", "USM1", "#USM4"]
    df = spark.createDataFrame(list(enumerate(lines, start=1)), "line_no bigint, line string")
    got = sorted(r.station for r in catalog.read_station_list(df).collect())
    assert got == ["# USM3 later", "USM1", "USM2"]


def test_station_list_round_trip(spark, tmp_path):
    ids = spark.createDataFrame([("USM1",), ("USM2",), ("USM1",)], "stnid string")
    out = str(tmp_path / "list")
    catalog.write_station_list(ids, out)
    back = sorted(r.line for r in catalog.read_written_list(spark, out).collect())
    assert back == ["USM1", "USM1", "USM2"]


def test_text_lines_numbered(spark, tmp_path):
    path = tmp_path / "inv.txt"
    path.write_text("a\nb\n\nc\n")
    rows = catalog.read_text_lines(spark, str(path)).orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in rows] == [(1, "a"), (2, "b"), (3, ""), (4, "c")]


def test_archive_text_files_in_order(spark, tmp_path):
    path = tmp_path / "USM1.txt"
    path.write_text("\n".join(FILE_A[:6]) + "\n")
    lines = archive.read_archive_text(spark, str(path))
    levels = archive.read_sounding_archive(lines).orderBy("seq").collect()
    assert [r.pressure for r in levels] == [1000.0, 850.0, 500.0]


def test_files_read_like_tables(spark, tmp_path):
    inv = tmp_path / "inventory.txt"
    inv.write_text("\n".join(INVENTORY) + "\n")
    from_file = catalog.read_station_inventory_file(spark, str(inv)).collect()
    lines = spark.createDataFrame(list(enumerate(INVENTORY, start=1)), "line_no bigint, line string")
    assert sorted(map(tuple, from_file), key=repr) == sorted(
        map(tuple, catalog.read_station_inventory(lines).collect()), key=repr)
    listed = tmp_path / "stations.txt"
    listed.write_text("# list\nUSM1\n  USM2\n\n")
    assert sorted(r.station for r in catalog.read_station_list_file(spark, str(listed)).collect()) == [
        "USM1", "USM2"]
    arch = tmp_path / "a.txt"
    arch.write_text("\n".join(FILE_A) + "\n")
    levels = archive.read_sounding_archive_files(spark, str(arch)).orderBy("seq").collect()
    assert [r.pressure for r in levels] == [1000.0, 850.0, 500.0]
