"""Upsert, window replacement and ingest properties on small made-up tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from upperair.operators import levels, metrics
from upperair.operators.windows import expand_windows
from upperair.plans import ingest
from upperair.plans.refresh import refresh_metrics
from upperair.sources.store import read_metric, replace_window, upsert_soundings, write_soundings
from upperair.sources.tables import read_table
from upperair.streaming import boards, ingest_stream

UTC = dt.timezone.utc
SCHEMA = ("station string, time timestamp, pressure double, gph double, t double, "
          "td double, wspd double, wdir double")


def ts(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def stored(spark, tmp_path):
    root = str(tmp_path / "soundings")
    data = [
        ("A", ts("2025-01-08 00:00"), 850.0, 1.0, 5.0, 1.0, 2.0, 3.0),
        ("A", ts("2025-01-08 00:00"), None, None, None, None, 7.0, 90.0),
        ("A", ts("2025-01-08 00:00"), None, None, None, None, 7.0, 90.0),
        ("B", ts("2024-12-31 12:00"), 500.0, 5.0, -20.0, -25.0, 9.0, 10.0),
    ]
    write_soundings(spark.createDataFrame(data, SCHEMA), root)
    return root


def test_upsert_overwrites_with_nulls_and_is_idempotent(spark, stored):
    batch = spark.createDataFrame([
        ("A", ts("2025-01-08 00:00"), 850.0, 1.0, None, 1.0, 2.0, 3.0),
        ("A", ts("2025-01-08 00:00"), None, None, None, None, 8.0, 95.0),
        ("C", ts("2025-01-09 12:00"), 300.0, 9.0, -40.0, None, 20.0, 200.0),
    ], SCHEMA)
    info = upsert_soundings(spark, batch, stored)
    assert info["days"] == ["2025-01-08", "2025-01-09"]
    once = rows(read_table(spark, stored))
    upsert_soundings(spark, batch, stored)
    assert rows(read_table(spark, stored)) == once
    by_key = {(r[0], r[2]): r for r in once}
    assert by_key[("A", 850.0)][4] is None
    assert [r for r in once if r[0] == "A" and r[2] is None] == [
        ("A", dt.datetime(2025, 1, 8, 0), None, None, None, None, 8.0, 95.0)]
    assert ("B", 500.0) in by_key and ("C", 300.0) in by_key
    assert len(once) == 4


def test_empty_batch_writes_nothing(spark, tmp_path):
    root = str(tmp_path / "never")
    empty = spark.createDataFrame([], SCHEMA)
    assert upsert_soundings(spark, empty, root)["batch_rows"] == 0
    assert not os.path.exists(root)
    assert read_table(spark, root).count() == 0


def test_replace_window_clears_and_keeps(spark, tmp_path):
    root = str(tmp_path / "metrics")
    old = spark.createDataFrame([
        ("7d", ts("2025-01-08 00:00"), 1, 50.0),
        ("30d", ts("2025-01-08 00:00"), 2, 100.0),
    ], "window_label string, cycle timestamp, stations_reporting int, pct_reporting double")
    replace_window(old, root, "launches_by_cycle", ["7d", "30d"])
    table = read_metric(spark, root, "launches_by_cycle")
    assert dict(table.dtypes)["window_label"] == "string"
    assert sorted(r.window_label for r in table.collect()) == ["30d", "7d"]
    counts = replace_window(old.limit(0), root, "launches_by_cycle", ["7d"])
    assert counts == {"7d": 0}
    assert [r.window_label for r in read_metric(spark, root, "launches_by_cycle").collect()] == ["30d"]


def test_refresh_rejects_before_writing(spark, tmp_path):
    root = str(tmp_path / "metrics")
    soundings = spark.createDataFrame([], SCHEMA)
    with pytest.raises(ValueError):
        refresh_metrics(spark, soundings, root, ts("2025-01-08 12:00"), ["7d", "2w"])
    with pytest.raises(ValueError):
        refresh_metrics(spark, soundings, root, dt.datetime(2025, 1, 8, 12))
    assert not os.path.exists(root)


def test_refresh_writes_every_pair(spark, tmp_path, stored):
    root = str(tmp_path / "metrics")
    out = refresh_metrics(spark, read_table(spark, stored), root, ts("2025-01-08 12:00"),
                          as_of=ts("2025-01-09 01:00"))
    got = {(r.window_label, r.table_name): r.rows for r in out.collect()}
    assert len(got) == 24
    assert got[("7d", "station_uptime")] == 1 and got[("1yr", "station_uptime")] == 2


LEVELS = ("delivery_id bigint, seq bigint, station string, date timestamp_ntz, pressure double, "
          "geopotential_height double, height double, temperature double, dewpoint double, "
          "speed double, direction double, level_type int, rel_time int")
DELIVERIES = ("delivery_id bigint, station string, source string, path string, "
              "window_start timestamp, window_end timestamp, landed_at timestamp, all_hours boolean")


def ntz(text):
    return dt.datetime.fromisoformat(text)


@pytest.fixture()
def deliveries_and_levels(spark):
    nan = float("nan")
    lv = spark.createDataFrame([
        (1, 0, "A", ntz("2025-01-08 00:30"), 850.0, 1.0, None, 5.0, nan, 2.0, 3.0, 10, 0),
        (1, 1, "A", ntz("2025-01-08 00:30"), 850.0, 2.0, None, 6.0, 1.0, 2.0, 3.0, 10, 0),
        (1, 2, "A", ntz("2025-01-08 06:00"), 700.0, 3.0, None, 1.0, 0.0, 2.0, 3.0, 10, 0),
        (2, 0, "A", ntz("2025-01-08 00:30"), 850.0, None, 9.0, 7.0, None, 2.0, 3.0, 10, 0),
        (2, 1, "A", ntz("2025-01-08 12:00"), nan, None, None, None, None, 4.0, 5.0, 30, 0),
        (3, 0, "Z", ntz("2025-01-08 12:00"), 500.0, None, None, None, None, 4.0, 5.0, 10, 0),
    ], LEVELS)
    dv = spark.createDataFrame([
        (1, "A", "service", None, ts("2024-12-01 00:00"), ts("2025-01-08 12:00"),
         ts("2025-01-08 13:00"), False),
        (2, "A", "service", None, ts("2025-01-01 00:00"), ts("2025-01-08 12:00"),
         ts("2025-01-09 13:00"), False),
        (3, "Z", "service", None, ts("2025-01-01 00:00"), ts("2025-01-08 12:00"),
         ts("2025-01-09 14:00"), False),
    ], DELIVERIES)
    listed = spark.createDataFrame([(1, "A"), (2, "#Z")], "line_no bigint, line string")
    return lv, dv, listed


def test_dedup_latest_landing_then_lowest_seq(deliveries_and_levels):
    lv, dv, _ = deliveries_and_levels
    kept = levels.dedup_levels(levels.normalize_levels(lv, keep=("delivery_id", "seq")), dv)
    by_key = {(r.station, r.time, r.pressure): r for r in kept.collect()}
    assert len(by_key) == 4
    a850 = by_key[("A", dt.datetime(2025, 1, 8, 0, 30), 850.0)]
    assert (a850.gph, a850.t, a850.td) == (9.0, 7.0, None)


def test_ingest_matches_streamed_deliveries(spark, tmp_path, deliveries_and_levels):
    lv, dv, listed = deliveries_and_levels
    end = ts("2025-01-08 12:00")
    batch_root, stream_root = str(tmp_path / "batch"), str(tmp_path / "stream")
    ingest.ingest_service_batches(spark, lv, dv, listed, batch_root, end, days=30)
    landing = str(tmp_path / "landing")
    checkpoint = str(tmp_path / "checkpoint")
    for delivery in (1, 2, 3):
        lv.filter(F.col("delivery_id") == delivery).write.parquet(f"{landing}/d{delivery}")
        ingest_stream.start_level_ingest(spark, landing, lambda: dv, listed, stream_root,
                                         checkpoint, end, days=30).awaitTermination()
    expected = rows(read_table(spark, batch_root))
    assert rows(read_table(spark, stream_root)) == expected
    assert {r[0] for r in expected} == {"A"}
    assert len(expected) == 2
    with pytest.raises(ValueError):
        ingest.ingest_service_batches(spark, lv, dv, listed, batch_root, dt.datetime(2025, 1, 8))


def test_launch_board_resumes(spark, tmp_path, deliveries_and_levels):
    lv, _, _ = deliveries_and_levels
    landing, out, checkpoint = (str(tmp_path / n) for n in ("landing", "out", "ck"))
    for delivery in (1, 2):
        lv.filter(F.col("delivery_id") == delivery).write.parquet(f"{landing}/d{delivery}")
        boards.start_launch_board(spark, landing, out, checkpoint).awaitTermination()
    got = {(r.cycle, r.stations_reporting) for r in boards.read_launch_board(spark, out).collect()}
    assert got == {(dt.datetime(2025, 1, 8, 0), 1), (dt.datetime(2025, 1, 8, 12), 1)}


def test_metrics_ignore_partitioning(spark, stored):
    soundings = read_table(spark, stored)
    end = ts("2025-01-08 12:00")
    one = rows(metrics.launches_by_cycle(expand_windows(soundings.coalesce(1), end)))
    many = rows(metrics.launches_by_cycle(expand_windows(soundings.repartition(7), end)))
    assert one == many and all(0 < r[3] <= 100 for r in one)


def test_repair_collapses_repeats_and_is_stable(spark, stored):
    before = rows(read_table(spark, stored))
    differing = spark.createDataFrame(
        [("B", ts("2024-12-31 12:00"), None, 1.0, 2.0, None, None, None),
         ("B", ts("2024-12-31 12:00"), None, 1.0, 3.0, None, None, None)], SCHEMA)
    upsert_soundings(spark, differing.limit(1), stored)
    from upperair.sources.store import write_soundings as append

    append(differing.filter("t = 3.0"), stored, mode="append")
    ingest.repair_soundings(spark, stored)
    once = rows(read_table(spark, stored))
    keys = [(r[0], r[1], r[2]) for r in once]
    assert len(keys) == len(set(keys))
    singles = [r for r in before if r[2] is not None]
    assert all(r in once for r in singles)
    assert ("A", dt.datetime(2025, 1, 8, 0), None, None, None, None, 7.0, 90.0) in once
    b_null = [r for r in once if r[0] == "B" and r[2] is None]
    assert len(b_null) == 1 and b_null[0][4] in (2.0, 3.0)
    ingest.repair_soundings(spark, stored)
    assert rows(read_table(spark, stored)) == once


def test_refresh_tables_equal_the_jobs(spark, sf001, tmp_path):
    from upperair.plans import jobs

    root = str(tmp_path / "metrics")
    jobs.refresh_metrics_job(spark, sf001, root=root).collect()
    expected = {
        "launches_by_cycle": jobs.launches_by_cycle_job(spark, sf001),
        "missingness_by_band": jobs.missingness_by_band_job(spark, sf001),
        "band_stats_daily": jobs.band_stats_daily_job(spark, sf001),
        "station_uptime": jobs.station_uptime_job(spark, sf001),
    }
    for name, df in expected.items():
        stored = read_metric(spark, root, name)
        if name == "band_stats_daily":
            stored = jobs._rounded(stored)
        assert rows(stored.select(*df.columns)) == rows(df), name


def test_upsert_rewrites_only_changed_days(spark, stored):
    same = spark.createDataFrame(
        [("B", ts("2024-12-31 12:00"), 500.0, 5.0, -20.0, -25.0, 9.0, 10.0)], SCHEMA)
    assert upsert_soundings(spark, same, stored)["days"] == []
    repeated_key = spark.createDataFrame(
        [("A", ts("2025-01-08 00:00"), None, None, None, None, 7.0, 90.0)], SCHEMA)
    assert upsert_soundings(spark, repeated_key, stored)["days"] == ["2025-01-08"]
    assert upsert_soundings(spark, repeated_key, stored)["days"] == []
    changed = same.withColumn("t", F.lit(-21.0)).unionByName(repeated_key)
    assert upsert_soundings(spark, changed, stored)["days"] == ["2024-12-31"]
    got = {(r.station, r.pressure): r.t for r in read_table(spark, stored).collect()}
    assert got[("B", 500.0)] == -21.0 and len(got) == 3


def test_a_correction_rewrites_one_part_of_its_day(spark, tmp_path):
    root = tmp_path / "soundings"
    data = [(f"S{i}", ts("2025-01-08 00:00"), 850.0, 1.0, 5.0, 1.0, 2.0, 3.0) for i in range(40)]
    day = spark.createDataFrame(data, SCHEMA)
    upsert_soundings(spark, day, str(root), parts=4)
    before = {p: p.stat().st_mtime_ns for p in root.rglob("*.parquet")}
    info = upsert_soundings(spark, day.filter("station = 'S7'").withColumn("t", F.lit(6.0)), str(root))
    after = {p: p.stat().st_mtime_ns for p in root.rglob("*.parquet")}
    assert len(info["folders"]) == 1 and info["days"] == ["2025-01-08"]
    assert {p.parent.name for p in before} == {f"part={i}of4" for i in range(4)}
    assert len({p.parent for p, at in before.items() if after.get(p) != at}) == 1
    assert {r["station"]: r["t"] for r in read_table(spark, str(root)).collect()} == {f"S{i}": 6.0 if i == 7 else 5.0 for i in range(40)}
