"""Screening, station medians, column water and the service report, with hand-worked results."""

import datetime as dt
import math

from upperair.operators.soundings import band_stats_by_station, faults_of_level, precipitable_water
from upperair.plans import ingest, jobs

NOON = dt.datetime(2025, 6, 1, 12)
NAN = float("nan")
SCHEMA = "station string, time timestamp, pressure double, gph double, t double, td double, wspd double, wdir double"


def levels(spark, rows):
    """Rows of ``(station, pressure, t, td, wspd, wdir)``."""
    return spark.createDataFrame([(s, NOON, p, None, t, td, w, d) for s, p, t, td, w, d in rows], SCHEMA)


def test_faults(spark):
    rows = [("a", 0.0, -300.0, -280.0, -1.0, 361.0), ("a", 850.0, 1.0, 2.0, 0.0, 360.0), ("a", NAN, NAN, 5.0, NAN, None), ("a", None, 1.0, 1.0, 0.0, 0.0)]
    found = [r[0] for r in levels(spark, rows).select(faults_of_level()).collect()]
    assert found == ["pressure,temperature,dewpoint,speed,direction", "dewpoint", "", ""]


def test_screening_parts_the_stored_rows(spark, sf001, tmp_path):
    faulty = jobs.screen_soundings_job(spark, sf001, str(tmp_path))
    clean = spark.read.parquet(str(tmp_path / "soundings"))
    assert faulty.count() + clean.count() == jobs.read_table_job(spark, sf001).count()
    assert clean.filter(faults_of_level() != "").count() == 0


def test_station_medians_weigh_the_same(spark):
    rows = [("a", 900.0, 1.0, None, NAN, 0.0), ("a", 950.0, 2.0, None, 4.0, 0.0)] + [("b", 900.0, 10.0, 1.0, 6.0, 0.0)] * 5 + [("b", NAN, 99.0, 1.0, 1.0, 0.0)]
    rows = [r for r in rows if not math.isnan(r[1])]
    found = {r["station"]: tuple(r)[3:] for r in band_stats_by_station(levels(spark, rows)).collect()}
    assert found == {"a": (1.5, None, 4.0, 5.75, 1.0, 5.0), "b": (10.0, 1.0, 6.0, 5.75, 1.0, 5.0)}


def test_precipitable_water(spark):
    rows = [("a", 1000.0, 20.0, 10.0, 0.0, 0.0), ("a", 800.0, 10.0, 0.0, 0.0, 0.0), ("a", 800.0, 10.0, 2.0, 0.0, 0.0), ("a", 299.0, 0.0, -50.0, 0.0, 0.0),
            ("a", 900.0, 0.0, NAN, 0.0, 0.0), ("a", NAN, 0.0, 5.0, 0.0, 0.0), ("b", 900.0, 5.0, 5.0, 0.0, 0.0)]
    [row] = precipitable_water(levels(spark, rows)).collect()

    def ratio(pressure, td):
        e = 6.112 * math.exp(17.67 * td / (td + 243.5))
        return 0.622 * e / (pressure - e)

    assert (row["station"], row["levels"], row["p_bottom"], row["p_top"]) == ("a", 2, 1000.0, 800.0)
    assert abs(row["pw_mm"] - (ratio(1000, 10) + ratio(800, 1)) / 2 * 200 * 100 / 9.80665) < 1e-9


def test_service_report_adds_up_to_the_merge_batch(spark, sf001):
    rows = jobs.ingest_report_service_job(spark, sf001).collect()
    t = lambda name: jobs._table(spark, sf001, name)
    batch = ingest.service_batch(t("level_batches"), t("deliveries"), t("station_list_lines"), jobs.INGEST_END)
    assert sum(r["rows"] for r in rows) == batch.count() > 0
    assert all(r["rows"] <= r["delivered"] and r["status"] == ("ok" if r["rows"] else "skipped" if r["delivered"] else "empty") for r in rows)
