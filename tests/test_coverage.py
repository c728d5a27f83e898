"""Nearest stand-ins for missed launches, with stations made up for the test."""

import datetime as dt

import pytest

from upperair.operators.coverage import launch_coverage_gaps

UTC = dt.timezone.utc
MIDNIGHT, NOON, NEXT = (dt.datetime(2025, 6, 1, tzinfo=UTC) + i * dt.timedelta(hours=12) for i in range(3))


def test_nearest_launch_stands_in(spark):
    inventory = spark.createDataFrame(
        [(1, "A", 0.0, 179.0), (2, "B", 0.0, -179.0), (3, "C", 0.0, 170.0), (4, "A", 50.0, 0.0), (5, "lost", -98.8888, 0.0)],
        "line_no bigint, stnid string, lat double, lon double",
    )
    flown = [("A", MIDNIGHT), ("B", MIDNIGHT), ("B", NOON + dt.timedelta(minutes=25)), ("C", NOON), ("C", MIDNIGHT), ("lost", NEXT)]
    soundings = spark.createDataFrame(flown, "station string, time timestamp")
    found = launch_coverage_gaps(soundings, inventory, [MIDNIGHT, NOON, NEXT]).selectExpr(
        "station", "unix_timestamp(cycle)", "nearest", "distance_km").collect()
    gaps = {(r[0], r[1]): (r[2], r[3]) for r in found}
    assert gaps.pop(("A", int(NOON.timestamp()))) == ("B", pytest.approx(222.39, abs=0.01))
    assert gaps == {(s, int(NEXT.timestamp())): (None, None) for s in "ABC"}
