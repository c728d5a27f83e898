"""Audits, station figures and views on a few made-up rows, with results worked out by hand."""

import datetime as dt

import pytest

from upperair.operators import metrics, views
from upperair.operators.windows import expand_windows, window_bounds

UTC = dt.timezone.utc
LEVEL = "station string, time timestamp, pressure double, gph double, t double, td double, wspd double, wdir double"


def ts(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def naive(text):
    return dt.datetime.fromisoformat(text)


def level(station, time, pressure=500.0, t=None):
    return (station, ts(time), pressure, None, t, None, None, None)


def found(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_reporting_rate_and_profile_reach(spark):
    end = ts("2025-01-08 12:00")
    seen = expand_windows(spark.createDataFrame([
        level("A", "2025-01-08 00:00", 150.0), level("A", "2025-01-08 00:00", 900.0), level("A", "2025-01-08 12:00", 200.0),
        level("A", "2025-01-07 00:00", None), level("B", "2025-01-07 06:00", 100.0),
    ], LEVEL), end, ["7d"])
    rate = metrics.station_reporting_rate(seen, window_bounds(end, ["7d"]))
    assert found(rate) == [("7d", "A", 3, 15, 20.0), ("7d", "B", 0, 15, 0.0)]
    assert found(metrics.profile_reach(seen)) == [("7d", "A", 3, 1, pytest.approx(100 / 3))]


@pytest.fixture(scope="module")
def presence(spark):
    rows = [("30d", dt.date(2025, 1, d), band, p) for d, band, p in
            [(3, "850_500", 30.0), (2, "lt_200", 20.0), (2, "1000_850", 10.0), (3, "1000_850", 40.0)]]
    return spark.createDataFrame([*rows, ("7d", dt.date(2025, 1, 1), "500_200", 99.0)],
                                 "window_label string, date date, band string, pct_present double")


def test_presence_views_keep_their_order(presence):
    day = lambda d: dt.date(2025, 1, d)
    rows = lambda df: [tuple(r) for r in df.collect()]
    assert rows(views.query_missingness(presence)) == [
        (day(2), "1000_850", 10.0), (day(2), "lt_200", 20.0), (day(3), "1000_850", 40.0), (day(3), "850_500", 30.0)]
    assert rows(views.pivot_presence(presence, bands=["lt_200", "1000_850"])) == [(day(2), 20.0, 10.0), (day(3), None, 40.0)]
    assert found(views.available_bands(presence)) == [("1000_850", 1, day(2)), ("850_500", 3, day(3)), ("lt_200", 2, day(2))]


def test_chosen_bands(presence):
    assert views.filter_bands(presence, bands=None).count() == 4
    assert views.filter_bands(presence, bands=[]).count() == 0
    assert views.filter_bands(presence, bands=["lt_200", "500_200"]).count() == 1


def test_launch_series_and_headline(spark):
    launches = spark.createDataFrame([
        ("7d", ts("2025-01-02 12:00"), 1, 6.25), ("7d", ts("2025-01-01 12:00"), 9, 56.25), ("30d", ts("2025-01-03"), 16, 100.0),
    ], "window_label string, cycle timestamp, stations_reporting int, pct_reporting double")
    assert [r["stations_reporting"] for r in views.query_launches(launches).collect()] == [9, 1]
    assert found(views.launch_kpis(launches)) == [(naive("2025-01-02 12:00"), 1, 6.25, "6.2%", 2)]
    assert views.launch_kpis(launches, "ytd").count() == 0


def test_uptime_series_and_statistics_pivot(spark):
    uptime = spark.createDataFrame([
        ("30d", "B", ts("2025-01-02"), 3.0), ("30d", "A", ts("2025-01-02"), 3.0), ("30d", "C", ts("2025-01-04"), 1.0),
    ], "window_label string, station string, last_seen timestamp, days_since_last double")
    assert [r["station"] for r in views.query_uptime(uptime).collect()] == ["C", "A", "B"]
    stats = spark.createDataFrame(
        [("30d", dt.date(2025, 1, 2), "lt_200", 1.0, 2.0, 3.0, 4.0, 5.0, 6.0), ("30d", dt.date(2025, 1, 1), "1000_850", *[None] * 5, 7.0)],
        "window_label string, date date, band string, " + ", ".join(f"{c} double" for c in views.STAT_COLUMNS))
    assert [r["date"].day for r in views.query_band_stats(stats).collect()] == [1, 2]
    wide = views.pivot_band_stats(stats, metric="Wind speed", stat="p95", bands=["1000_850", "lt_200"]).collect()
    assert [tuple(r)[1:] for r in wide] == [(7.0, None), (None, 6.0)]
