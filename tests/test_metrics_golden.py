"""Hand-worked expectations for eleven observations covering the window rules."""

import datetime as dt

import pytest

from upperair.operators import metrics
from upperair.operators.windows import expand_windows, window_bounds

UTC = dt.timezone.utc
END = dt.datetime(2025, 1, 8, 12, tzinfo=UTC)
AS_OF = dt.datetime(2025, 1, 9, 1, tzinfo=UTC)


def ts(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


# Made-up observations: stations A-E around the end of the 7d and ytd windows.
ROWS = [
    ("A", "2024-12-31 12:00", 900.0, 1.0, 0.0, 2.0),
    ("A", "2025-01-01 12:00", 1000.0, 10.0, 5.0, 2.0),
    ("A", "2025-01-08 00:00", 850.0, 4.0, None, 10.0),
    ("A", "2025-01-08 00:00", 500.0, -20.0, -30.0, 20.0),
    ("A", "2025-01-08 12:00", 900.0, 8.0, None, 6.0),
    ("B", "2025-01-08 12:00", 1005.0, 12.0, 8.0, 1.0),
    ("B", "2025-01-08 12:00", 200.0, -55.0, None, 40.0),
    ("B", "2025-01-08 12:30", 199.0, -56.0, None, 41.0),
    ("C", "2025-01-07 18:00", 100.0, -60.0, None, 15.0),
    ("D", "2025-01-05 00:30", None, None, None, 7.0),
    ("E", "2024-12-31 00:00", 700.0, -5.0, -9.0, 12.0),
]


@pytest.fixture(scope="module")
def soundings(spark):
    data = [(s, ts(t), p, None, tt, td, w, None) for s, t, p, tt, td, w in ROWS]
    schema = ("station string, time timestamp, pressure double, gph double, t double, "
              "td double, wspd double, wdir double")
    return spark.createDataFrame(data, schema)


def windowed(soundings, labels):
    return expand_windows(soundings, END, labels)


def test_ytd_starts_on_31_december():
    (ytd,) = window_bounds(END, ["ytd"])
    assert ytd.start == ts("2024-12-31 12:00")
    (late,) = window_bounds(ts("2025-10-14 12:00"), ["ytd"])
    assert late.start == ts("2024-12-31 12:00")


def test_launches_7d(soundings):
    rows = metrics.launches_by_cycle(windowed(soundings, ["7d"])).collect()
    got = {(r.cycle.replace(tzinfo=None), r.stations_reporting, r.pct_reporting) for r in rows}
    assert got == {
        (dt.datetime(2025, 1, 1, 12), 1, 25.0),
        (dt.datetime(2025, 1, 5, 0), 1, 25.0),
        (dt.datetime(2025, 1, 8, 0), 1, 25.0),
        (dt.datetime(2025, 1, 8, 12), 2, 50.0),
    }


def test_ytd_adds_31_december(soundings):
    rows = metrics.launches_by_cycle(windowed(soundings, ["ytd"])).collect()
    got = {(r.cycle.replace(tzinfo=None), r.stations_reporting) for r in rows}
    assert (dt.datetime(2024, 12, 31, 12), 1) in got
    stats = metrics.band_stats_daily(windowed(soundings, ["ytd"])).filter("date = '2024-12-31'").collect()
    assert [(r.band, r.t_med, r.td_med, r.wind_med) for r in stats] == [("1000_850", 1.0, 0.0, 2.0)]


def test_uptime_7d(soundings):
    rows = metrics.station_uptime(windowed(soundings, ["7d"]), AS_OF).collect()
    got = {(r.station, r.last_seen.replace(tzinfo=None), r.days_since_last) for r in rows}
    assert got == {
        ("A", dt.datetime(2025, 1, 8, 12), 1.0),
        ("B", dt.datetime(2025, 1, 8, 12), 1.0),
        ("C", dt.datetime(2025, 1, 7, 18), 2.0),
        ("D", dt.datetime(2025, 1, 5, 0, 30), 4.0),
    }


@pytest.mark.parametrize("labels", [["ytd"], ["7d", "30d", "ytd", "1yr"], None])
def test_nested_stats_equal_tagged_stats(soundings, labels):
    bounds = window_bounds(END, labels)
    tagged = metrics.band_stats_daily(expand_windows(soundings, END, labels))
    nested = metrics.band_stats_nested(soundings, bounds)
    assert sorted(map(tuple, tagged.collect()), key=repr) == sorted(map(tuple, nested.collect()), key=repr)


def test_presence_and_stats_7d(soundings):
    w = windowed(soundings, ["7d"])
    presence = {(str(r.date), r.band): r.pct_present
                for r in metrics.missingness_by_band(w).collect()}
    assert presence == {
        ("2025-01-01", "1000_850"): 12.5,
        ("2025-01-08", "1000_850"): 25.0,
        ("2025-01-08", "500_200"): 12.5,
        ("2025-01-08", "850_500"): 12.5,
    }
    stats = {(str(r.date), r.band): r for r in metrics.band_stats_daily(w).collect()}
    assert set(stats) == set(presence) | {("2025-01-07", "lt_200")}
    day = stats[("2025-01-08", "1000_850")]
    assert (day.t_med, day.td_med, day.wind_med) == (6.0, None, 8.0)
    assert day.t_p95 == pytest.approx(7.8) and day.wind_p95 == pytest.approx(9.8)
    assert stats[("2025-01-08", "850_500")].td_p95 == -30.0
    assert stats[("2025-01-07", "lt_200")].t_med == -60.0


def test_windows_reject_bad_input():
    with pytest.raises(ValueError):
        window_bounds(dt.datetime(2025, 1, 8, 12), ["7d"])
    with pytest.raises(ValueError):
        window_bounds(END, ["2w"])
    with pytest.raises(ValueError):
        window_bounds(dt.datetime(2025, 1, 8, 12, tzinfo=dt.timezone(dt.timedelta(hours=2))))
    assert window_bounds(END, []) == []


def test_compact_rows_give_the_same_metrics(soundings):
    w = windowed(soundings, None)
    c = metrics.compact_windowed(w)
    for metric in (metrics.launches_by_cycle, metrics.missingness_by_band,
                   lambda x: metrics.station_uptime(x, AS_OF), metrics.station_count,
                   metrics.band_presence, metrics.station_launches):
        assert sorted(map(tuple, metric(w).collect()), key=repr) == sorted(
            map(tuple, metric(c).collect()), key=repr)


@pytest.mark.parametrize("by_band", [True, False])
@pytest.mark.parametrize("end", [END, ts("2025-01-08 12:15"), ts("2025-01-05 00:45")])
def test_scan_compaction_gives_the_same_metrics(soundings, end, by_band):
    tagged = expand_windows(soundings, end)
    compact = metrics.compact_windows(soundings, window_bounds(end), by_band)
    assert compact.count() <= tagged.count()
    banded = (metrics.missingness_by_band, metrics.band_presence) if by_band else ()
    for metric in (metrics.launches_by_cycle, lambda x: metrics.station_uptime(x, AS_OF),
                   metrics.station_count, metrics.expected_reports, metrics.station_launches,
                   *banded):
        assert sorted(map(tuple, metric(tagged).collect()), key=repr) == sorted(
            map(tuple, metric(compact).collect()), key=repr)
