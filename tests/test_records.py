"""Revisions of levels, sensor jumps and launch forecasts, on rows made up for the tests."""

import datetime as dt
import math
import random
import statistics

from upperair.operators.records import launch_outlook, level_history, sensor_breaks
from upperair.plans import jobs

NOON = dt.datetime(2025, 6, 1, 12)


def test_history_holds_each_change_once(spark):
    day = lambda n: NOON + dt.timedelta(n)
    level = lambda delivery, seq, t, p=None: (delivery, seq, "a", NOON, p, None, t, None, 1.0, 2.0)
    arrivals = [level(1, 0, 5.0), level(1, 1, 6.0), level(2, 0, 5.0), level(3, 0, None), level(4, 0, 7.0), level(5, 0, 5.0), level(5, 1, 1.0, 500.0)]
    deliveries = [(1, day(1)), (2, day(2)), (3, day(3)), (4, day(3)), (5, day(4))]
    df = spark.createDataFrame(arrivals, "delivery_id long, seq long, station string, time timestamp, pressure double, gph double, t double, td double, wspd double, wdir double")
    found = level_history(df, spark.createDataFrame(deliveries, "delivery_id long, landed_at timestamp"))
    rows = {(r["pressure"], r["t"], r["valid_from"], r["valid_to"]) for r in found.collect()}
    assert rows == {(None, 5.0, day(1), day(3)), (None, 7.0, day(3), day(4)), (None, 5.0, day(4), None), (500.0, 1.0, day(4), None)}


def test_standing_history_is_the_replayed_table(spark, sf001):
    history = jobs.level_history_job(spark, sf001)
    replayed = jobs.replay_deliveries_job(spark, sf001)
    standing = history.filter("valid_to is null").select(*replayed.columns)
    assert standing.count() == replayed.count() > 0
    assert standing.exceptAll(replayed).count() == 0


def test_breaks(spark):
    rng = random.Random(3)
    series = {("a", "x"): [0.0, 0.1, 0.0, 5.0, 5.1, 5.0], ("b", "x"): [1.0, 1.0], ("c", "x"): [1.0], ("d", "x"): [1.0, 2.0, 1.0]}
    series |= {("e", str(n)): [round(rng.gauss(0, 1), 3) for _ in range(rng.randrange(2, 30))] for n in range(20)}
    date = lambda i: dt.date(2025, 1, 1) + dt.timedelta(2 * i)
    rows = [(*key, date(i), gap + 7, 7.0) for key, gaps in series.items() for i, gap in enumerate(gaps)] + [("a", "x", dt.date(2026, 1, 1), None, 1.0)]
    found = {(r["station"], r["band"]): r for r in sensor_breaks(spark.createDataFrame(rows, "station string, band string, date date, t_med double, t_net double")).collect()}
    assert found.keys() == {k for k, v in series.items() if len(set(v)) > 1}
    for key, row in found.items():
        gaps = series[key]
        z = [(g - statistics.mean(gaps)) / statistics.stdev(gaps) for g in gaps]
        scores = [k * statistics.mean(z[:k]) ** 2 + (len(z) - k) * statistics.mean(z[k:]) ** 2 for k in range(1, len(z))]
        k = 1 + next(i for i, s in enumerate(scores) if max(scores) - s < 1e-9)
        assert (row["break_date"], row["gaps"]) == (date(k), len(gaps))
        assert abs(row["score"] - scores[k - 1]) < 1e-9 and abs(row["shift"] - statistics.mean(gaps[k:]) + statistics.mean(gaps[:k])) < 1e-6


def test_forecasts_use_only_the_past_and_beat_the_plain_rate(spark):
    """Made-up stations whose launches come in long runs, so that the last ones tell a lot."""
    rng, start = random.Random(1), dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    rows, flown = [], {}
    for station in "abcdefghijkl":
        on, came = True, []
        for i in range(-180, 60):
            on = on if rng.random() < 0.9 else not on
            came.append(on)
            rows += [(station, start + i * dt.timedelta(hours=12, minutes=0) + dt.timedelta(minutes=7))] * on
        flown[station] = came
    forecast = lambda rows: {(r["station"], r["cycle"]): r for r in launch_outlook(spark.createDataFrame(rows, "station string, time timestamp"), start).collect()}
    found = forecast(rows + [("new", start)])
    assert len(found) == 12 * 60
    loss = plain = 0.0
    for (station, cycle), row in found.items():
        i = 180 + (cycle - start.replace(tzinfo=None)) // dt.timedelta(hours=12)
        assert row["reported"] == flown[station][i] and 0 < row["p_report"] < 1
        rate = (sum(flown[station][:180]) + 1) / 182
        loss -= math.log(row["p_report"] if row["reported"] else 1 - row["p_report"])
        plain -= math.log(rate if row["reported"] else 1 - rate)
    assert loss < 0.8 * plain
    cut = start + dt.timedelta(days=10)
    earlier = forecast([r for r in rows if r[1] < cut] * 2)
    assert all(abs(earlier[k]["p_report"] - r["p_report"]) < 1e-12 for k, r in found.items() if k[1] <= cut.replace(tzinfo=None))
