"""Profiles against plain versions, one sounding at a time; all rows are made up for the tests."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from upperair.operators import profiles
from upperair.plans import jobs
from upperair.sources import tables

NOON = dt.datetime(2025, 6, 1, 12, 5)
NAN = float("nan")
SCHEMA = "station string, time timestamp, pressure double, gph double, t double, td double, wspd double, wdir double"


def mean(values):
    values = [v for v in values if v is not None and not math.isnan(v)]
    return sum(values) / len(values) if values else None


@pytest.fixture(scope="module")
def rows():
    """Soundings with missing values, repeated pressures and rows, and levels without a pressure."""
    rng = random.Random(5)
    out = []
    for n in range(40):
        for _ in range(rng.choice([1, 2, 6, 25])):
            p = rng.choice([1000.0, 925.0, 850.0, 500.0, 100.0, 10.0, None, NAN] + [round(rng.uniform(5, 1040), 1) for _ in range(20)])
            known = p if p and p == p else 500.0
            t = 30 - 115 * math.log(1000 / known) / math.log(10) + rng.uniform(-4, 2)
            maybe = lambda x: x if rng.random() < 0.8 else rng.choice([None, NAN])
            out.append((f"s{n % 7}", NOON + dt.timedelta(hours=n), p, maybe(16000 * math.log10(1000 / known)), maybe(t),
                        maybe(t - rng.uniform(0, 9)), maybe(rng.uniform(0, 60)), maybe(float(rng.randrange(0, 361)))))
    return out + out[:9]


def soundings(rows, measures):
    """Per sounding its levels, the highest pressure first, with the mean of every measure."""
    found = defaultdict(lambda: defaultdict(list))
    for row in rows:
        if row[2] is not None and not math.isnan(row[2]):
            found[row[:2]][row[2]].append(measures(*row[3:]))
    return {k: [(p, *map(mean, zip(*v[p]))) for p in sorted(v, reverse=True)] for k, v in found.items()}


def with_wind(gph, t, td, speed, direction):
    if speed is None or direction is None or math.isnan(speed) or math.isnan(direction):
        return gph, t, td, None, None
    return gph, t, td, -speed * math.sin(math.radians(direction)), -speed * math.cos(math.radians(direction))


def same(got, expected, limit=1e-6):
    assert got.keys() == expected.keys()
    for key, row in expected.items():
        for a, b in zip(got[key], row, strict=True):
            assert (a is None) == (b is None) and (a is None or abs(a - b) <= limit), (key, got[key], row)


def keyed(df, n):
    rows = df.collect()
    out = {tuple(r)[:n]: tuple(r)[n:] for r in rows}
    assert len(out) == len(rows)
    return out


def interpolated(points, at):
    points = [(p, x) for p, x in points if x is not None]
    below, above = [q for q in points if q[0] >= at], [q for q in points if q[0] <= at]
    if not below or not above:
        return None
    (p1, x1), (p2, x2) = min(below), max(above)
    return x1 if p1 == p2 else x1 + (x2 - x1) * math.log(at / p1) / math.log(p2 / p1)


def test_standard_levels(spark, rows):
    expected = {}
    for key, levels in soundings(rows, with_wind).items():
        for at in profiles.STANDARD_LEVELS:
            found = [interpolated([(level[0], level[i]) for level in levels], at) for i in range(1, 6)]
            if any(x is not None for x in found):
                expected[*key, at] = found
    same(keyed(profiles.standard_level_profiles(spark.createDataFrame(rows, SCHEMA)), 3), expected)


def test_monthly_means_weigh_soundings_alike(spark):
    at = lambda day, hour, month=6: dt.datetime(2025, month, day, hour, 30)
    table = [("a", at(1, 12), 500, 1.0, None, None, 2.0, 1.0), ("a", at(2, 12), 500, 3.0, 5.0, None, -2.0, 3.0), ("a", at(2, 0), 500, 9.0, 9.0, 9.0, 9.0, 9.0),
             ("a", at(2, 6), 500, 9.0, 9.0, 9.0, 9.0, 9.0), ("a", at(1, 12, 7), 500, 7.0, 7.0, 7.0, 7.0, 7.0)]
    df = spark.createDataFrame(table, "station string, time timestamp, level int, gph double, t double, td double, u double, v double")
    found = keyed(profiles.monthly_climate(df), 4)
    assert found["a", dt.date(2025, 6, 1), 12, 500] == (2, 2.0, 5.0, None, 0.0, 2.0)
    assert len(found) == 3


def test_heights(spark, rows):
    expected = {}
    usable = [r for r in rows if r[4] is not None and not math.isnan(r[4])]
    for key, levels in soundings(usable, lambda gph, t, td, *_: (gph, t, td)).items():
        rise, warm, before = [0.0], [], None
        for p, _, t, td in levels:
            e = 0 if td is None or td <= -100 or p < 300 else 6.112 * math.exp(17.67 * td / (td + 243.5))
            warm.append((t + 273.15) / (1 - 0.378 * e / p))
            if before:
                rise.append(rise[-1] + 29.271 * (warm[-1] + warm[-2]) / 2 * math.log(before / p))
            before = p
        known = [i for i, level in enumerate(levels) if level[1] is not None]
        for i, (p, gph, *_) in enumerate(levels if known else []):
            height = levels[known[0]][1] + rise[i] - rise[known[0]]
            expected[*key, p] = (gph, height, None if gph is None else gph - height)
    same(keyed(profiles.hydrostatic_heights(spark.createDataFrame(rows, SCHEMA)), 3), expected, 1e-5)


def theta_e(kelvin, p, td):
    e = 6.112 * math.exp(17.67 * (td - 273.15) / (td - 273.15 + 243.5))
    r = 622 * e / (p - e)
    condensing = 1 / (1 / (td - 56) + math.log(kelvin / td) / 800) + 56
    return kelvin * (1000 / p) ** (0.2854 * (1 - 0.28e-3 * r)) * math.exp((3.376 / condensing - 0.00254) * r * (1 + 0.81e-3 * r)), condensing


def ascent(levels):
    """Indices of one sounding, with the energy summed over ten thousand thin layers."""
    start = next(((p, t + 273.15, min(t, td) + 273.15) for p, t, td in levels if td is not None and -100 <= td <= 50), None)
    if not start or start[0] < 500:
        return None
    p0, t0, td0 = start
    theta, condensing = theta_e(t0, p0, td0)
    lcl = p0 * (condensing / t0) ** (1 / 0.2854)
    lead = []
    for p, t, _ in levels:
        if p > p0:
            continue
        low, high = 120.0, min(330.0, 273.15 + 243.5 / (17.67 / math.log(p / 2 / 6.112) - 1))
        for _ in range(50):
            middle = (low + high) / 2
            low, high = (middle, high) if theta_e(middle, p, middle)[0] < theta else (low, middle)
        lead.append((p, (t0 * (p / p0) ** 0.2854 if p >= lcl else low) - 273.15 - t))
    top, energy, n = lead[-1][0], 0.0, 10_000
    if top < lcl:
        width = math.log(lcl / top) / n
        energy = sum(max(0.0, interpolated(lead, lcl * math.exp(-width * (i + 0.5)))) for i in range(n)) * width * 287.05
    at_500 = interpolated(lead, 500.0)
    return energy, None if at_500 is None else -at_500, lcl


def test_storm_indices(spark, rows):
    usable = [r for r in rows if r[4] is not None and not math.isnan(r[4]) and r[2] is not None and r[2] >= 100]
    found = {k: ascent(v) for k, v in soundings(usable, lambda gph, t, td, *_: (t, td)).items()}
    expected = {k: v for k, v in found.items() if v}
    assert max(v[0] for v in expected.values()) > 500
    same(keyed(profiles.convective_indices(spark.createDataFrame(rows, SCHEMA)), 2), expected, 0.5)


def test_maps_weigh_near_stations_across_the_date_line(spark):
    places = spark.createDataFrame([("a", (0.0, 179.0)), ("b", (2.0, -179.0)), ("c", (89.0, 10.0))], "station string, at struct<lat double, lon double>")
    levels = [("a", NOON, 500, 100.0, None), ("a", NOON + dt.timedelta(minutes=9), 500, 300.0, None), ("b", NOON, 500, 500.0, -9.0),
              ("c", NOON, 500, None, 1.0), ("c", NOON, 850, 5.0, 1.0), ("x", NOON, 500, 5.0, 1.0), ("b", NOON + dt.timedelta(hours=3), 500, 5.0, 1.0)]
    found = keyed(profiles.upper_air_maps(spark.createDataFrame(levels, "station string, time timestamp, level int, gph double, t double"), places), 3)
    cycle = NOON.replace(minute=0)

    def weight(lat, lon, other_lat, other_lon):
        a, b, turn = math.radians(lat), math.radians(other_lat), math.radians(lon - other_lon)
        d = 6371 * math.acos(min(1.0, math.sin(a) * math.sin(b) + math.cos(a) * math.cos(b) * math.cos(turn)))
        return (1e6 - d * d) / (1e6 + d * d) if d < 1000 else 0.0

    for lat in range(-85, 90, 5):
        for lon in range(-180, 180, 5):
            a, b, c = weight(lat, lon, 0, 179), weight(lat, lon, 2, -179), weight(lat, lon, 89, 10)
            if not a + b + c:
                assert (cycle, lat, lon) not in found
                continue
            gph, t, n = found[cycle, lat, lon]
            assert n == sum(w > 0 for w in (a, b, c))
            assert gph is None if not a + b else abs(gph - (200 * a + 500 * b) / (a + b)) < 1e-6
            assert t is None if not b + c else abs(t - (c - 9 * b) / (b + c)) < 1e-6


def test_balloons_move_with_the_wind(spark):
    date = dt.datetime(2025, 6, 1, 12)
    schema = "delivery_id long, seq long, station string, date timestamp_ntz, pressure double, speed double, direction double, rel_time int"
    levels = [(1, 0, "a", date, 900.0, 99.0, 0.0, 100), (2, 5, "a", date, 1000.0, 10.0, 270.0, 100), (2, 6, "a", date, 999.0, 50.0, 270.0, 100),
              (2, 7, "a", date, NAN, 30.0, 270.0, 200), (2, 8, "a", date, 800.0, NAN, 270.0, 250), (2, 9, "a", date, 800.0, 5.0, 361.0, 260),
              (2, 3, "a", date, 800.0, 5.0, 0.0, -1), (3, 0, "a", date, 700.0, NAN, 0.0, 50), (3, 0, "b", date, 700.0, 1.0, 0.0, 50)]
    deliveries = spark.createDataFrame([(1, date), (2, date), (3, date + dt.timedelta(1))], "delivery_id long, landed_at timestamp")
    places = spark.createDataFrame([("a", (0.0, 179.99))], "station string, at struct<lat double, lon double>")
    found = keyed(profiles.balloon_drift(spark.createDataFrame(levels, schema), deliveries, places), 3)
    degree = 6371 * math.pi / 180
    same(found, {("a", date, 100): (1000.0, 1.0, 0.0, 0.0, 179.99 + 1 / degree), ("a", date, 200): (None, 3.0, 0.0, 0.0, -180.01 + 3 / degree)})


@pytest.mark.parametrize("job, table", [
    (jobs.hydrostatic_heights_job, "soundings"),
    (jobs.convective_indices_job, "soundings"),
    (jobs.duplicate_levels_report_job, "level_batches"),
    (jobs.standard_level_profiles_job, "soundings"),
    (jobs.monthly_climate_job, "soundings"),
    (jobs.upper_air_maps_job, "soundings"),
])
def test_tasks_grow_in_number_not_in_size(spark, tmp_path, monkeypatch, capsys, job, table):
    for name, rows in ((table, 99), ("inventory_lines", 0)):
        made = spark.createDataFrame([], tables.LANDED[name])
        if rows:
            made = spark.range(rows).selectExpr("concat('s', id) station").join(made, "station", "left").select(*made.columns)
        made.write.parquet(str(tmp_path / f"{name}.parquet"))
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 3)
    job(spark, str(tmp_path)).explain()
    assert ", 33), REPARTITION_BY_NUM" in capsys.readouterr().out


def test_scan_tasks_are_small_unless_the_session_has_a_size(spark, tmp_path):
    spark.createDataFrame([], tables.LANDED["soundings"]).write.parquet(str(tmp_path / "soundings.parquet"))
    size = "spark.sql.files.maxPartitionBytes"
    unset, own = spark.newSession(), spark.newSession()
    own.conf.set(size, "1GB")
    for session in (unset, own):
        jobs.standard_level_profiles_job(session, str(tmp_path))
    assert (unset.conf.get(size), own.conf.get(size)) == ("64MB", "1GB")


def dealt_tasks(spark, tmp_path, monkeypatch, capsys, job):
    """The plan's lines that deal rows to 33 tasks, for a table of 99 soundings rows and 3 rows a task."""
    made = spark.createDataFrame([], tables.LANDED["soundings"])
    made = spark.range(99).selectExpr("concat('s', id) station").join(made, "station", "left").select(*made.columns)
    made.write.parquet(str(tmp_path / "soundings.parquet"))
    spark.createDataFrame([], tables.LANDED["inventory_lines"]).write.parquet(str(tmp_path / "inventory_lines.parquet"))
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 3)
    job(spark, str(tmp_path)).explain()
    return [line for line in capsys.readouterr().out.splitlines() if ", 33), REPARTITION_BY_NUM" in line]


def test_more_tasks_draw_the_maps_of_larger_tables(spark, tmp_path, monkeypatch, capsys):
    by_cycle, by_sounding = dealt_tasks(spark, tmp_path, monkeypatch, capsys, jobs.upper_air_maps_job)
    assert "hashpartitioning(cycle#" in by_cycle and "hashpartitioning(station#" in by_sounding


def test_more_tasks_average_the_months_of_larger_tables(spark, tmp_path, monkeypatch, capsys):
    by_month, by_sounding = dealt_tasks(spark, tmp_path, monkeypatch, capsys, jobs.monthly_climate_job)
    assert "month#" in by_month and "month#" not in by_sounding
