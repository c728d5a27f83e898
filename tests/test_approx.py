"""Approximate metrics stay within their stated error of the exact ones."""

import math

from pyspark.sql import functions as F

from upperair.functions.bands import band_of
from upperair.functions.time import utc_date
from upperair.operators.windows import expand_windows
from upperair.plans import jobs


def test_approx_station_count_within_five_percent(spark, sf001):
    exact = {r.window_label: r.stations for r in jobs.station_count_job(spark, sf001).collect()}
    approx = {r.window_label: r.stations_approx
              for r in jobs.approx_station_count_job(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for label, n in exact.items():
        assert abs(approx[label] - n) <= 0.05 * n


def test_approx_launches_same_cycles_within_five_percent(spark, sf001):
    exact = {(r.window_label, r.cycle): r for r in jobs.launches_by_cycle_job(spark, sf001).collect()}
    approx = {(r.window_label, r.cycle): r
              for r in jobs.approx_launches_by_cycle_job(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for key, e in exact.items():
        a = approx[key]
        assert abs(a.stations_reporting - e.stations_reporting) <= 0.05 * e.stations_reporting
        assert abs(a.pct_reporting - e.pct_reporting) <= 0.05 * e.pct_reporting


def test_approx_quantiles_within_rank_error(spark, sf001):
    approx = {(r.window_label, r.date, r.band): r
              for r in jobs.approx_band_stats_daily_job(spark, sf001).collect()}
    windowed = expand_windows(jobs.read_table_job(spark, sf001), jobs.METRICS_END)
    groups = windowed.select(
        "window_label", utc_date("time").alias("date"), band_of("pressure").alias("band"),
        "t", "td", "wspd",
    ).filter(F.col("band").isNotNull()).groupBy("window_label", "date", "band").agg(
        *[F.array_sort(F.collect_list(c)).alias(c) for c in ("t", "td", "wspd")]
    )
    checked = 0
    for g in groups.collect():
        row = approx.pop((g.window_label, g.date, g.band))
        for measure, prefix in (("t", "t"), ("td", "td"), ("wspd", "wind")):
            values = g[measure]
            for q, suffix in ((0.5, "med"), (0.95, "p95")):
                got = row[f"{prefix}_{suffix}"]
                if not values:
                    assert got is None
                    continue
                n = len(values)
                lo = values[max(0, math.floor(q * (n - 1) - 0.01 * n))]
                hi = values[min(n - 1, math.ceil(q * (n - 1) + 0.01 * n))]
                assert lo <= got <= hi
                checked += 1
    assert not approx and checked > 0
