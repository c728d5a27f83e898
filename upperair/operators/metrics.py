"""The four network-health metrics and the steps between them.

Every function takes ``windowed`` rows (soundings tagged by
:func:`upperair.operators.windows.expand_windows`) and groups by ``window_label``,
so all windows are computed in one pass over the data. Distinct counts are done
as two-level aggregations that Spark combines map-side before the shuffle, and
the per-window denominator (one row per label) is the only broadcast side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upperair.functions.bands import band_code, band_floor, band_of
from upperair.functions.time import is_synoptic, utc_date, utc_hour_start
from upperair.operators.windows import expand_over


def compact_windowed(windowed: DataFrame) -> DataFrame:
    """One row per (window, station, cycle, band) standing in for its levels.

    Launch counts, band presence, the denominator N and staleness depend only on
    which stations have rows in which cycles and bands, and on the latest time,
    so they give the same result over this compact table as over ``windowed``:
    ``time`` keeps the group's latest instant (same hour, so the same cycle) and
    ``pressure`` one pressure of the band (so the same band).
    """
    return windowed.groupBy(
        "window_label",
        "station",
        utc_hour_start("time").alias("cycle"),
        band_of("pressure").alias("band"),
    ).agg(F.max("time").alias("time"), F.max("pressure").alias("pressure")).select(
        "window_label", "station", "time", "pressure"
    )


def compact_windows(soundings: DataFrame, bounds, by_band: bool = True,
                    label_col: str = "window_label", top: bool = False) -> DataFrame:
    """:func:`compact_windowed` without tagging every level first.

    Rows are grouped during the scan by station, cycle, band and slot, where the
    slot says on which side of every window bound a row falls, so all rows of a
    group belong to the same windows even when a bound cuts through an hour.
    Only the compact rows (one per group) are then tagged with their windows.
    The level rows are read once and never replicated. Without ``by_band`` the
    groups ignore pressure, which then is not read at all (for metrics that do
    not look at bands); with it, ``pressure`` is the band's floor. With ``top`` groups
    keep their lowest pressure. The groups hold nothing that only one metric needs, so
    parts of a query that start from them share a single scan and shuffle.
    """
    columns = ["station", "time", "pressure"] if by_band or top else ["station", "time"]
    if not bounds:
        return expand_over(soundings.select(*columns), bounds, label_col=label_col)
    time = F.col("time")
    starts = sorted({b.start for b in bounds})
    ends = sorted({b.end for b in bounds})
    slot = F.lit(0)
    for s in starts:
        slot = slot + (time >= F.lit(s)).cast("int") * F.lit(len(ends) + 1)
    for e in ends:
        slot = slot + (time > F.lit(e)).cast("int")
    ranged = soundings.filter(time.between(F.lit(starts[0]), F.lit(ends[-1])))
    keys = [F.col("station"), utc_hour_start("time").alias("cycle"), slot.alias("slot")]
    kept = [F.max("time").alias("time")]
    if by_band:
        keys.append(band_code("pressure").alias("band"))
    if top:
        kept.append(F.min("pressure").alias("pressure"))
    groups = ranged.groupBy(*keys).agg(*kept)
    if by_band and not top:
        groups = groups.withColumn("pressure", band_floor("band"))
    return expand_over(groups.select(*columns), bounds, label_col=label_col)


def station_launches(windowed: DataFrame) -> DataFrame:
    """Distinct ``(window_label, station, cycle)`` at the 00 and 12 UTC hours."""
    return (
        windowed.filter(is_synoptic("time"))
        .select("window_label", "station", utc_hour_start("time").alias("cycle"))
        .distinct()
    )


def station_count(windowed: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Exact distinct stations per window at any hour: the denominator N.

    With ``labels`` (one row per requested label) a window holding no rows gets 0.
    """
    counts = windowed.groupBy("window_label").agg(
        F.count_distinct("station").alias("stations")
    )
    if labels is None:
        return counts
    return labels.join(counts, "window_label", "left").select(
        "window_label", F.coalesce("stations", F.lit(0)).cast("bigint").alias("stations")
    )


def _denominator(windowed: DataFrame, stations: DataFrame | None = None) -> DataFrame:
    # One row per label, so broadcasting it is bounded by the labels requested.
    return F.broadcast(station_count(windowed) if stations is None else stations)


def launches_by_cycle(windowed: DataFrame, stations: DataFrame | None = None) -> DataFrame:
    """Stations reporting per 00/12 UTC cycle, and their share of N, per window.

    ``stations`` (``window_label, stations``) may supply N computed elsewhere.
    """
    counts = station_launches(windowed).groupBy("window_label", "cycle").agg(
        F.count("*").alias("stations_reporting")
    )
    return counts.join(_denominator(windowed, stations), "window_label").select(
        "window_label",
        "cycle",
        F.col("stations_reporting").cast("int").alias("stations_reporting"),
        F.try_divide(F.lit(100.0) * F.col("stations_reporting"), F.col("stations"))
        .alias("pct_reporting"),
    )


def band_presence(windowed: DataFrame) -> DataFrame:
    """Distinct synoptic ``(station, cycle)`` pairs per window, day and band."""
    pairs = (
        windowed.filter(is_synoptic("time"))
        .select(
            "window_label",
            "station",
            utc_hour_start("time").alias("cycle"),
            band_of("pressure").alias("band"),
        )
        .distinct()
    )
    # Rows without a band go by their count of 0. A filter on the band itself would move
    # into the scan, which the denominator could then no longer share.
    return pairs.groupBy("window_label", utc_date("cycle").alias("date"), "band").agg(
        F.count("band").alias("present_pairs")
    ).filter("present_pairs > 0")


def expected_reports(windowed: DataFrame, stations: DataFrame | None = None) -> DataFrame:
    """Two reports a day for every station of the window, per observed day.

    The distinct days are joined to ``2 * N``, so days x stations is never built.
    """
    days = windowed.select("window_label", utc_date("time").alias("date")).distinct()
    return days.join(_denominator(windowed, stations), "window_label").select(
        "window_label", "date", (F.col("stations") * 2).cast("bigint").alias("expected")
    )


def missingness_by_band(windowed: DataFrame, stations: DataFrame | None = None) -> DataFrame:
    """Percentage of expected station-cycle reports present per day and band.

    A present pair's day always holds rows, so its expected count is ``2 * N``
    of the window; the join to the observed days is therefore a join to N.
    """
    presence = band_presence(windowed)
    return presence.join(_denominator(windowed, stations), "window_label").select(
        "window_label",
        "date",
        "band",
        F.try_divide(F.lit(100.0) * F.col("present_pairs"), F.col("stations") * 2)
        .alias("pct_present"),
    )


def _nan_free(col: str):
    c = F.col(col)
    return F.when(~F.isnan(c), c)


def _stat_levels(df: DataFrame, *keys: str) -> DataFrame:
    return df.select(
        *keys,
        utc_date("time").alias("date"),
        band_of("pressure").alias("band"),
        _nan_free("t").alias("t"),
        _nan_free("td").alias("td"),
        _nan_free("wspd").alias("wspd"),
    ).filter(F.col("band").isNotNull())


def _quantile_columns(levels: DataFrame, keys: list[str], agg) -> DataFrame:
    quantiles = [0.5, 0.95]
    stats = levels.groupBy(*keys).agg(
        agg("t", quantiles).alias("_t"),
        agg("td", quantiles).alias("_td"),
        agg("wspd", quantiles).alias("_w"),
    )
    return stats.select(
        *keys,
        F.col("_t")[0].alias("t_med"),
        F.col("_t")[1].alias("t_p95"),
        F.col("_td")[0].alias("td_med"),
        F.col("_td")[1].alias("td_p95"),
        F.col("_w")[0].alias("wind_med"),
        F.col("_w")[1].alias("wind_p95"),
    )


def _exact(col, quantiles):
    return F.percentile(col, quantiles)


def band_stats_daily(windowed: DataFrame) -> DataFrame:
    """Exact interpolated median and p95 of t, td and wind per window, day and band.

    ``percentile`` keeps a count per distinct value; readings in tenths have few
    distinct values, so each group's state stays small and is combined map-side.
    """
    keys = ["window_label", "date", "band"]
    return _quantile_columns(_stat_levels(windowed, "window_label"), keys, _exact)


def band_stats_nested(soundings: DataFrame, bounds, agg=_exact) -> DataFrame:
    """:func:`band_stats_daily` for windows sharing one end, without tagging rows.

    Windows ending together are nested, so every day after a window's start day
    lies wholly inside it. Quantiles are computed once per (day, band) over the
    widest range and handed to each window whose start day precedes that day;
    only each window's own start day, which it holds in part, is aggregated
    separately. Each row then feeds one group instead of up to one per window.
    """
    return _nested(soundings, bounds, lambda rows, *keys: _quantile_columns(
        _stat_levels(rows, *keys), [*keys, "date", "band"], agg))


def band_stats_counted(readings: DataFrame, bounds) -> DataFrame:
    """:func:`band_stats_nested` from counted readings; see :func:`upperair.operators.summaries.reading_counts`."""
    def stats(rows: DataFrame, *keys: str) -> DataFrame:
        of = lambda m: F.percentile(F.when(F.col("measure") == m, F.col("value")), [0.5, 0.95], F.col("n"))
        found = rows.groupBy(*keys, utc_date("time").alias("date"), "band").agg(*[of(m).alias(m) for m in ("t", "td", "wspd")])
        names = {"t": "t", "td": "td", "wspd": "wind"}
        return found.select(*keys, "date", "band", *[
            F.col(m)[i].alias(f"{name}_{q}") for m, name in names.items() for i, q in enumerate(("med", "p95"))])

    return _nested(readings, bounds, stats)


def _nested(rows: DataFrame, bounds, stats) -> DataFrame:
    """``stats(rows, *keys)`` per day and band for every window; all windows share one end."""
    if not bounds:
        return stats(rows.withColumn("window_label", F.lit(None).cast("string")).limit(0), "window_label")
    end = bounds[0].end
    if any(b.end != end for b in bounds):
        raise ValueError("daily band statistics need windows sharing one end")
    lo = min(b.start for b in bounds)
    whole_days = stats(rows.filter(F.col("time").between(F.lit(lo), F.lit(end))))
    starts = F.array(*[
        F.struct(F.lit(b.label).alias("label"),
                 F.lit(b.start.date()).alias("first_whole"))
        for b in bounds
    ])
    # Each (day, band) result goes to the windows whose start day precedes it.
    later = whole_days.select(F.explode(starts).alias("_w"), *whole_days.columns).filter(
        F.col("date") > F.col("_w.first_whole")
    ).select(F.col("_w.label").alias("window_label"), *whole_days.columns)
    # Time ranges reach the scan, which then skips all but the windows' start days.
    start_days = F.lit(False)
    for b in bounds:
        midnight = dt.datetime.combine(b.start.date() + dt.timedelta(days=1), dt.time(), b.start.tzinfo)
        start_days |= (F.col("time") >= F.lit(b.start)) & (F.col("time") < F.lit(midnight)) & (F.col("time") <= F.lit(end))
    edge = expand_over(rows.filter(start_days), bounds).filter(
        utc_date("time") == F.element_at(
            F.create_map(*[x for b in bounds for x in (F.lit(b.label), F.lit(b.start.date()))]),
            F.col("window_label"),
        )
    )
    return later.unionByName(stats(edge, "window_label"))


def days_between(later, earlier):
    """UTC midnights crossed from ``earlier`` to ``later``, as a double."""
    return F.datediff(utc_date(later), utc_date(earlier)).cast("double")


def station_uptime(windowed: DataFrame, as_of=None) -> DataFrame:
    """Last observation per window and station, and its age in days at ``as_of``.

    ``as_of`` defaults to the current time; pass it for reproducible results.
    """
    as_of_col = F.current_timestamp() if as_of is None else F.lit(as_of)
    return (
        windowed.groupBy("window_label", "station")
        .agg(F.max("time").alias("last_seen"))
        .select(
            "window_label",
            "station",
            "last_seen",
            days_between(as_of_col, F.col("last_seen")).alias("days_since_last"),
        )
    )


def approx_station_count(windowed: DataFrame, labels: DataFrame | None = None,
                         rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of N per window; fixed-size state per group."""
    counts = windowed.groupBy("window_label").agg(
        F.approx_count_distinct("station", rsd).alias("stations_approx")
    )
    if labels is None:
        return counts
    return labels.join(counts, "window_label", "left").select(
        "window_label",
        F.coalesce("stations_approx", F.lit(0)).cast("bigint").alias("stations_approx"),
    )


def approx_launches_by_cycle(windowed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Launches per cycle from HyperLogLog++ sketches, without any exact distinct."""
    synoptic = windowed.filter(is_synoptic("time")).select(
        "window_label", "station", utc_hour_start("time").alias("cycle")
    )
    counts = synoptic.groupBy("window_label", "cycle").agg(
        F.approx_count_distinct("station", rsd).alias("stations_reporting")
    )
    n = F.broadcast(approx_station_count(windowed, rsd=rsd))
    return counts.join(n, "window_label").select(
        "window_label",
        "cycle",
        F.col("stations_reporting").cast("int").alias("stations_reporting"),
        F.try_divide(F.lit(100.0) * F.col("stations_reporting"), F.col("stations_approx"))
        .alias("pct_reporting"),
    )


def _approx(accuracy):
    def agg(col, quantiles):
        return F.percentile_approx(col, quantiles, accuracy)
    return agg


def approx_band_stats_daily(windowed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Daily band quantiles from Greenwald-Khanna sketches (rank error 1/accuracy)."""
    keys = ["window_label", "date", "band"]
    return _quantile_columns(_stat_levels(windowed, "window_label"), keys, _approx(accuracy))


def approx_band_stats_nested(soundings: DataFrame, bounds, accuracy: int = 10_000) -> DataFrame:
    """:func:`approx_band_stats_daily` computed as in :func:`band_stats_nested`."""
    return band_stats_nested(soundings, bounds, _approx(accuracy))


def synoptic_instants(start, end) -> int:
    """How many 00:00 or 12:00 UTC instants lie in ``[start, end]``."""
    import math

    half_day = 12 * 3600
    lo = math.ceil(start.timestamp() / half_day)
    hi = math.floor(end.timestamp() / half_day)
    return max(0, hi - lo + 1)


def station_reporting_rate(windowed: DataFrame, bounds) -> DataFrame:
    """Share of a window's 00/12 UTC cycles each station reported, per window.

    The expected count per label is arithmetic on the bounds (15 for a 7d window
    ending on a cycle) and travels as a literal map, not as a table.
    """
    expected = F.create_map(*[
        x for b in bounds for x in (F.lit(b.label), F.lit(synoptic_instants(b.start, b.end)))
    ])
    launch = F.when(is_synoptic("time"), utc_hour_start("time"))
    return (
        windowed.groupBy("window_label", "station")
        .agg(F.count_distinct(launch).alias("reported"))
        .select(
            "window_label",
            "station",
            F.col("reported").cast("int").alias("cycles_reported"),
            expected[F.col("window_label")].cast("int").alias("cycles_expected"),
        )
        .withColumn(
            "pct",
            F.try_divide(F.lit(100.0) * F.col("cycles_reported"), F.col("cycles_expected")),
        )
    )


def profile_reach(windowed: DataFrame, top_hpa: float = 200.0) -> DataFrame:
    """Per window and station, synoptic launches and how many reached above ``top_hpa``.

    A launch whose lowest reported pressure stays at or above ``top_hpa`` ended
    early (balloon burst or lost signal); a launch with no pressure at all counts
    as not reaching it. One row per station with a synoptic launch in the window.
    """
    per_launch = (
        windowed.filter(is_synoptic("time"))
        .groupBy("window_label", "station", utc_hour_start("time").alias("cycle"))
        .agg(F.min("pressure").alias("top"))
    )
    return per_launch.groupBy("window_label", "station").agg(
        F.count("*").alias("launches"),
        F.count(F.when(F.col("top") < F.lit(top_hpa), 1)).alias("reached"),
    ).select(
        "window_label",
        "station",
        F.col("launches").cast("bigint"),
        F.col("reached").cast("bigint"),
        F.try_divide(F.lit(100.0) * F.col("reached"), F.col("launches")).alias("pct_reached"),
    )
