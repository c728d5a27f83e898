"""Read-side views of the metric tables for one window: series, filters, pivots, KPIs.

Each view filters to one ``window_label`` first, which prunes the stored table to
that label's partition folder, then drops the label column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from upperair.functions.bands import BANDS


def _one_window(df: DataFrame, window: str) -> DataFrame:
    return df.filter(F.col("window_label") == F.lit(window)).drop("window_label")


def query_launches(launches: DataFrame, window: str = "7d") -> DataFrame:
    """Station count and percentage per cycle, in time order."""
    return _one_window(launches, window).select(
        "cycle", "stations_reporting", "pct_reporting"
    ).orderBy(F.col("cycle").asc_nulls_last())


def query_missingness(missingness: DataFrame, window: str = "30d") -> DataFrame:
    """Presence per date and band, ordered by date then band label as text."""
    return _one_window(missingness, window).select("date", "band", "pct_present").orderBy(
        F.col("date").asc_nulls_last(), F.col("band").asc_nulls_last()
    )


STAT_COLUMNS = ["t_med", "t_p95", "td_med", "td_p95", "wind_med", "wind_p95"]


def query_band_stats(stats: DataFrame, window: str = "30d") -> DataFrame:
    """The six daily band statistics, ordered by date then band label."""
    return _one_window(stats, window).select("date", "band", *STAT_COLUMNS).orderBy(
        F.col("date").asc_nulls_last(), F.col("band").asc_nulls_last()
    )


def query_uptime(uptime: DataFrame, window: str = "30d") -> DataFrame:
    """Stations with last observation and staleness, freshest first."""
    return _one_window(uptime, window).select(
        "station", "last_seen", "days_since_last"
    ).orderBy(F.col("days_since_last").asc_nulls_last(), F.col("station").asc_nulls_last())


def filter_bands(missingness: DataFrame, window: str = "30d",
                 bands: list[str] | None = None) -> DataFrame:
    """Presence rows of the chosen bands; ``None`` keeps all, ``[]`` keeps none."""
    rows = _one_window(missingness, window).select("date", "band", "pct_present")
    if bands is None:
        return rows
    if not bands:
        return rows.limit(0)
    return rows.filter(F.col("band").isin(*bands))


def metric_columns(metric: str) -> tuple[str, str]:
    """The (median, p95) columns a display name selects: 'Temp...' is t,
    'Dew...' is td and any other name wind speed (case-sensitive prefixes)."""
    if metric.startswith("Temp"):
        return "t_med", "t_p95"
    if metric.startswith("Dew"):
        return "td_med", "td_p95"
    return "wind_med", "wind_p95"


def select_band_metric(stats: DataFrame, metric: str, window: str | None = None) -> DataFrame:
    """One measure's median and p95 as ``med`` and ``p95`` per date and band."""
    med, p95 = metric_columns(metric)
    rows = stats if window is None else _one_window(stats, window)
    return rows.select("date", "band", F.col(med).alias("med"), F.col(p95).alias("p95"))


def filter_station_prefix(uptime: DataFrame, prefix: str = "") -> DataFrame:
    """Rows whose station begins with ``prefix`` literally; '' keeps all."""
    if not prefix:
        return uptime
    return uptime.filter(F.col("station").startswith(F.lit(prefix)))


def launch_kpis(launches: DataFrame, window: str = "7d") -> DataFrame:
    """Latest cycle's count and percentage, its text form, and the cycle count.

    One row when the window has launches, none otherwise. The text keeps one
    decimal, rounding half to even on the exact double (6.25 gives '6.2%').
    """
    rows = launches.filter(F.col("window_label") == F.lit(window))
    latest = F.max_by(F.struct("stations_reporting", "pct_reporting"), F.col("cycle"))
    kpis = rows.groupBy("window_label").agg(
        F.max("cycle").alias("latest_cycle"),
        latest.alias("_latest"),
        F.count_distinct("cycle").alias("cycles"),
    )
    pct = F.col("_latest.pct_reporting")
    text = F.concat(F.regexp_replace(F.format_number(pct, 1), ",", ""), F.lit("%"))
    return kpis.select(
        "latest_cycle",
        F.col("_latest.stations_reporting").alias("stations_reporting"),
        pct.alias("pct_reporting"),
        text.alias("pct_text"),
        F.col("cycles").cast("bigint").alias("cycles"),
    )


def available_bands(missingness: DataFrame, window: str = "30d") -> DataFrame:
    """Bands present in a window, in order of first appearance by (date, band).

    At most one row per band label reaches the final ranking, so its single
    ordering task handles four rows.
    """
    first = _one_window(missingness, window).groupBy("band").agg(
        F.min("date").alias("first_date")
    )
    rank = Window.orderBy(F.col("first_date").asc_nulls_last(), F.col("band").asc_nulls_last())
    return first.select(
        "band", F.row_number().over(rank).cast("int").alias("position"), "first_date"
    )


def _pivot(rows: DataFrame, value: Column, bands: list[str]) -> DataFrame:
    chosen = rows.filter(F.col("band").isin(*bands)) if bands else rows.limit(0)
    wide = chosen.groupBy("date").pivot("band", bands).agg(F.max(value))
    return wide.select("date", *[F.col(f"`{b}`").cast("double").alias(b) for b in bands]).orderBy(
        F.col("date").asc_nulls_last()
    )


def pivot_presence(missingness: DataFrame, window: str = "30d",
                   bands: list[str] | None = None) -> DataFrame:
    """Date-by-band matrix of presence, dates without a chosen band dropped."""
    bands = list(BANDS) if bands is None else list(bands)
    return _pivot(_one_window(missingness, window), F.col("pct_present"), bands)


def pivot_band_stats(stats: DataFrame, window: str = "30d", metric: str = "Temperature",
                     stat: str = "med", bands: list[str] | None = None) -> DataFrame:
    """Date-by-band matrix of one measure's median (``stat='med'``) or p95."""
    bands = list(BANDS) if bands is None else list(bands)
    med, p95 = metric_columns(metric)
    column = med if stat in ("med", "median") else p95
    return _pivot(_one_window(stats, window), F.col(column), bands)
