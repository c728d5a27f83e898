"""Metric refresh: the four network-health tables for the requested windows.

All windows come from one scan of the widest range: rows are tagged with every
window holding them and each metric groups by ``window_label``. Each table is
written once, replacing only the requested labels.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upperair.functions.time import as_utc_instant
from upperair.operators import metrics
from upperair.operators.summaries import reading_counts, station_reports
from upperair.operators.windows import expand_windows, window_bounds
from upperair.session import scratch_dir, use_job_conf
from upperair.sources.store import read_metric, replace_window, stage
from upperair.sources.tables import in_folders, read_folders, read_store

SUMMARIES = {"reports": station_reports, "readings": reading_counts}
METRIC_NAMES = ["launches_by_cycle", "missingness_by_band", "band_stats_daily", "station_uptime"]


def compute_metrics(soundings: DataFrame, end, windows=None, as_of=None,
                    compact: DataFrame | None = None, readings: DataFrame | None = None) -> dict[str, DataFrame]:
    """The four metric frames for the requested windows (lazy).

    ``compact`` (see :func:`upperair.operators.metrics.compact_windowed`), when
    given, replaces the tagged levels for launches, presence and staleness, and
    ``readings`` (see :func:`upperair.operators.summaries.reading_counts`) the levels for
    the band statistics.
    """
    bounds = window_bounds(end, windows)
    windowed = compact if compact is not None else expand_windows(soundings, end, windows)
    return {
        "launches_by_cycle": metrics.launches_by_cycle(windowed),
        "missingness_by_band": metrics.missingness_by_band(windowed),
        "band_stats_daily": metrics.band_stats_nested(soundings, bounds) if readings is None
        else metrics.band_stats_counted(readings, bounds),
        "station_uptime": metrics.station_uptime(windowed, as_of),
    }


def refresh_metrics(spark: SparkSession, soundings: DataFrame, metrics_root: str, end=None,
                    windows=None, as_of=None, tables=None, readings: DataFrame | None = None) -> DataFrame:
    """Compute and store the metric tables; returns rows written per label and table.

    Unknown labels and a zone-less end raise before anything is written. Each
    requested label is replaced, even by no rows; other labels stay. With ``readings``
    (see :func:`compute_metrics`), ``soundings`` may be station reports in place of levels.
    """
    end = as_utc_instant(end)
    if as_of is not None:
        as_of = as_utc_instant(as_of, "as_of")
    labels = [b.label for b in window_bounds(end, windows)]
    use_job_conf(spark)
    written = []
    with scratch_dir(spark, "metrics-compact") as path:
        compact = _stage_compact(spark, soundings, end, labels, path) if set(tables or METRIC_NAMES) - {
            "band_stats_daily"} else None
        frames = compute_metrics(soundings, end, labels, as_of, compact, readings)
        for name in tables or METRIC_NAMES:
            counts = replace_window(frames[name], metrics_root, name, labels)
            written += [(label, name, counts[label]) for label in labels]
    return spark.createDataFrame(written, "window_label string, table_name string, rows bigint")


def _stage_compact(spark: SparkSession, soundings: DataFrame, end, labels, path: str) -> DataFrame:
    """Scan and tag the levels once; keep one row per window, station, cycle and
    band in the new folder ``path`` for the three metrics that need no more."""
    metrics.compact_windows(soundings, window_bounds(end, labels)).write.parquet(path)
    return spark.read.schema(
        "window_label string, station string, time timestamp, pressure double"
    ).parquet(path)


def update_summaries(spark: SparkSession, soundings_root: str, summaries_root: str,
                     folders: list[str] | None = None) -> None:
    """Make the stored summaries anew for the given folders of the soundings store.

    ``folders`` is what :func:`upperair.sources.store.upsert_soundings` reports as rewritten.
    Without it, or without stored summaries, all folders are read. An empty list reads nothing.
    """
    use_job_conf(spark)
    if folders is not None and not _stored(spark, summaries_root, "readings"):
        folders = None
    if folders == []:
        return
    with scratch_dir(spark, "summary-folders") as path:
        levels = read_folders(spark, soundings_root)
        if folders is not None:
            rows = [(*f.split("/"), 1) for f in folders]
            chosen = stage(spark.createDataFrame(rows, "day string, part string, rows bigint"), path)
            levels = in_folders(levels, chosen.filter("rows > 0"))
        for name, summary in SUMMARIES.items():
            (
                summary(levels, "day", "part").hint("rebalance", "day", "part").sortWithinPartitions("day", "part", "time")
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic" if folders is not None else "static")
                .partitionBy("day", "part").parquet(os.path.join(summaries_root, name))
            )


def _stored(spark: SparkSession, root: str, name: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(root, name, "_SUCCESS"))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def refresh_from_summaries(spark: SparkSession, summaries_root: str, metrics_root: str, end=None,
                           windows=None, as_of=None, tables=None) -> DataFrame:
    """:func:`refresh_metrics` from stored summaries alone; no levels are read."""
    end = as_utc_instant(end)
    bounds = window_bounds(end, windows)
    start = min((b.start for b in bounds), default=end)
    reports, readings = (
        spark.read.parquet(os.path.join(summaries_root, name))
        .filter(F.col("day").cast("string").between(str(start.date()), str(end.date())))
        .filter(F.col("time").between(F.lit(start), F.lit(end))).drop("day", "part")
        for name in ("reports", "readings")
    )
    return refresh_metrics(spark, reports, metrics_root, end, windows, as_of, tables, readings)


def scheduled_refresh(spark: SparkSession, ingest, soundings_root: str, metrics_root: str,
                      end=None, windows=None, summaries_root: str | None = None) -> DataFrame:
    """Daily run: ``ingest()`` first, then launches per cycle for all windows ending
    at the ingest end, read back from the stored table.

    With ``summaries_root``, only folders that ``ingest()`` reports as rewritten are read for
    the refresh, and the other metric tables are refreshed as well.
    """
    end = as_utc_instant(end)
    bounds = window_bounds(end, windows)
    done = ingest()
    if summaries_root:
        update_summaries(spark, soundings_root, summaries_root, done["folders"])
        refresh_from_summaries(spark, summaries_root, metrics_root, end, windows, end)
    else:
        start = min((b.start for b in bounds), default=end)
        refresh_metrics(spark, read_store(spark, soundings_root, start=start, end=end), metrics_root,
                        end, windows, tables=["launches_by_cycle"])
    return read_metric(spark, metrics_root, "launches_by_cycle").filter(
        F.col("window_label").isin(*[b.label for b in bounds])
    )
