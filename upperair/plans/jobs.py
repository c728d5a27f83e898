"""Named jobs over a folder of landed tables (``<name>.parquet`` each).

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame; keyword
parameters default to the standard reporting period used throughout the
documentation: metrics end at 2025-06-30 12:00 UTC with staleness measured at
2025-07-01 01:00 UTC, and the scheduled ingest ends at 2025-10-14 12:00 UTC and
looks back 400 days. Exact quantiles are rounded to 6 decimals in these jobs,
far below the tenths the readings carry, so engines agree bit for bit.

Jobs that write (station lists, rebuilt tables, metric tables) write into new
folders below the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upperair.functions.time import UTC, as_utc_instant
from upperair.operators import audits, coverage, levels, metrics, profiles, records, soundings, views
from upperair.operators.windows import ALL_WINDOWS, expand_windows, label_frame, window_bounds
from upperair.plans import ingest
from upperair.plans.refresh import refresh_metrics
from upperair.session import fresh_dir, use_job_conf
from upperair.sources import archive, catalog
from upperair.sources.store import write_soundings
from upperair.sources.tables import read_landed, read_table, table_path, tasks_for

METRICS_END = dt.datetime(2025, 6, 30, 12, tzinfo=UTC)
METRICS_AS_OF = dt.datetime(2025, 7, 1, 1, tzinfo=UTC)
INGEST_END = dt.datetime(2025, 10, 14, 12, tzinfo=UTC)
INGEST_DAYS = 400
OUTLOOK_START = dt.datetime(2025, 6, 1, tzinfo=UTC)
STATS_DECIMALS = 6
WINDOW = "30d"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_job_conf(spark)
    return read_landed(spark, tables_dir, name)


def _windowed(spark, tables_dir, end, windows=None):
    return expand_windows(_table(spark, tables_dir, "soundings"), end, windows)


def _compact(spark, tables_dir, end, windows=None, by_band=False):
    """Windowed rows reduced to one per window, station, cycle (and band); exact
    for every metric that needs only which stations reported when (and where).
    Metrics whose groups are only window x station (N alone, staleness) use
    the tagged rows instead: their map-side aggregation is already tiny."""
    return metrics.compact_windows(_table(spark, tables_dir, "soundings"),
                                   window_bounds(end, windows), by_band)


def _rounded(stats: DataFrame) -> DataFrame:
    return stats.select(*[
        F.round(c, STATS_DECIMALS).alias(c) if c in views.STAT_COLUMNS + ["med", "p95"] else c
        for c in stats.columns
    ])


def _in_window(spark, tables_dir, end, days):
    return levels.filter_time_range(_table(spark, tables_dir, "soundings"), end, days)


# Stations and catalogues


def read_station_inventory_job(spark, tables_dir, skip_rows=3):
    """Typed station inventory from its fixed-width lines."""
    return catalog.read_station_inventory(_table(spark, tables_dir, "inventory_lines"), skip_rows)


def inventory_decode_errors_job(spark, tables_dir, skip_rows=3):
    """Inventory lines that do not decode into a complete typed record."""
    return catalog.inventory_decode_errors(_table(spark, tables_dir, "inventory_lines"), skip_rows)


def active_stations_job(spark, tables_dir, prefixes=catalog.ACTIVE_PREFIXES, year=2025):
    """Active inventory IDs with the chosen prefixes."""
    return catalog.active_stations(read_station_inventory_job(spark, tables_dir), prefixes, year)


def extract_active_stations_job(spark, tables_dir, out=None,
                                prefixes=catalog.ACTIVE_PREFIXES, year=2025):
    """Active IDs in inventory order, also written as a header-less CSV list."""
    ids = catalog.extract_active_stations(
        _table(spark, tables_dir, "inventory_lines"), prefixes, year
    )
    catalog.write_station_list(ids, out or fresh_dir(spark, "station-list"))
    return ids


def write_station_list_job(spark, tables_dir, out=None):
    """The active ID list written to a new folder, read back line by line."""
    out = out or fresh_dir(spark, "station-list")
    extract_active_stations_job(spark, tables_dir, out)
    return catalog.read_written_list(spark, out)


def read_station_list_job(spark, tables_dir):
    """Configured station IDs."""
    return catalog.read_station_list(_table(spark, tables_dir, "station_list_lines"))


def state_coverage_job(spark, tables_dir, end=METRICS_END, days=30):
    """Active stations per state and how many reported in the window."""
    inventory = read_station_inventory_job(spark, tables_dir)
    active = catalog.active_stations(inventory)
    return audits.state_coverage(inventory, active, _in_window(spark, tables_dir, end, days))


def launch_coverage_gaps_job(spark, tables_dir, end=METRICS_END, days=30):
    """For every launch missed in the window, the nearest station that did launch."""
    start, stop = levels.time_range(end, days)
    half_day = dt.timedelta(hours=12)
    first = stop.replace(hour=stop.hour // 12 * 12, minute=0, second=0, microsecond=0)
    cycles = [first - i * half_day for i in range((first - start) // half_day + 1)]
    inventory = catalog.read_station_inventory(_table(spark, tables_dir, "inventory_lines"), keep_line_no=True)
    gaps = coverage.launch_coverage_gaps(_in_window(spark, tables_dir, end, days), inventory, cycles)
    return gaps.withColumn("distance_km", F.round("distance_km", STATS_DECIMALS))


def silent_listed_stations_job(spark, tables_dir, end=METRICS_END, days=30):
    """Listed stations with no observation in the window."""
    return audits.silent_listed_stations(
        read_station_list_job(spark, tables_dir), _in_window(spark, tables_dir, end, days)
    )


# Delivered levels


def _levels(spark, tables_dir):
    return levels.normalize_levels(
        _table(spark, tables_dir, "level_batches"), keep=("delivery_id", "seq")
    )


def normalize_levels_job(spark, tables_dir):
    """Delivered levels in the stored column set."""
    return levels.normalize_levels(_table(spark, tables_dir, "level_batches"))


def normalize_time_job(spark, tables_dir):
    """Delivery time of each level as a UTC instant."""
    return levels.normalize_time(_table(spark, tables_dir, "level_batches"),
                                 keep=("delivery_id", "seq"))


def restrict_to_stations_job(spark, tables_dir):
    """Delivered levels of listed stations."""
    raw = levels.restrict_to_stations(_table(spark, tables_dir, "level_batches"),
                                      read_station_list_job(spark, tables_dir))
    return levels.normalize_levels(raw, keep=("delivery_id", "seq"))


def dedup_levels_job(spark, tables_dir):
    """One delivered level per key, the latest landing winning."""
    return levels.dedup_levels(_levels(spark, tables_dir), _table(spark, tables_dir, "deliveries"))


def prepare_levels_job(spark, tables_dir, end=INGEST_END, days=INGEST_DAYS, synoptic_only=True):
    """A fetch's cleaning over all delivered levels."""
    return levels.prepare_levels(_table(spark, tables_dir, "level_batches"),
                                 _table(spark, tables_dir, "deliveries"), end, days, synoptic_only)


def sort_levels_job(spark, tables_dir):
    """Prepared levels ordered by station, time and pressure."""
    return levels.sort_levels(prepare_levels_job(spark, tables_dir))


def merge_levels_job(spark, tables_dir):
    """Stored soundings merged with all deduplicated deliveries, without writing."""
    return levels.merge_levels(_table(spark, tables_dir, "soundings"),
                               dedup_levels_job(spark, tables_dir))


def duplicate_levels_report_job(spark, tables_dir):
    """Keys delivered more than once, and whether their copies disagree."""
    return audits.duplicate_levels_report(_levels(spark, tables_dir), tasks_for(_table(spark, tables_dir, "level_batches")))


def delivery_corrections_job(spark, tables_dir):
    """Stored levels whose measures the deliveries change."""
    return audits.delivery_corrections(_table(spark, tables_dir, "soundings"),
                                       dedup_levels_job(spark, tables_dir))


def late_soundings_job(spark, tables_dir):
    """Soundings an earlier delivery should have held."""
    return audits.late_soundings(_levels(spark, tables_dir), _table(spark, tables_dir, "deliveries"))


def union_batches_job(spark, tables_dir):
    """Service levels and decoded archive levels in one bag, by column name."""
    service = _levels(spark, tables_dir)
    files = _table(spark, tables_dir, "deliveries").select("path", "delivery_id")
    decoded = archive.read_sounding_archive(_table(spark, tables_dir, "archive_lines"))
    archived = decoded.join(files, "path", "left").drop("path")
    return levels.union_batches([service, archived]).select(
        "delivery_id", "seq", *levels.SOUNDING_COLUMNS
    )


# Archive files


def read_sounding_archive_job(spark, tables_dir):
    """Decoded archive levels."""
    return archive.read_sounding_archive(_table(spark, tables_dir, "archive_lines"))


def archive_decode_errors_job(spark, tables_dir):
    """Quarantined archive lines."""
    return archive.archive_decode_errors(_table(spark, tables_dir, "archive_lines"))


def ingest_report_job(spark, tables_dir, end=INGEST_END, days=INGEST_DAYS):
    """Per listed station, whether the archive ingest loaded it."""
    return ingest.ingest_report(_table(spark, tables_dir, "archive_lines"),
                                _table(spark, tables_dir, "deliveries"),
                                _table(spark, tables_dir, "station_list_lines"), end, days)


def replay_deliveries_job(spark, tables_dir, root=None, end=INGEST_END, days=INGEST_DAYS):
    """Soundings rebuilt from every delivery into a new table, read back."""
    root = root or fresh_dir(spark, "soundings-replay")
    ingest.replay_deliveries(spark, _table(spark, tables_dir, "level_batches"),
                             _table(spark, tables_dir, "archive_lines"),
                             _table(spark, tables_dir, "deliveries"),
                             _table(spark, tables_dir, "station_list_lines"), root, end, days)
    return read_table(spark, root)


# Stored soundings


def read_table_job(spark, tables_dir):
    """The stored soundings with their declared schema."""
    use_job_conf(spark)
    return read_table(spark, table_path(tables_dir, "soundings"))


def filter_synoptic_job(spark, tables_dir):
    """Stored soundings at 00 and 12 UTC."""
    return levels.filter_synoptic(_table(spark, tables_dir, "soundings"))


def filter_time_range_job(spark, tables_dir, end=METRICS_END, days=30):
    """Stored soundings in a closed trailing range."""
    as_utc_instant(end)
    return _in_window(spark, tables_dir, end, days)


def assign_band_job(spark, tables_dir):
    """Stored soundings with their pressure band."""
    return levels.assign_band(_table(spark, tables_dir, "soundings"))


def assign_cycle_job(spark, tables_dir):
    """Stored soundings with their launch cycle and UTC date."""
    return levels.assign_cycle(_table(spark, tables_dir, "soundings"))


def off_cycle_launches_job(spark, tables_dir, end=METRICS_END, days=30):
    """Per station, synoptic and off-cycle launches in the window."""
    return audits.off_cycle_launches(_in_window(spark, tables_dir, end, days))


def station_outage_runs_job(spark, tables_dir, end=METRICS_END, days=365, min_missed=4):
    """Runs of consecutive missed 00/12 UTC cycles in the last year."""
    start, stop = levels.time_range(end, days)
    return audits.station_outage_runs(_in_window(spark, tables_dir, end, days), start, stop,
                                      min_missed)


def metric_history_backfill_job(spark, tables_dir, first_end=dt.datetime(2025, 6, 1, 12, tzinfo=UTC),
                                last_end=METRICS_END, days=7):
    """Daily history of seven-day reporting figures, one row per day end."""
    first_end, last_end = as_utc_instant(first_end), as_utc_instant(last_end)
    ends = []
    e = first_end
    while e <= last_end:
        ends.append(e)
        e += dt.timedelta(days=1)
    return audits.metric_history_backfill(_table(spark, tables_dir, "soundings"), ends, days)


# Windowed metrics


def expand_windows_job(spark, tables_dir, end=METRICS_END, windows=None):
    """Stored soundings tagged with every window holding them."""
    return _windowed(spark, tables_dir, end, windows)


def station_launches_job(spark, tables_dir, end=METRICS_END, windows=None):
    """Distinct station launches per window."""
    return metrics.station_launches(_compact(spark, tables_dir, end, windows))


def station_count_job(spark, tables_dir, end=METRICS_END, windows=None):
    """Exact distinct stations per window; 0 for an empty window."""
    windowed = _windowed(spark, tables_dir, end, windows)
    return metrics.station_count(windowed, label_frame(windowed, window_bounds(end, windows)))


def approx_station_count_job(spark, tables_dir, end=METRICS_END, windows=None):
    """Approximate distinct stations per window."""
    windowed = _windowed(spark, tables_dir, end, windows)
    return metrics.approx_station_count(windowed, label_frame(windowed, window_bounds(end, windows)))


def launches_by_cycle_job(spark, tables_dir, end=METRICS_END, windows=None):
    """Stations reporting per 00/12 UTC cycle and their share, for each window."""
    return metrics.launches_by_cycle(_compact(spark, tables_dir, end, windows))


def approx_launches_by_cycle_job(spark, tables_dir, end=METRICS_END, windows=None):
    """Launches per cycle from distinct-count sketches."""
    return metrics.approx_launches_by_cycle(_windowed(spark, tables_dir, end, windows))


def band_presence_job(spark, tables_dir, end=METRICS_END, windows=None):
    """Distinct synoptic station-cycle pairs per window, day and band."""
    return metrics.band_presence(_compact(spark, tables_dir, end, windows, by_band=True))


def expected_reports_job(spark, tables_dir, end=METRICS_END, windows=None):
    """Expected reports per window and observed day."""
    return metrics.expected_reports(_compact(spark, tables_dir, end, windows))


def missingness_by_band_job(spark, tables_dir, end=METRICS_END, windows=None):
    """Percentage of expected reports present per day and band."""
    return metrics.missingness_by_band(_compact(spark, tables_dir, end, windows, by_band=True))


def band_stats_daily_job(spark, tables_dir, end=METRICS_END, windows=None):
    """Exact daily median and p95 of t, td and wind per band."""
    soundings = _table(spark, tables_dir, "soundings")
    return _rounded(metrics.band_stats_nested(soundings, window_bounds(end, windows)))


def approx_band_stats_daily_job(spark, tables_dir, end=METRICS_END, windows=None):
    """Approximate daily median and p95 of t, td and wind per band."""
    soundings = _table(spark, tables_dir, "soundings")
    return metrics.approx_band_stats_nested(soundings, window_bounds(end, windows))


def station_uptime_job(spark, tables_dir, end=METRICS_END, as_of=METRICS_AS_OF, windows=None):
    """Last observation per window and station and its age in days."""
    return metrics.station_uptime(_windowed(spark, tables_dir, end, windows),
                                  as_utc_instant(as_of, "as_of"))


def station_reporting_rate_job(spark, tables_dir, end=METRICS_END, windows=None):
    """Share of each window's 00/12 UTC cycles each station reported."""
    return metrics.station_reporting_rate(_compact(spark, tables_dir, end, windows),
                                          window_bounds(end, windows))


def refresh_metrics_job(spark, tables_dir, root=None, end=METRICS_END, as_of=METRICS_AS_OF,
                        windows=None):
    """All four metric tables for all windows, written to a new folder."""
    root = root or fresh_dir(spark, "metrics")
    return refresh_metrics(spark, _table(spark, tables_dir, "soundings"), root, end, windows, as_of)


# Views of one window


def query_launches_job(spark, tables_dir, window="7d", end=METRICS_END):
    """The reporting series of one window; a label that doesn't exist has no rows."""
    known = [w for w in ALL_WINDOWS if w == window]
    return views.query_launches(launches_by_cycle_job(spark, tables_dir, end, known), window)


def query_missingness_job(spark, tables_dir, window=WINDOW, end=METRICS_END):
    """Presence per date and band for one window."""
    return views.query_missingness(missingness_by_band_job(spark, tables_dir, end, [window]),
                                   window)


def query_band_stats_job(spark, tables_dir, window=WINDOW, end=METRICS_END):
    """The six daily band statistics of one window."""
    return views.query_band_stats(band_stats_daily_job(spark, tables_dir, end, [window]), window)


def query_uptime_job(spark, tables_dir, window=WINDOW, end=METRICS_END, as_of=METRICS_AS_OF):
    """Stations of one window, freshest first."""
    return views.query_uptime(station_uptime_job(spark, tables_dir, end, as_of, [window]), window)


def filter_bands_job(spark, tables_dir, window=WINDOW, bands=("1000_850", "lt_200"),
                     end=METRICS_END):
    """Presence rows of chosen bands for one window."""
    chosen = None if bands is None else list(bands)
    return views.filter_bands(missingness_by_band_job(spark, tables_dir, end, [window]), window,
                              chosen)


def select_band_metric_job(spark, tables_dir, metric="Dewpoint (degC)", window=WINDOW,
                           end=METRICS_END):
    """One measure's median and p95 per date and band."""
    return views.select_band_metric(band_stats_daily_job(spark, tables_dir, end, [window]),
                                    metric, window)


def filter_station_prefix_job(spark, tables_dir, prefix="USM9000", window=WINDOW,
                              end=METRICS_END, as_of=METRICS_AS_OF):
    """Uptime rows of stations with a literal ID prefix."""
    uptime = station_uptime_job(spark, tables_dir, end, as_of, [window])
    rows = uptime.filter(F.col("window_label") == window).drop("window_label")
    return views.filter_station_prefix(rows, prefix)


def launch_kpis_job(spark, tables_dir, window="7d", end=METRICS_END):
    """Headline figures of one window."""
    return views.launch_kpis(launches_by_cycle_job(spark, tables_dir, end, [window]), window)


def available_bands_job(spark, tables_dir, window=WINDOW, end=METRICS_END):
    """Bands present in one window, in order of first appearance."""
    return views.available_bands(missingness_by_band_job(spark, tables_dir, end, [window]), window)


def pivot_presence_job(spark, tables_dir, window=WINDOW, bands=None, end=METRICS_END):
    """Date-by-band matrix of presence percentages."""
    return views.pivot_presence(missingness_by_band_job(spark, tables_dir, end, [window]), window,
                                bands)


def pivot_band_stats_job(spark, tables_dir, window=WINDOW, metric="Wind speed (m/s)", stat="med",
                         bands=None, end=METRICS_END):
    """Date-by-band matrix of one measure's median or p95."""
    return views.pivot_band_stats(band_stats_daily_job(spark, tables_dir, end, [window]), window,
                                  metric, stat, bands)


def profile_reach_job(spark, tables_dir, end=METRICS_END, windows=None):
    """Per window and station, synoptic launches reaching above 200 hPa."""
    return metrics.profile_reach(metrics.compact_windows(
        _table(spark, tables_dir, "soundings"), window_bounds(end, windows), by_band=False, top=True))


def temperature_bias_job(spark, tables_dir, end=METRICS_END, days=30):
    """Per station and band, mean gap of daily temperature to the network's."""
    bias = audits.temperature_bias(_in_window(spark, tables_dir, end, days))
    return bias.withColumn("mean_bias", F.round("mean_bias", STATS_DECIMALS))


# Single soundings and stations


def ingest_report_service_job(spark, tables_dir, end=INGEST_END, days=ingest.DEFAULT_DAYS):
    """Per listed station, whether the scheduled service ingest loads, skips or lacks its levels."""
    return ingest.service_report(_table(spark, tables_dir, "level_batches"),
                                 _table(spark, tables_dir, "station_list_lines"), end, days)


def band_stats_by_station_job(spark, tables_dir):
    """Daily medians per station and band beside the network's."""
    return soundings.band_stats_by_station(_table(spark, tables_dir, "soundings"))


def precipitable_water_job(spark, tables_dir):
    """Precipitable water of every stored sounding."""
    return soundings.precipitable_water(_table(spark, tables_dir, "soundings"))


def screen_soundings_job(spark, tables_dir, root=None):
    """Split the stored soundings into clean rows, written to ``<root>/soundings``, and
    faulty ones, written to ``<root>/quarantine`` and returned with their faults."""
    root = root or fresh_dir(spark, "screened")
    marked = _table(spark, tables_dir, "soundings").withColumn("faults", soundings.faults_of_level())
    write_soundings(marked.filter("faults = ''"), os.path.join(root, "soundings"))
    marked.filter("faults != ''").write.parquet(os.path.join(root, "quarantine"))
    return spark.read.schema(marked.schema).parquet(os.path.join(root, "quarantine"))


# Profiles and records


def _clean_soundings(spark, tables_dir):
    """The stored soundings without faulty rows, and over how many tasks to deal them."""
    stored = _table(spark, tables_dir, "soundings")
    return stored.filter(soundings.faults_of_level() == ""), tasks_for(stored)


def _places(spark, tables_dir):
    inventory = catalog.read_station_inventory(_table(spark, tables_dir, "inventory_lines"), keep_line_no=True)
    return coverage.station_places(inventory)


def standard_level_profiles_job(spark, tables_dir):
    """Every stored sounding at the standard pressure levels."""
    return profiles.standard_level_profiles(*_clean_soundings(spark, tables_dir))


def monthly_climate_job(spark, tables_dir):
    """Monthly means per station, launch hour and standard level."""
    clean, tasks = _clean_soundings(spark, tables_dir)
    return profiles.monthly_climate(profiles.standard_level_profiles(clean, tasks), tasks)


def upper_air_maps_job(spark, tables_dir, level=500):
    """Height and temperature of one level on a worldwide grid, per launch cycle."""
    clean, tasks = _clean_soundings(spark, tables_dir)
    return profiles.upper_air_maps(profiles.standard_level_profiles(clean, tasks), _places(spark, tables_dir), level, tasks)


def hydrostatic_heights_job(spark, tables_dir):
    """Height of every stored level as pressure, temperature and humidity give it."""
    return profiles.hydrostatic_heights(*_clean_soundings(spark, tables_dir))


def convective_indices_job(spark, tables_dir):
    """Thunderstorm potential of every stored sounding."""
    return profiles.convective_indices(*_clean_soundings(spark, tables_dir))


def balloon_drift_job(spark, tables_dir):
    """Position of every delivered balloon at every level of its flight."""
    return profiles.balloon_drift(_table(spark, tables_dir, "level_batches"), _table(spark, tables_dir, "deliveries"),
                                  _places(spark, tables_dir))


def level_history_job(spark, tables_dir, root=None, end=INGEST_END, days=INGEST_DAYS):
    """All values that each delivered level has had, written as a table and read back."""
    root = root or fresh_dir(spark, "level-history")
    deliveries = _table(spark, tables_dir, "deliveries")
    arrivals = ingest.delivered_levels(_table(spark, tables_dir, "level_batches"), _table(spark, tables_dir, "archive_lines"),
                                       deliveries, _table(spark, tables_dir, "station_list_lines"), end, days)
    history = records.level_history(arrivals, deliveries)
    history.write.parquet(root)
    return spark.read.schema(history.schema).parquet(root)


def sensor_breaks_job(spark, tables_dir):
    """Per station and band, the clearest jump of its temperatures against the network's."""
    return records.sensor_breaks(band_stats_by_station_job(spark, tables_dir))


def launch_outlook_job(spark, tables_dir, start=OUTLOOK_START, cycles=60):
    """Chance that each station reports each launch cycle of a month."""
    return records.launch_outlook(_table(spark, tables_dir, "soundings"), start, cycles)
