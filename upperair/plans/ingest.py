"""Ingest pipelines: delivered levels and archive files into the stored soundings.

All stations are cleaned in one distributed plan and upserted in one merge, in
place of a fetch per station. Keep-first per key follows landing order: the
latest-landed delivery wins, ties going to the larger delivery id, then the
lowest position within the delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upperair.functions.time import as_utc_instant
from upperair.operators.levels import (
    filter_synoptic,
    filter_time_range,
    keep_first,
    landing_order,
    normalize_levels,
    select_delivered,
    restrict_to_stations,
    with_landing,
)
from upperair.schemas import KEY, SOUNDING_COLUMNS
from upperair.session import scratch_dir, use_job_conf
from upperair.sources.archive import archive_decode_errors, failed_files, read_landing, read_sounding_archive
from upperair.sources.catalog import read_station_list
from upperair.sources.store import merge_staged, stage, upsert_soundings, write_soundings

DEFAULT_DAYS = 400


def service_levels(level_batches: DataFrame, stations: DataFrame | None, end, days: float,
                   all_hours: bool = False) -> DataFrame:
    """Delivered service levels of listed stations, normalised and filtered, with
    ``delivery_id`` and ``seq`` kept for the keep-first step."""
    raw = select_delivered(level_batches, end, days, synoptic_only=not all_hours)
    if stations is not None:
        raw = restrict_to_stations(raw, stations)
    return normalize_levels(raw, keep=("delivery_id", "seq"))


def archive_levels(archive_lines: DataFrame, deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decoded archive levels with their delivery, and the failed files.

    Returns ``(levels, failed)``: levels carry ``delivery_id``, ``seq`` (the line
    number) and ``file_station``; ``failed`` is one row per file with at least
    one undecodable line, with its delivery's station.
    """
    files = deliveries.filter(F.col("source") == "archive").select(
        "path", "delivery_id", F.col("station").alias("file_station")
    )
    levels = read_sounding_archive(archive_lines).join(files, "path", "left")
    failed = failed_files(archive_lines).join(files, "path", "left").select("path", "file_station")
    return levels, failed


def _drop_failed_stations(levels: DataFrame, failed: DataFrame) -> DataFrame:
    """Levels of stations none of whose archive files failed to decode.

    The failed set is known only after decoding; adaptive execution broadcasts
    it from its measured size, so no separate pass counts it first.
    """
    bad = failed.select(F.col("file_station").alias("station")).distinct()
    kept = levels.join(bad, "station", "left_anti")
    return kept.join(bad.withColumnRenamed("station", "file_station"), "file_station", "left_anti")


def _landing_keep_first(levels: DataFrame, deliveries: DataFrame) -> DataFrame:
    return keep_first(with_landing(levels, deliveries), landing_order()).select(*SOUNDING_COLUMNS)


def service_batch(level_batches, deliveries, station_lines, end, days=DEFAULT_DAYS,
                  all_hours=False) -> DataFrame:
    """The merge batch of the scheduled ingest: one row per key."""
    end = as_utc_instant(end)
    stations = read_station_list(station_lines)
    levels = service_levels(level_batches, stations, end, days, all_hours)
    return _landing_keep_first(levels, deliveries)


def ingest_service_batches(spark: SparkSession, level_batches, deliveries, station_lines,
                           root: str, end=None, days=DEFAULT_DAYS, all_hours=False) -> dict:
    """Scheduled ingest of delivered level batches into the soundings at ``root``.

    A zone-less or non-UTC ``end`` raises before anything is read or written;
    an empty batch writes nothing; re-running leaves the table unchanged.
    """
    end = as_utc_instant(end)
    use_job_conf(spark)
    batch = service_batch(level_batches, deliveries, station_lines, end, days, all_hours)
    return upsert_soundings(spark, batch, root)


def archive_batch(archive_lines, deliveries, station_lines, end, days=DEFAULT_DAYS,
                  all_hours=False, failed: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Merge batch of the archive ingest and the failed files.

    A station with any failed file is dropped whole; the rest are listed,
    ranged, hour-filtered and kept-first by landing order, then line number.
    ``failed`` may supply the failed files if they are known already.
    """
    end = as_utc_instant(end)
    levels, found = archive_levels(archive_lines, deliveries)
    failed = found if failed is None else failed
    levels = _drop_failed_stations(levels, failed)
    levels = restrict_to_stations(levels, read_station_list(station_lines))
    levels = filter_time_range(levels, end, days)
    if not all_hours:
        levels = filter_synoptic(levels)
    return _landing_keep_first(levels, deliveries), failed


def archive_batch_by_file(archive_lines, deliveries, station_lines, end, days=DEFAULT_DAYS,
                          all_hours=False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Like :func:`archive_batch`, but only failed files are dropped, not their
    stations. Returns ``(batch, failed files, quarantined lines)``."""
    end = as_utc_instant(end)
    files = deliveries.filter(F.col("source") == "archive").select(
        "path", "delivery_id", F.col("station").alias("file_station")
    )
    bad = failed_files(archive_lines)
    levels = read_sounding_archive(archive_lines).join(files, "path", "left").join(bad, "path", "left_anti")
    levels = restrict_to_stations(levels, read_station_list(station_lines))
    levels = filter_time_range(levels, end, days)
    if not all_hours:
        levels = filter_synoptic(levels)
    failed = bad.join(files, "path", "left")
    return _landing_keep_first(levels, deliveries), failed, archive_decode_errors(archive_lines)


def ingest_archive_files(spark: SparkSession, archive_lines, deliveries, station_lines,
                         root: str, report: str, end=None, days=DEFAULT_DAYS, all_hours=False) -> dict:
    """Decode landed archive files and upsert them into the soundings at ``root``.

    What became of each listed station (see :func:`ingest_report`) is written to the new
    folder ``report`` and read back as the result's ``report``. It comes from the staged
    batch, so nothing is decoded again for it.
    """
    end = as_utc_instant(end)
    use_job_conf(spark)
    with scratch_dir(spark, "archive-ingest") as path:
        _, failed = archive_levels(archive_lines, deliveries)
        failed = stage(failed, f"{path}/failed")
        batch, _ = archive_batch(archive_lines, deliveries, station_lines, end, days, all_hours, failed)
        return _merge_and_report(spark, batch, root, read_station_list(station_lines),
                                 failed.select(F.col("file_station").alias("station")), path, report)


def _merge_and_report(spark: SparkSession, batch: DataFrame, root: str, listed: DataFrame, failed: DataFrame,
                      scratch: str, report: str) -> dict:
    """Stage the batch below ``scratch``, store the station report and merge the batch."""
    staged = stage(batch, f"{scratch}/batch")
    stations = stage(_station_report(listed, failed, staged), report)
    return merge_staged(spark, staged, root) | {"report": stations}


def ingest_report(archive_lines, deliveries, station_lines, end, days=DEFAULT_DAYS,
                  all_hours=False) -> DataFrame:
    """Per listed station: 'failed', 'ok' or 'empty', and its rows in the batch."""
    batch, failed = archive_batch(archive_lines, deliveries, station_lines, end, days, all_hours)
    return _station_report(read_station_list(station_lines), failed.select(F.col("file_station").alias("station")), batch)


def _station_report(listed: DataFrame, failed: DataFrame, batch: DataFrame) -> DataFrame:
    rows = batch.groupBy("station").agg(F.count("*").alias("rows"))
    failed_ids = failed.distinct().withColumn("failed", F.lit(True))
    joined = listed.join(failed_ids, "station", "left").join(rows, "station", "left")
    status = (
        F.when(F.col("failed"), F.lit("failed"))
        .when(F.coalesce("rows", F.lit(0)) > 0, F.lit("ok"))
        .otherwise(F.lit("empty"))
    )
    return joined.select(
        "station",
        status.alias("status"),
        F.when(F.col("failed"), F.lit(0)).otherwise(F.coalesce("rows", F.lit(0)))
        .cast("bigint").alias("rows"),
    )


def load_station_files(spark: SparkSession, landing: str, station_files, station_lines, root: str,
                       quarantine: str, report: str) -> dict:
    """Load the station text files below ``landing`` into the soundings at ``root``.

    ``station_files`` names each file's path below ``landing``, its station and when it
    landed. Levels of listed stations at 00 and 12 UTC are merged, those of the file that
    landed last winning; a station with an undecodable file is left out whole. A file
    that isn't named yet counts for the station in its headers and gives way to the others.
    Undecodable lines are written to the new folder ``quarantine``, and what became of each
    listed station to ``report``, as in :func:`ingest_archive_files`.
    """
    use_job_conf(spark)
    lines, listed = read_landing(spark, landing), read_station_list(station_lines)
    files = station_files.select("path", F.col("station").alias("file_station"), "landed_at")
    levels = read_sounding_archive(lines).join(files, "path", "left").withColumn(
        "station", F.coalesce("file_station", "station")
    )
    # Only the lines of files that fail are dealt out to find their headers.
    errors = stage(archive_decode_errors(lines.join(F.broadcast(failed_files(lines)), "path", "left_semi")), quarantine)
    with scratch_dir(spark, "station-files") as path:
        failed = stage(errors.select("path").join(files, "path")
                       .select(F.col("file_station").alias("station")).distinct(), f"{path}/failed")
        levels = filter_synoptic(restrict_to_stations(levels, listed).join(failed, "station", "left_anti"))
        order = [F.col("landed_at").desc_nulls_last(), F.col("path").desc(), F.col("seq").asc()]
        batch = keep_first(levels, order).select(*SOUNDING_COLUMNS)
        return _merge_and_report(spark, batch, root, listed, failed, path, report)


def service_report(level_batches, station_lines, end, days=DEFAULT_DAYS, all_hours=False) -> DataFrame:
    """Per listed station, what the scheduled service ingest makes of its deliveries.

    ``delivered`` counts its levels as they came and ``rows`` those that the merge gets.
    ``status`` is 'ok', 'skipped' if none of its levels is in the range and hours, or
    'empty' if it sent none.
    """
    end = as_utc_instant(end)
    listed = read_station_list(station_lines).select("station").distinct()
    merged = service_levels(level_batches, listed, end, days, all_hours).select(*KEY).distinct()
    rows = merged.groupBy("station").agg(F.count("*").alias("rows"))
    delivered = level_batches.groupBy("station").agg(F.count("*").alias("delivered"))
    status = F.when(F.col("rows") > 0, "ok").when(F.col("delivered") > 0, "skipped").otherwise("empty")
    return (
        listed.join(delivered, "station", "left").join(rows, "station", "left").fillna(0, ["delivered", "rows"])
        .select("station", status.alias("status"), "delivered", "rows")
    )


def delivered_levels(level_batches, archive_lines, deliveries, station_lines, end,
                     days=DEFAULT_DAYS, all_hours=False) -> DataFrame:
    """Cleaned levels of every delivery, service and archive together, with ``delivery_id`` and ``seq``.

    A station with an undecodable archive file loses its archive rows only.
    """
    end = as_utc_instant(end)
    stations = read_station_list(station_lines)
    service = service_levels(level_batches, stations, end, days, all_hours)
    levels, failed = archive_levels(archive_lines, deliveries)
    archive = _drop_failed_stations(levels, failed)
    archive = restrict_to_stations(archive, stations)
    archive = filter_time_range(archive, end, days)
    if not all_hours:
        archive = filter_synoptic(archive)
    return service.select("delivery_id", "seq", *SOUNDING_COLUMNS).unionByName(
        archive.select("delivery_id", "seq", *SOUNDING_COLUMNS)
    )


def replay_batch(level_batches, archive_lines, deliveries, station_lines, end,
                 days=DEFAULT_DAYS, all_hours=False) -> DataFrame:
    """:func:`delivered_levels` reduced to one row per key."""
    levels = delivered_levels(level_batches, archive_lines, deliveries, station_lines, end, days, all_hours)
    return _landing_keep_first(levels, deliveries)


def require_registered(arrived: DataFrame, deliveries: DataFrame, key: str) -> None:
    """Raise if any arrived row's ``key`` isn't in the delivery manifest.

    A streamed ingest then fails before its checkpoint moves on, and reads the same
    arrivals again once they are registered.
    """
    known = deliveries.filter(F.col(key).isNotNull()).select(key)
    missing = [r[0] for r in arrived.select(key).distinct().join(known, key, "left_anti").take(5)]
    if missing:
        raise LookupError(f"deliveries not registered yet, by {key}: {missing}")


def delivered_since(level_batches: DataFrame, deliveries: DataFrame, since) -> DataFrame:
    """Normalised levels of deliveries landed at or after ``since``, one row per key
    (latest landing wins), with no time, hour or station filter."""
    since = as_utc_instant(since, "since")
    recent = deliveries.filter(F.col("landed_at") >= F.lit(since)).select("delivery_id")
    raw = level_batches.join(recent, "delivery_id", "left_semi")
    levels = normalize_levels(raw, keep=("delivery_id", "seq"))
    return _landing_keep_first(levels, deliveries)


def repair_soundings(spark: SparkSession, root: str) -> None:
    """Collapse stored rows repeated for one key and replace the stored table."""
    from upperair.operators.audits import repair_stored_duplicates
    from upperair.sources.store import replace_soundings
    from upperair.sources.tables import read_table

    use_job_conf(spark)
    replace_soundings(spark, repair_stored_duplicates(read_table(spark, root)), root)


def replay_deliveries(spark: SparkSession, level_batches, archive_lines, deliveries,
                      station_lines, root: str, end, days=DEFAULT_DAYS) -> None:
    """Rebuild the soundings at ``root`` from nothing by replaying every delivery."""
    end = as_utc_instant(end)
    use_job_conf(spark)
    write_soundings(replay_batch(level_batches, archive_lines, deliveries, station_lines,
                                 end, days), root, mode="errorifexists")
