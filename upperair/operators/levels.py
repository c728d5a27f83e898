"""Cleaning of delivered levels: normalise, filter, deduplicate, merge, order.

A level is one row for one station, time and pressure. ``(station, time,
pressure)`` is the logical key, with missing pressures equal to each other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from upperair.functions.bands import band_of
from upperair.functions.time import (
    as_utc_instant,
    instant_from_utc_wall_clock,
    is_synoptic,
    utc_date,
    utc_hour_start,
)
from upperair.operators.windows import within
from upperair.schemas import KEY, SOUNDING_COLUMNS

# Delivered column names and the stored names they become. Either height column
# may carry the geopotential height; the first one present and not missing wins.
RENAMES = {"temperature": "t", "dewpoint": "td", "speed": "wspd", "direction": "wdir"}
HEIGHT_SOURCES = ["geopotential_height", "height"]


def nan_to_null(col: Column) -> Column:
    """NULL where the value is NaN; missing values stay NULL."""
    return F.when(~F.isnan(col), col)


def _double(df: DataFrame, name: str) -> Column:
    if name in df.columns:
        return nan_to_null(F.col(name).cast("double"))
    return F.lit(None).cast("double")


def normalize_time(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``date`` read as UTC becomes ``time``; zoned timestamps are kept as instants."""
    date = raw.schema["date"].dataType.typeName()
    time = instant_from_utc_wall_clock("date") if date == "timestamp_ntz" else F.col("date")
    return raw.select(*keep, time.alias("time"))


def normalize_levels(raw: DataFrame, station: str | None = None,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Delivered levels in the stored column set, one row per input row.

    Stamps ``station`` when given, reads ``date`` as UTC, takes ``gph`` from the
    first height column that is present, renames the measures and turns NaN
    into NULL. Absent measure columns become NULL; an absent ``pressure`` or
    ``date`` is an error, since the key cannot be formed without it.
    """
    missing = [c for c in ("date", "pressure") if c not in raw.columns]
    if missing:
        raise ValueError(f"delivered levels lack key column(s) {missing}")
    station_col = F.lit(station) if station is not None else F.col("station")
    heights = [_double(raw, c) for c in HEIGHT_SOURCES if c in raw.columns]
    gph = F.coalesce(*heights) if heights else F.lit(None).cast("double")
    date = raw.schema["date"].dataType.typeName()
    time = instant_from_utc_wall_clock("date") if date == "timestamp_ntz" else F.col("date")
    return raw.select(
        *keep,
        station_col.alias("station"),
        time.alias("time"),
        _double(raw, "pressure").alias("pressure"),
        gph.alias("gph"),
        *[_double(raw, src).alias(dst) for src, dst in RENAMES.items()],
    )


def time_range(end, days: float) -> tuple[dt.datetime, dt.datetime]:
    """``(end - days, end)`` for a UTC-aware end; a naive end raises ValueError."""
    end = as_utc_instant(end)
    return end - dt.timedelta(days=days), end


def filter_time_range(df: DataFrame, end, days: float, time_col: str = "time") -> DataFrame:
    """Rows with ``end - days <= time <= end``; the bounds reach the Parquet scan."""
    start, stop = time_range(end, days)
    return df.filter(within(F.col(time_col), start, stop))


def prefilter_delivered_range(raw: DataFrame, end, days: float) -> DataFrame:
    """The same range on a delivery's zone-less ``date``, so the scan can prune.

    ``date`` means UTC, so comparing it with the UTC wall clock of the bounds is
    equivalent to comparing the normalised ``time``.
    """
    start, stop = time_range(end, days)
    if raw.schema["date"].dataType.typeName() != "timestamp_ntz":
        return raw.filter(within(F.col("date"), start, stop))
    lo = F.lit(start.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    hi = F.lit(stop.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    return raw.filter(F.col("date").between(lo, hi))


def select_delivered(raw: DataFrame, end, days: float, synoptic_only: bool) -> DataFrame:
    """Range and, optionally, 00/12 UTC hours applied to raw delivered levels.

    A zone-less ``date`` is the UTC wall clock, so both tests run on it directly:
    the range reaches the Parquet scan and no instant is derived for rows that
    are dropped. Zoned input is tested on its instant.
    """
    ranged = prefilter_delivered_range(raw, end, days)
    if raw.schema["date"].dataType.typeName() != "timestamp_ntz":
        return filter_synoptic(ranged, "date") if synoptic_only else ranged
    return ranged.filter(F.hour("date").isin(0, 12)) if synoptic_only else ranged


def filter_synoptic(df: DataFrame, time_col: str = "time") -> DataFrame:
    """Rows in the 00 and 12 UTC hours, at any minute."""
    return df.filter(is_synoptic(time_col))


def assign_band(df: DataFrame) -> DataFrame:
    """Adds ``band``; see :func:`upperair.functions.bands.band_of`."""
    return df.withColumn("band", band_of("pressure"))


def assign_cycle(df: DataFrame) -> DataFrame:
    """Adds the hour bucket ``cycle`` and the UTC calendar ``date``."""
    return df.withColumn("cycle", utc_hour_start("time")).withColumn("date", utc_date("time"))


def restrict_to_stations(levels: DataFrame, stations: DataFrame) -> DataFrame:
    """Levels of listed stations only; exact match, a repeated ID adds nothing."""
    ids = stations.select("station").distinct()
    return levels.join(ids, "station", "left_semi")


def with_landing(levels: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Adds the delivery's ``landed_at``. Levels of a delivery that isn't registered
    stay, without it, and so give way to every registered one."""
    manifest = deliveries.select("delivery_id", "landed_at")
    return levels.join(manifest, "delivery_id", "left")


def keep_first(levels: DataFrame, order: list[Column], key: list[str] | None = None) -> DataFrame:
    """One row per key, the first in ``order``; NULL key values group together.

    ``row_number() = 1`` lets Spark insert a group limit before the shuffle, so
    repeated keys are thinned map-side.
    """
    key = key or KEY
    w = Window.partitionBy(*key).orderBy(*order)
    return levels.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def landing_order() -> list[Column]:
    """Latest landing first, ties to the larger delivery id, then the lowest seq."""
    return [F.col("landed_at").desc_nulls_last(), F.col("delivery_id").desc_nulls_last(), F.col("seq").asc()]


def dedup_levels(levels: DataFrame, deliveries: DataFrame | None = None,
                 order_by: str | list[Column] = "seq") -> DataFrame:
    """Keep one level per key: the latest-landed delivery, then the lowest ``seq``.

    ``levels`` must carry ``delivery_id`` and ``seq`` when ``deliveries`` is given;
    without it, the lowest ``order_by`` wins within what is given.
    """
    if deliveries is not None:
        ranked = with_landing(levels, deliveries)
        order = landing_order()
    else:
        ranked = levels
        order = [F.col(order_by).asc()] if isinstance(order_by, str) else order_by
    return keep_first(ranked, order).select(*SOUNDING_COLUMNS)


def key_match(left: DataFrame, right: DataFrame) -> Column:
    """Null-safe equality of the level key between two frames."""
    return (
        (left["station"] == right["station"])
        & (left["time"] == right["time"])
        & left["pressure"].eqNullSafe(right["pressure"])
    )


def merge_levels(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored rows whose key is not in the batch, plus every batch row.

    Matched keys take the batch's measures, NULLs included; new keys are added;
    nothing else is deleted. ``batch`` must hold one row per key.
    """
    keys = batch.select(*KEY)
    kept = target.join(keys, key_match(target, keys), "left_anti")
    return kept.select(*SOUNDING_COLUMNS).unionByName(batch.select(*SOUNDING_COLUMNS))


def prepare_levels(raw: DataFrame, deliveries: DataFrame, end, days: float = 400,
                   synoptic_only: bool = True) -> DataFrame:
    """A fetch's cleaning without the download, as one lazy plan.

    Range on the raw ``date`` (pushed to the scan), normalise, 00/12 UTC hours
    unless ``synoptic_only`` is false, then keep-first per key by landing order.
    """
    levels = normalize_levels(select_delivered(raw, end, days, synoptic_only),
                              keep=("delivery_id", "seq"))
    return dedup_levels(levels, deliveries)


def sort_levels(df: DataFrame) -> DataFrame:
    """Order by station, time and pressure, missing pressures last."""
    return df.orderBy(
        F.col("station").asc(), F.col("time").asc(), F.col("pressure").asc_nulls_last()
    )


def union_batches(frames: list[DataFrame]) -> DataFrame:
    """Bag union aligned by column name; a column absent from a frame is NULL there."""
    if not frames:
        raise ValueError("union_batches needs at least one frame")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
