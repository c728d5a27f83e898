"""Which stations stood in for those that missed a launch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from upperair.functions.time import is_synoptic, utc_hour_start

EARTH_RADIUS_KM = 6371.0


def great_circle_km(a: Column, b: Column) -> Column:
    """Distance on a sphere between two structs of ``lat`` and ``lon`` in degrees (haversine)."""
    north = F.sin(F.radians(b["lat"] - a["lat"]) / 2)
    east = F.sin(F.radians(b["lon"] - a["lon"]) / 2)
    h = north * north + F.cos(F.radians(a["lat"])) * F.cos(F.radians(b["lat"])) * east * east
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def station_places(inventory: DataFrame) -> DataFrame:
    """Each station with a valid position ``at``; of a repeated ID the first line counts."""
    return (
        inventory.groupBy(F.col("stnid").alias("station"))
        .agg(F.min_by(F.struct("lat", "lon"), "line_no").alias("at"))
        .filter("at.lat between -90 and 90 and at.lon between -180 and 180")
    )


def launch_coverage_gaps(in_window: DataFrame, inventory: DataFrame, cycles: list[dt.datetime]) -> DataFrame:
    """Per station and missed cycle, the nearest station that did launch, and its distance.

    ``inventory`` carries ``line_no``; of a repeated ID the first line counts, and stations
    without a valid position are left out. Levels are reduced to one row per station in the
    scan. Each missed launch then looks through its cycle's launches, held as one array that
    the inventory bounds, so no pairs of stations become rows.
    """
    flown = F.collect_set(F.when(is_synoptic("time"), utc_hour_start("time")))
    stations = in_window.groupBy("station").agg(flown.alias("flown")).join(station_places(inventory), "station")
    due = F.array(*[F.lit(c) for c in cycles])
    missed = stations.select("station", "at", F.explode(F.array_except(due, "flown")).alias("cycle"))
    launches = (
        stations.select(F.explode("flown").alias("cycle"), F.struct("station", "at").alias("launch"))
        .groupBy("cycle").agg(F.collect_list("launch").alias("launches"))
    )
    nearest = F.array_min(F.transform("launches", lambda other: F.struct(
        great_circle_km(F.col("at"), other["at"]).alias("distance_km"), other["station"].alias("nearest"))))
    return missed.join(launches, "cycle", "left").withColumn("found", nearest).select(
        "station", "cycle", "found.nearest", "found.distance_km"
    )
