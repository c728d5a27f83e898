"""Screening stored soundings, and figures of single soundings and stations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from upperair.functions.bands import band_of
from upperair.functions.time import utc_date

ABSOLUTE_ZERO = -273.15
GRAVITY = 9.80665
TOP_PRESSURE = 300


def present(name: str) -> Column:
    """The column's value, null where it is NaN, which Spark otherwise ranks above all numbers."""
    return F.when(~F.isnan(name), F.col(name))


def faults_of_level() -> Column:
    """Names of a level's physically impossible values, joined by commas; empty if there are none."""
    t, td, direction = present("t"), present("td"), present("wdir")
    found = {
        "pressure": present("pressure") <= 0,
        "temperature": t < ABSOLUTE_ZERO,
        "dewpoint": (td < ABSOLUTE_ZERO) | (td > t),
        "speed": present("wspd") < 0,
        "direction": (direction < 0) | (direction > 360),
    }
    return F.concat_ws(",", *(F.when(fault, F.lit(name)) for name, fault in found.items()))


def band_stats_by_station(soundings: DataFrame) -> DataFrame:
    """Daily medians per station and band beside the network's: the medians of its stations' medians."""
    measures = {"t": "t", "td": "td", "wind": "wspd"}
    own = (
        soundings.withColumn("date", utc_date("time")).withColumn("band", band_of("pressure")).filter("band is not null")
        .groupBy("station", "date", "band")
        .agg(*(F.median(present(column)).alias(f"{name}_med") for name, column in measures.items()))
    )
    network = own.groupBy("date", "band").agg(*(F.median(f"{name}_med").alias(f"{name}_net") for name in measures))
    return own.join(network, ["date", "band"]).select(
        "station", "date", "band", *(f"{name}_med" for name in measures), *(f"{name}_net" for name in measures)
    )


def precipitable_water(soundings: DataFrame) -> DataFrame:
    """Millimetres of water in each sounding's column, from its lowest level up to 300 hPa.

    The mixing ratio follows from the dewpoint and is integrated over pressure, linear
    between levels. A sounding needs two levels with a pressure and a dewpoint.
    """
    levels = (
        soundings.filter((present("pressure") >= TOP_PRESSURE) & (present("td") > -100))
        .groupBy("station", "time", "pressure").agg(F.avg("td").alias("td"))
    )
    vapour = 6.112 * F.exp(17.67 * F.col("td") / (F.col("td") + 243.5))
    levels = levels.withColumn("w", 0.622 * vapour / (F.col("pressure") - vapour))
    above = Window.partitionBy("station", "time").orderBy("pressure")
    layer = (F.col("w") + F.lag("w").over(above)) / 2 * (F.col("pressure") - F.lag("pressure").over(above))
    return (
        levels.withColumn("layer", layer).groupBy("station", "time")
        .agg((F.sum("layer") * 100 / GRAVITY).alias("pw_mm"), F.count("*").alias("levels"),
             F.max("pressure").alias("p_bottom"), F.min("pressure").alias("p_top"))
        .filter("levels > 1")
    )
