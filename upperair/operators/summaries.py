"""Daily summaries of stored soundings, from which metrics of any window follow exactly.

A summary is much smaller than the levels and can be made anew for single folders of the
store, so that a correction of one day costs reading one day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upperair.functions.bands import band_code, band_floor, band_of


def station_reports(soundings: DataFrame, *folder: str) -> DataFrame:
    """One row for each station, time and pressure band that has a level.

    ``pressure`` is the band's lowest, or NULL without a band. Launches, presence, station
    counts and staleness are the same over these rows as over the levels.
    """
    found = soundings.select(*folder, "station", "time", band_code("pressure").alias("band")).distinct()
    return found.select("station", "time", band_floor("band").alias("pressure"), *folder)


def reading_counts(soundings: DataFrame, *folder: str) -> DataFrame:
    """How often each value of temperature, dewpoint and wind speed occurs, by time and pressure band.

    Exact quantiles of any time range follow from the counts. Missing values and levels
    without a band are left out.
    """
    readings = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in ("t", "td", "wspd")])
    return (
        soundings.select(*folder, "time", band_of("pressure").alias("band"), F.explode(readings).alias("r"))
        .select(*folder, "time", "band", "r.measure", "r.value")
        .filter(F.col("band").isNotNull() & F.col("value").isNotNull() & ~F.isnan("value"))
        .groupBy("time", "band", "measure", "value", *folder).agg(F.count("*").alias("n"))
    )
