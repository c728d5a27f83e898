"""Soundings as profiles: standard levels, heights, storm indices, balloon tracks, climate means and maps.

A sounding is the rows of one station and time. Rows are spread by sounding once, over
``tasks`` tasks if given; what follows works on one sounding's levels and needs no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from upperair.functions.time import instant_from_utc_wall_clock, is_synoptic, utc_date, utc_hour, utc_hour_start
from upperair.operators.coverage import EARTH_RADIUS_KM, great_circle_km
from upperair.operators.soundings import present

STANDARD_LEVELS = [1000, 925, 850, 700, 500, 400, 300, 250, 200, 150, 100, 70, 50, 30, 20, 10]
PROFILE = ["gph", "t", "td", "u", "v"]
# Metres between two pressures for each kelvin and unit of their logarithm: gas constant of dry air over gravity.
METRES_PER_KELVIN = 29.271
MOIST_PRESSURE = 300
DRY_GAS_CONSTANT = 287.05
KAPPA = 0.2854
TOP_OF_ASCENT, LIFTED_LEVEL = 100, 500
# Halving steps in kelvin that find a temperature between 112 and 368 K.
HALVINGS = [64.0 / 2**i for i in range(19)]
GRID_DEGREES = 5
REACH_KM = 1000.0


def dealt(rows: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """``rows`` with equal ``keys`` in one task; without ``tasks`` the session's settings give their number."""
    return rows.repartition(*([tasks] if tasks else []), *keys)


def zero_within(value: Column, limit: float) -> Column:
    """``value``, or 0 where rounding errors alone keep it from 0."""
    return F.when(F.abs(value) <= limit, 0.0).otherwise(value)


def wind(speed: Column, direction: Column) -> tuple[Column, Column]:
    """Components towards east and north of a wind that blows from ``direction`` degrees."""
    return -speed * F.sin(F.radians(direction)), -speed * F.cos(F.radians(direction))


def vapour_pressure(celsius: Column) -> Column:
    """Hectopascals of water vapour in air saturated at this temperature (Bolton 1980, equation 10)."""
    return 6.112 * F.exp(17.67 * celsius / (celsius + 243.5))


def standard_level_profiles(clean: DataFrame, tasks: int | None = None) -> DataFrame:
    """Each sounding's height, temperature, dewpoint and wind at the standard pressure levels.

    Values are linear in the logarithm of pressure between the nearest levels that have the
    measure; there is no value outside of them. Each level looks down to the next one with
    the measure and serves the standard levels in between, so the work grows with the levels.
    """
    east, north = wind(present("wspd"), present("wdir"))
    levels = (
        clean.filter(present("pressure").isNotNull())
        .select("station", "time", "pressure", *(present(m).alias(m) for m in ("gph", "t", "td")), east.alias("u"), north.alias("v"))
        .transform(dealt, tasks, "station", "time")
        .groupBy("station", "time", "pressure").agg(*(F.avg(m).alias(m) for m in PROFILE))
    )
    below = Window.partitionBy("station", "time").orderBy(F.desc("pressure")).rowsBetween(Window.unboundedPreceding, -1)
    point = lambda m: F.when(F.col(m).isNotNull(), F.struct(F.col("pressure").alias("p"), F.col(m).alias("x")))
    levels = levels.select("*", *(F.last(point(m), ignorenulls=True).over(below).alias(f"{m}_below") for m in PROFILE))

    lowest = F.greatest(*(F.when(F.col(m).isNotNull(), F.col(f"{m}_below.p")) for m in PROFILE))
    served = F.filter(
        F.array(*map(F.lit, STANDARD_LEVELS)),
        lambda at: (at == F.col("pressure")) | ((at > F.col("pressure")) & (at < F.col("lowest"))),
    )
    levels = levels.withColumn("lowest", lowest).withColumn("level", F.explode(served))

    def value(m: str) -> Column:
        at, low = F.col("level"), F.col(f"{m}_below")
        share = F.log(at / F.col("pressure")) / F.log(low["p"] / F.col("pressure"))
        return F.when(at == F.col("pressure"), F.col(m)).when(at < low["p"], F.col(m) + (low["x"] - F.col(m)) * share)

    found = levels.groupBy("station", "time", "level").agg(*(F.max(value(m)).alias(m) for m in PROFILE))
    return found.filter(F.coalesce(*PROFILE).isNotNull()).select(
        "station", "time", "level", "gph", "t", "td", *(zero_within(F.col(m), 1e-9).alias(m) for m in ("u", "v"))
    )


def monthly_climate(profiles: DataFrame, tasks: int | None = None) -> DataFrame:
    """Monthly means per station, launch hour and standard level, every sounding weighing the same.

    A month's soundings come from as many tasks, so they are dealt as they are, over ``tasks`` if given.
    """
    month, keys = F.trunc(utc_date("time"), "month").alias("month"), ["station", "month", "hour", "level"]
    means = (
        profiles.filter(is_synoptic("time")).select("station", month, utc_hour("time").alias("hour"), "level", *PROFILE)
        .transform(dealt, tasks, *keys)
        .groupBy(*keys).agg(F.count("*").alias("soundings"), *(F.avg(m).alias(m) for m in PROFILE))
    )
    return means.withColumns({m: zero_within(F.col(m), 1e-9) for m in ("u", "v")})


def upper_air_maps(profiles: DataFrame, places: DataFrame, level: int = 500, tasks: int | None = None) -> DataFrame:
    """Height and temperature at ``level`` on a worldwide grid for every 00 and 12 UTC cycle.

    ``places`` has each ``station`` once, with its position ``at``. The grid points within
    reach are found once for each station, not for each launch; near stations weigh more.
    Each of ``tasks`` draws whole maps, so it keeps the grid points of its own cycles only.
    """
    rows, columns = F.sequence(F.lit(-85), F.lit(85), F.lit(GRID_DEGREES)), F.sequence(F.lit(-180), F.lit(175), F.lit(GRID_DEGREES))
    reach_degrees = F.lit(REACH_KM / EARTH_RADIUS_KM * 57.3)
    near = F.filter(rows, lambda lat: F.abs(lat - F.col("at.lat")) <= reach_degrees)
    squared = F.col("km") * F.col("km")
    reached = (
        places.select("station", "at", F.explode(near).alias("lat")).withColumn("lon", F.explode(columns))
        .withColumn("km", great_circle_km(F.col("at"), F.struct("lat", "lon"))).filter(F.col("km") < REACH_KM)
        .select("station", "lat", "lon", ((REACH_KM**2 - squared) / (REACH_KM**2 + squared)).alias("weight"))
    )
    launches = (
        profiles.filter((F.col("level") == level) & is_synoptic("time") & F.coalesce("gph", "t").isNotNull())
        .select("station", utc_hour_start("time").alias("cycle"), "gph", "t")
        .transform(dealt, tasks, "cycle")
        .groupBy("station", "cycle").agg(F.avg("gph").alias("gph"), F.avg("t").alias("t"))
    )
    mean = lambda m: F.sum(F.col("weight") * F.col(m)) / F.sum(F.when(F.col(m).isNotNull(), F.col("weight")))
    return launches.join(reached, "station").groupBy("cycle", "lat", "lon").agg(
        mean("gph").alias("gph"), mean("t").alias("t"), F.count("*").alias("stations")
    )


def hydrostatic_heights(clean: DataFrame, tasks: int | None = None) -> DataFrame:
    """Height of every level, built up from the lowest reported height by temperature and humidity.

    ``diff`` is the reported height less the computed one. Soundings without any reported height are left out.
    """
    levels = (
        clean.filter(present("pressure").isNotNull() & present("t").isNotNull())
        .select("station", "time", "pressure", "t", present("gph").alias("gph"), present("td").alias("td"))
        .transform(dealt, tasks, "station", "time")
        .groupBy("station", "time", "pressure").agg(*(F.avg(m).alias(m) for m in ("gph", "t", "td")))
    )
    vapour = F.when((F.col("td") > -100) & (F.col("pressure") >= MOIST_PRESSURE), vapour_pressure(F.col("td"))).otherwise(0.0)
    levels = levels.withColumn("warmth", (F.col("t") + 273.15) / (1 - 0.378 * vapour / F.col("pressure")))
    sounding = Window.partitionBy("station", "time")
    upwards = sounding.orderBy(F.desc("pressure"))
    step = METRES_PER_KELVIN * (F.col("warmth") + F.lag("warmth").over(upwards)) / 2 * F.log(F.lag("pressure").over(upwards) / F.col("pressure"))
    levels = levels.withColumn("step", F.coalesce(step, F.lit(0.0)))
    levels = levels.withColumn("rise", F.sum("step").over(upwards.rowsBetween(Window.unboundedPreceding, 0)))
    start = F.max_by(F.col("gph") - F.col("rise"), F.when(F.col("gph").isNotNull(), F.col("pressure"))).over(sounding)
    return (
        levels.withColumn("start", start).filter("start is not null")
        .withColumn("height", zero_within(F.col("start") + F.col("rise"), 1e-6))
        .select("station", "time", "pressure", "gph", "height", zero_within(F.col("gph") - F.col("height"), 1e-6).alias("diff"))
    )


def balloon_drift(level_batches: DataFrame, deliveries: DataFrame, places: DataFrame) -> DataFrame:
    """Where each balloon was at every delivered level of its flight.

    Of a flight delivered several times the delivery landed last counts, one that isn't
    registered only if there is no other. The balloon moves with the wind, which changes
    evenly between levels. Stations without a position in ``places`` are left out.
    """
    speed, direction = present("speed"), present("direction")
    usable = level_batches.filter((F.col("rel_time") >= 0) & (speed >= 0) & direction.between(0, 360))
    east, north = wind(speed, direction)
    last = Window.partitionBy("station", "date").orderBy(F.desc_nulls_last("landed_at"), F.desc("delivery_id"))
    row = F.struct(present("pressure").alias("pressure"), east.alias("u"), north.alias("v"))
    levels = (
        usable.select("station", "date", "delivery_id", "rel_time", "seq", row.alias("row"))
        .join(deliveries.select("delivery_id", "landed_at"), "delivery_id", "left")
        .withColumn("_rank", F.rank().over(last)).filter("_rank = 1")
        .groupBy("station", "date", "rel_time").agg(F.min_by("row", "seq").alias("row"))
        .select("station", "date", "rel_time", "row.*")
    )
    flight = Window.partitionBy("station", "date").orderBy("rel_time")
    seconds = F.col("rel_time") - F.coalesce(F.lag("rel_time").over(flight), F.lit(0))
    moved = lambda m: (F.col(m) + F.coalesce(F.lag(m).over(flight), F.col(m))) / 2 * seconds / 1000
    way = lambda m: zero_within(F.sum(m).over(flight.rowsBetween(Window.unboundedPreceding, 0)), 1e-6)
    levels = levels.withColumns({"east": moved("u"), "north": moved("v")})
    levels = levels.withColumns({"east_km": way("east"), "north_km": way("north")}).join(places, "station")

    angle, bearing = F.hypot("east_km", "north_km") / EARTH_RADIUS_KM, F.atan2("east_km", "north_km")
    lat, lon = F.radians("at.lat"), F.radians("at.lon")
    sine = F.sin(lat) * F.cos(angle) + F.cos(lat) * F.sin(angle) * F.cos(bearing)
    sine = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), sine))
    turn = F.atan2(F.sin(bearing) * F.sin(angle) * F.cos(lat), F.cos(angle) - F.sin(lat) * sine)
    degrees = F.degrees(lon + turn)
    around = F.when(degrees >= 180, degrees - 360).when(degrees < -180, degrees + 360).otherwise(degrees)
    return levels.select(
        "station", instant_from_utc_wall_clock("date").alias("time"), F.col("rel_time").cast("int").alias("rel_time"), "pressure",
        "east_km", "north_km", F.degrees(F.asin(sine)).alias("lat"), F.when(around < 180, around).otherwise(-180.0).alias("lon"),
    )


def _log_theta_e(kelvin: Column, pressure: Column, vapour: Column, condensing: Column) -> Column:
    """Logarithm of the equivalent potential temperature (Bolton 1980, equation 43)."""
    ratio = 622 * vapour / (pressure - vapour)
    dry = F.log(kelvin) + KAPPA * (1 - 0.28e-3 * ratio) * F.log(1000 / pressure)
    return dry + (3.376 / condensing - 0.00254) * ratio * (1 + 0.81e-3 * ratio)


def _saturated_kelvin(log_theta_e: Column, pressure: Column) -> Column:
    """Temperature at ``pressure`` of saturated air with this equivalent potential temperature."""

    def halve(kelvin: Column, step: Column) -> Column:
        vapour = vapour_pressure(kelvin - 273.15)
        colder = (vapour < pressure / 2) & (_log_theta_e(kelvin, pressure, vapour, kelvin) < log_theta_e)
        return kelvin + F.when(colder, step).otherwise(-step)

    return F.aggregate(F.array(*map(F.lit, HALVINGS)), F.lit(240.0), halve)


def convective_indices(clean: DataFrame, tasks: int | None = None) -> DataFrame:
    """Convective energy, lifted index and condensation level of air rising from each sounding's ground.

    The air starts at the lowest level with a dewpoint, which must lie at 500 hPa or below it in
    height; other soundings have no row. Its lead over the level's temperature is linear in the
    logarithm of pressure between levels.
    """
    levels = (
        clean.filter((present("pressure") >= TOP_OF_ASCENT) & present("t").isNotNull())
        .select("station", "time", "pressure", "t", present("td").alias("td"))
        .transform(dealt, tasks, "station", "time")
        .groupBy("station", "time", "pressure").agg(F.avg("t").alias("t"), F.avg("td").alias("td"))
    )
    sounding = Window.partitionBy("station", "time")
    ground = F.struct(F.col("pressure").alias("p"), (F.col("t") + 273.15).alias("t"), (F.least("td", "t") + 273.15).alias("td"))
    levels = levels.withColumn("ground", F.max_by(ground, F.when(F.col("td").between(-100, 50), F.col("pressure"))).over(sounding))
    levels = levels.filter((F.col("ground.p") >= LIFTED_LEVEL) & (F.col("pressure") <= F.col("ground.p")))

    start, t, td = F.col("ground.p"), F.col("ground.t"), F.col("ground.td")
    levels = levels.withColumn("condensing", 1 / (1 / (td - 56) + F.log(t / td) / 800) + 56)
    levels = levels.withColumn("lcl", start * F.pow(F.col("condensing") / t, F.lit(1 / KAPPA)))
    levels = levels.withColumn("theta_e", _log_theta_e(t, start, vapour_pressure(td - 273.15), F.col("condensing")))
    pressure = F.col("pressure")
    parcel = F.when(pressure >= F.col("lcl"), t * F.pow(pressure / start, F.lit(KAPPA))).otherwise(_saturated_kelvin(F.col("theta_e"), pressure))
    levels = levels.withColumn("lead", parcel - 273.15 - F.col("t")).withColumn("x", F.log("pressure"))

    upwards = sounding.orderBy(F.desc("pressure"))
    levels = levels.withColumns({"x_below": F.lag("x").over(upwards), "lead_below": F.lag("lead").over(upwards)})
    lead_at = lambda x: F.col("lead") + (F.col("lead_below") - F.col("lead")) * (x - F.col("x")) / (F.col("x_below") - F.col("x"))
    levels = levels.withColumn("bottom", F.least("x_below", F.log("lcl")))
    levels = levels.withColumn("lead_bottom", lead_at(F.col("bottom")))
    higher, lower = F.greatest("lead", "lead_bottom"), F.least("lead", "lead_bottom")
    area = F.when(lower >= 0, (lower + higher) / 2).when(higher > 0, higher * higher / (higher - lower) / 2).otherwise(0.0)
    energy = F.when(F.col("bottom") > F.col("x"), area * (F.col("bottom") - F.col("x")))
    lifted = F.log(F.lit(float(LIFTED_LEVEL)))
    at_level = F.when(pressure == LIFTED_LEVEL, F.col("lead")).when((F.col("x") < lifted) & (F.col("x_below") > lifted), lead_at(lifted))
    return levels.withColumns({"energy": energy, "at_level": at_level}).groupBy("station", "time").agg(
        (DRY_GAS_CONSTANT * F.coalesce(F.sum("energy"), F.lit(0.0))).alias("cape"),
        (-F.max("at_level")).alias("lifted_index"), F.first("lcl").alias("lcl_hpa"),
    )
