"""What a station's record tells: revisions of its levels, jumps of its sensors, its next launches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from upperair.functions.time import is_synoptic, utc_hour_start
from upperair.operators.levels import keep_first, with_landing
from upperair.schemas import KEY, SOUNDING_COLUMNS

HALF_DAY = dt.timedelta(hours=12)
RECORD_CYCLES = 180


def level_history(arrivals: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every value that a level has had, with the time from which and until which it stood.

    ``arrivals`` are cleaned levels with ``delivery_id`` and ``seq``. A level sent again
    unchanged adds no row; ``valid_to`` is null for the value that stands now. A level of a
    delivery that isn't registered comes before all others, with a null ``valid_from``.
    """
    landed = with_landing(arrivals, deliveries).repartition(*KEY)
    landed = keep_first(landed, [F.desc("delivery_id"), F.asc("seq")], [*KEY, "landed_at"])
    in_time = Window.partitionBy(*KEY).orderBy(F.asc_nulls_first("landed_at"))
    measures = F.struct(*(c for c in SOUNDING_COLUMNS if c not in KEY))
    changed = landed.withColumn("_same", F.lag(measures).over(in_time).eqNullSafe(measures)).filter("not _same")
    return changed.select(*SOUNDING_COLUMNS, F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(in_time).alias("valid_to"))


def sensor_breaks(station_bands: DataFrame) -> DataFrame:
    """Per station and band, the date on which its temperatures jumped most clearly against the network's.

    Takes the result of ``band_stats_by_station``. Every split of a series of daily gaps is scored by
    how far the means of both parts lie from the series' mean, in standard deviations; of equal
    scores the earliest counts. Series without two different gaps have no row.
    """
    gap = F.round(F.col("t_med") - F.col("t_net"), 6)
    gaps = station_bands.select("station", "band", "date", gap.alias("gap")).filter("gap is not null")
    series = Window.partitionBy("station", "band")
    by_date = series.orderBy("date")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, -1)
    gaps = gaps.select(
        "*", F.count("*").over(series).alias("n"), F.avg("gap").over(series).alias("mean"), F.stddev_samp("gap").over(series).alias("spread"),
        (F.min("gap").over(series) < F.max("gap").over(series)).alias("varied"),
    ).filter("varied").withColumn("z", (F.col("gap") - F.col("mean")) / F.col("spread"))
    gaps = gaps.select(
        "*", F.count("*").over(so_far).alias("k"), F.sum("z").over(so_far).alias("before"), F.sum("z").over(series).alias("total")
    ).filter("k > 0")
    first, second = F.col("before") / F.col("k"), (F.col("total") - F.col("before")) / (F.col("n") - F.col("k"))
    splits = gaps.select(
        "station", "band", F.col("date").alias("break_date"), ((second - first) * F.col("spread")).alias("shift"),
        (F.col("k") * first * first + (F.col("n") - F.col("k")) * second * second).alias("score"), F.col("n").alias("gaps"),
    )
    near_best = splits.withColumn("best", F.max("score").over(series)).filter("best - score < 1e-9")
    return keep_first(near_best, [F.asc("break_date")], ["station", "band"]).drop("best")


def launch_outlook(soundings: DataFrame, start: dt.datetime, cycles: int = 60) -> DataFrame:
    """Chance that each station reports each of the ``cycles`` launch cycles from ``start`` on.

    A station's record is which of the 180 cycles before ``start`` it reported. The odds of its
    overall rate are shifted by what its last two cycles tell, learnt from the records of all
    stations (four cases, so their table is always tiny). Only the record and cycles before the forecast one are used. ``reported`` says what came.
    Stations without a row before ``start`` have no forecast.
    """
    first, stop = start - RECORD_CYCLES * HALF_DAY, start + cycles * HALF_DAY
    cycle = utc_hour_start("time")
    known = soundings.filter(F.col("time") < F.lit(stop)).groupBy("station").agg(
        F.min("time").alias("since"),
        F.collect_set(F.when((F.col("time") >= F.lit(first)) & is_synoptic("time"), cycle)).alias("flown"),
    ).filter(F.col("since") < F.lit(start))
    due = F.array(*(F.lit(first + i * HALF_DAY) for i in range(RECORD_CYCLES + cycles)))
    rows = known.select("station", "flown", F.explode(due).alias("cycle")).withColumn("reported", F.array_contains("flown", F.col("cycle")))
    in_time = Window.partitionBy("station").orderBy("cycle")
    learnt = F.col("cycle") < F.lit(start)
    last = F.lag("reported", 1, False).over(in_time).cast("int") + 2 * F.lag("reported", 2, False).over(in_time).cast("int")
    hits = F.count_if(learnt & F.col("reported")).over(Window.partitionBy("station"))
    rows = rows.select("*", last.alias("last"), ((hits + 1) / (RECORD_CYCLES + 2)).alias("rate"))
    came, due = F.count_if("reported"), F.count("*")
    odds = lambda some, every: F.log((some + 1) / (every - some + 1))
    shifts = rows.filter(learnt).groupBy("last").agg((odds(came, due) - odds(F.sum("rate"), due)).alias("shift"))
    station_odds = F.log(F.col("rate") / (1 - F.col("rate")))
    chance = 1 / (1 + F.exp(-station_odds - F.coalesce("shift", F.lit(0.0))))
    return rows.filter(~learnt).join(F.broadcast(shifts), "last", "left").select("station", "cycle", chance.alias("p_report"), "reported")
