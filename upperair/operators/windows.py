"""Trailing windows: labelled closed intervals ``[end - days, end]`` sharing one end."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from upperair.functions.time import as_utc_instant

# Window labels in display order, with their lengths in whole days. 'ytd' has no
# fixed length: it runs back the day-of-year of the end, so it starts on
# 31 December of the previous year at the end's time of day.
WINDOW_DAYS = {"7d": 7, "30d": 30, "3mo": 90, "6mo": 180, "ytd": None, "1yr": 365}
ALL_WINDOWS = list(WINDOW_DAYS)


@dataclass(frozen=True)
class Window:
    label: str
    start: dt.datetime
    end: dt.datetime


def window_bounds(end, windows: list[str] | None = None) -> list[Window]:
    """Bounds of the requested labels, all ending at ``end``.

    ``None`` means all six labels and ``[]`` none. An unknown label or an end that
    is not UTC-aware raises ``ValueError`` before any data is touched.
    """
    end = as_utc_instant(end)
    labels = ALL_WINDOWS if windows is None else list(windows)
    unknown = [w for w in labels if w not in WINDOW_DAYS]
    if unknown:
        raise ValueError(f"unknown window label(s): {unknown}; known: {ALL_WINDOWS}")
    out = []
    for label in dict.fromkeys(labels):
        days = WINDOW_DAYS[label] or end.timetuple().tm_yday
        out.append(Window(label, end - dt.timedelta(days=days), end))
    return out


def within(time: Column, start: dt.datetime, end: dt.datetime) -> Column:
    """``start <= time <= end`` with literal bounds, so Parquet can prune on it."""
    return time.between(F.lit(start), F.lit(end))


def expand_windows(df: DataFrame, end, windows: list[str] | None = None,
                   time_col: str = "time") -> DataFrame:
    """Tag each row with every window holding it, as a leading ``window_label``.

    The union of the windows is applied first as a plain range filter, which
    reaches the Parquet scan. Each surviving row is then paired with the window
    bounds held as a literal array: a narrow, code-generated projection with no
    join and no shuffle. A row in several windows gives several rows.
    """
    bounds = window_bounds(end, windows)
    return expand_over(df, bounds, time_col)


def expand_over(df: DataFrame, bounds: list[Window], time_col: str = "time",
                label_col: str = "window_label") -> DataFrame:
    """:func:`expand_windows` over explicit bounds (any number of them)."""
    cols = df.columns
    if not bounds:
        return df.select(F.lit(None).cast("string").alias(label_col), *cols).limit(0)
    time = F.col(time_col)
    lo = min(b.start for b in bounds)
    hi = max(b.end for b in bounds)
    literal = F.array(*[
        F.struct(F.lit(b.label).alias("label"), F.lit(b.start).alias("lo"),
                 F.lit(b.end).alias("hi"))
        for b in bounds
    ])
    return (
        df.filter(within(time, lo, hi))
        .select(F.explode(literal).alias("_w"), *cols)
        .filter(time.between(F.col("_w.lo"), F.col("_w.hi")))
        .select(F.col("_w.label").alias(label_col), *cols)
    )


def label_frame(df: DataFrame, bounds: list[Window]) -> DataFrame:
    """One row per requested label, in the session of ``df``."""
    spark = df.sparkSession
    return spark.createDataFrame([(b.label,) for b in bounds], "window_label string")
