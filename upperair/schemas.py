"""Declared schemas of the stored and landed tables; nothing is ever inferred."""

from pyspark.sql import types as T

MEASURES = ["gph", "t", "td", "wspd", "wdir"]
KEY = ["station", "time", "pressure"]
SOUNDING_COLUMNS = KEY + MEASURES

SOUNDINGS = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("pressure", T.DoubleType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
)

LEVEL_BATCHES = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("station", T.StringType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("pressure", T.DoubleType()),
        T.StructField("geopotential_height", T.DoubleType()),
        T.StructField("height", T.DoubleType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("dewpoint", T.DoubleType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("direction", T.DoubleType()),
        T.StructField("level_type", T.IntegerType()),
        T.StructField("rel_time", T.IntegerType()),
    ]
)

DELIVERIES = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("station", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("all_hours", T.BooleanType()),
    ]
)

ARCHIVE_LINES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

STATION_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("station", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("kind", T.StringType()),
    ]
)

TEXT_LINES = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())]
)

INVENTORY = T.StructType(
    [
        T.StructField("stnid", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("elev", T.DoubleType()),
        T.StructField("state", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("start_year", T.IntegerType()),
        T.StructField("end_year", T.IntegerType()),
        T.StructField("data", T.IntegerType()),
    ]
)

LAUNCHES_BY_CYCLE = T.StructType(
    [
        T.StructField("window_label", T.StringType()),
        T.StructField("cycle", T.TimestampType()),
        T.StructField("stations_reporting", T.IntegerType()),
        T.StructField("pct_reporting", T.DoubleType()),
    ]
)

MISSINGNESS_BY_BAND = T.StructType(
    [
        T.StructField("window_label", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("band", T.StringType()),
        T.StructField("pct_present", T.DoubleType()),
    ]
)

BAND_STATS_DAILY = T.StructType(
    [
        T.StructField("window_label", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("band", T.StringType()),
    ]
    + [
        T.StructField(f"{m}_{s}", T.DoubleType())
        for m in ("t", "td", "wind")
        for s in ("med", "p95")
    ]
)

STATION_UPTIME = T.StructType(
    [
        T.StructField("window_label", T.StringType()),
        T.StructField("station", T.StringType()),
        T.StructField("last_seen", T.TimestampType()),
        T.StructField("days_since_last", T.DoubleType()),
    ]
)

METRIC_TABLES = {
    "launches_by_cycle": LAUNCHES_BY_CYCLE,
    "missingness_by_band": MISSINGNESS_BY_BAND,
    "band_stats_daily": BAND_STATS_DAILY,
    "station_uptime": STATION_UPTIME,
}
