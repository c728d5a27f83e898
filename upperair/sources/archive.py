"""Decoding of landed fixed-width sounding archive text into level rows.

A file is a sequence of soundings: a header line starting with ``#`` followed by
its level lines. Layout (1-based inclusive columns):

* header: station 2-12, year 14-17, month 19-20, day 22-23, hour 25-26 (99 when
  unknown); at least 36 characters.
* level: pressure 10-15 (Pa), height 17-21 (m), temperature 23-27 (0.1 degC),
  dewpoint depression 35-39 (0.1 degC), direction 41-45 (deg), speed 47-51
  (0.1 m/s); at least 51 characters. -9999 and -8888 mean missing.

Each level takes the nearest ``#`` line above it in its file. To keep that
lookup parallel however large one file is, lines are cut into buckets of
consecutive line numbers: a window finds the header within a bucket, and a
per-bucket summary (one row per bucket) carries the last header into the
buckets that follow. No task ever holds more than one bucket of one file.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from upperair.functions.text import field

BUCKET_LINES = 1 << 20
MISSING_CODES = (-9999, -8888)

# Level fields: name, 1-based inclusive columns, and the divisor to SI-ish units.
LEVEL_FIELDS = [
    ("pressure", 10, 15, 100.0),
    ("gph", 17, 21, 1.0),
    ("t", 23, 27, 10.0),
    ("dep", 35, 39, 10.0),
    ("wdir", 41, 45, 1.0),
    ("wspd", 47, 51, 10.0),
]
SIGNED_INT = r"^-?[0-9]+$"


def _trim_spaces(c: Column) -> Column:
    return F.regexp_replace(c, r"^ +| +$", "")


def _header(line: Column) -> tuple[Column, Column]:
    """(decodable, struct of station/time/hour) for a ``#`` line."""
    year, month, day, hour = (field(line, a, b) for a, b in ((14, 17), (19, 20), (22, 23), (25, 26)))
    digits = (
        year.rlike("^[0-9]{4}$") & month.rlike("^[0-9]{2}$")
        & day.rlike("^[0-9]{2}$") & hour.rlike("^[0-9]{2}$")
    )
    hour_n = hour.try_cast("int")
    real_day = F.try_to_timestamp(F.concat(year, month, day), F.lit("yyyyMMdd")).isNotNull()
    ok = (
        (F.length(line) >= 36) & digits & real_day
        & (hour_n.between(0, 23) | (hour_n == 99))
    )
    time = F.make_timestamp(
        year.try_cast("int"), month.try_cast("int"), day.try_cast("int"),
        hour_n, F.lit(0), F.lit(0), F.lit("UTC"),
    )
    return ok, F.struct(
        F.coalesce(ok, F.lit(False)).alias("ok"),
        _trim_spaces(field(line, 2, 12)).alias("station"),
        F.when(ok & (hour_n != 99), time).alias("time"),
    )


def _level_ok(line: Column) -> Column:
    ok = F.length(line) >= 51
    for _, a, b, _ in LEVEL_FIELDS:
        ok = ok & _trim_spaces(field(line, a, b)).rlike(SIGNED_INT)
    return ok


def _level_value(line: Column, a: int, b: int, divisor: float) -> Column:
    raw = _trim_spaces(field(line, a, b)).try_cast("int")
    return F.when(~raw.isin(*MISSING_CODES), raw.cast("double") / F.lit(divisor))


def classify_lines(lines: DataFrame, bucket_lines: int = BUCKET_LINES) -> DataFrame:
    """Every line with its kind and the header governing it.

    Output: ``path, line_no, line, blank, is_header, header_ok, level_ok, hdr``
    where ``hdr`` is the nearest header above (``ok``, ``station``, ``time``).
    """
    base = lines.select(
        "path",
        "line_no",
        "line",
        F.floor(F.col("line_no") / F.lit(bucket_lines)).cast("bigint").alias("bucket"),
        F.regexp_replace(F.col("line"), "\r$", "").alias("_text"),
    )
    text = F.col("_text")
    header_ok, header = _header(text)
    is_header = text.startswith("#")
    blank = F.trim(text) == ""
    base = base.select(
        "*",
        blank.alias("blank"),
        is_header.alias("is_header"),
        F.when(is_header, header).alias("_own"),
        (is_header & F.coalesce(header_ok, F.lit(False))).alias("header_ok"),
        (~is_header & ~blank & _level_ok(text)).alias("level_ok"),
    )

    in_bucket = Window.partitionBy("path", "bucket").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = base.withColumn("_local", F.last("_own", ignorenulls=True).over(in_bucket))

    # One row per (file, bucket): the line number of its last header, carried
    # forward across buckets; then its header fields.
    last_in_bucket = base.groupBy("path", "bucket").agg(
        F.max(F.when(F.col("is_header"), F.col("line_no"))).alias("_last_no")
    )
    before = Window.partitionBy("path").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried = last_in_bucket.select(
        "path", "bucket", F.max("_last_no").over(before).alias("_carry_no")
    ).filter(F.col("_carry_no").isNotNull())
    headers = base.filter("is_header").select(
        "path", F.col("line_no").alias("_carry_no"), F.col("_own").alias("_carry")
    )
    carry = carried.join(headers, ["path", "_carry_no"]).select("path", "bucket", "_carry")

    return local.join(carry, ["path", "bucket"], "left").select(
        "path", "line_no", "line", "blank", "is_header", "header_ok", "level_ok",
        F.coalesce("_local", "_carry").alias("hdr"), "_text",
    )


def _levels_of(classified: DataFrame) -> DataFrame:
    text = F.col("_text")
    values = {name: _level_value(text, a, b, d) for name, a, b, d in LEVEL_FIELDS}
    decodable = F.col("level_ok") & F.coalesce(F.col("hdr.ok"), F.lit(False))
    return classified.filter(decodable & F.col("hdr.time").isNotNull()).select(
        "path",
        F.col("line_no").alias("seq"),
        F.col("hdr.station").alias("station"),
        F.col("hdr.time").alias("time"),
        values["pressure"].alias("pressure"),
        values["gph"].alias("gph"),
        values["t"].alias("t"),
        (values["t"] - values["dep"]).alias("td"),
        values["wspd"].alias("wspd"),
        values["wdir"].alias("wdir"),
    )


def _errors_of(classified: DataFrame) -> DataFrame:
    governed = F.coalesce(F.col("hdr.ok"), F.lit(False))
    bad = ~F.col("blank") & (
        (F.col("is_header") & ~F.col("header_ok"))
        | (~F.col("is_header") & ~F.col("level_ok"))
        | (F.col("level_ok") & ~governed)
    )
    return classified.filter(bad).select("path", "line_no", "line")


def failed_files(lines: DataFrame) -> DataFrame:
    """Paths of the files that :func:`archive_decode_errors` lists a line of.

    This needs no header lookup: a file fails if a line of its own doesn't decode, or
    if a level comes before the first header.
    """
    text = F.regexp_replace("line", "\r$", "")
    is_header, number = text.startswith("#"), F.col("line_no")
    decodes = F.when(is_header, F.coalesce(_header(text)[0], F.lit(False))).otherwise(_level_ok(text))
    return (
        lines.filter(F.trim(text) != "").groupBy("path")
        .agg(F.max(~decodes).alias("_bad"), F.min(number).alias("_first"),
             F.min(F.when(is_header, number)).alias("_header"))
        .filter("_bad or _header is null or _first < _header").select("path")
    )


def read_sounding_archive(lines: DataFrame, bucket_lines: int = BUCKET_LINES) -> DataFrame:
    """Decoded levels: ``path, seq (= line_no), station, time, pressure, gph, t,
    td, wspd, wdir``; soundings whose hour is unknown (99) give no rows."""
    return _levels_of(classify_lines(lines, bucket_lines))


def archive_decode_errors(lines: DataFrame, bucket_lines: int = BUCKET_LINES) -> DataFrame:
    """Quarantined lines: non-blank lines that decode neither as a header nor as a
    level, and level lines with no decodable header above them."""
    return _errors_of(classify_lines(lines, bucket_lines))


def decode_archive(lines: DataFrame, bucket_lines: int = BUCKET_LINES) -> tuple[DataFrame, DataFrame]:
    """Levels and quarantined lines from one classification of the lines."""
    classified = classify_lines(lines, bucket_lines)
    return _levels_of(classified), _errors_of(classified)


def read_archive_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Landed archive text files, or all files below a folder, as ``(path, line_no, line)``.

    A line's number is its split's byte offset plus its position within the
    split, plus one. A split of ``n`` bytes holds at most ``n`` lines, so the
    numbers increase along a file without routing a file through one task; they
    are ordered but not consecutive across splits.
    """
    scanned = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    # One row per file split: where its rows start. Being so few, they go to the lines, which stay where they are.
    starts = scanned.groupBy("path", "_split").agg(F.min("_row").alias("_first"))
    return scanned.join(F.broadcast(starts), ["path", "_split"]).select(
        "path",
        (F.col("_split") + F.col("_row") - F.col("_first") + 1).cast("bigint").alias("line_no"),
        "line",
    )


def read_landing(spark: SparkSession, landing: str) -> DataFrame:
    """All text files below the folder ``landing``, with paths relative to it."""
    place = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"  # scheme and host, which either path may lack
    below = len(re.sub(place, "", landing).rstrip("/")) + 2
    path = F.substr(F.regexp_replace("path", place, ""), F.lit(below))
    return read_archive_text(spark, landing).withColumn("path", path)


def read_sounding_archive_files(spark: SparkSession, paths: str | list[str],
                                bucket_lines: int = BUCKET_LINES) -> DataFrame:
    """Decoded levels straight from landed archive text files (text or gzip)."""
    return read_sounding_archive(read_archive_text(spark, paths), bucket_lines)
