"""Typed scans of landed and stored Parquet tables (writes are in ``store``).

``soundings`` is stored partitioned by UTC ``day`` and, within it, by ``part``, a
share of the stations. So an upsert rewrites only the parts of days that its batch
changes, and a time-range read prunes whole folders.
Metric tables are partitioned by ``window_label`` so that a refresh replaces
exactly the labels it computed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from upperair import schemas
from upperair.functions.time import utc_date

# Declared schemas of the landed tables, by table name.
LANDED = {
    "soundings": schemas.SOUNDINGS,
    "level_batches": schemas.LEVEL_BATCHES,
    "deliveries": schemas.DELIVERIES,
    "archive_lines": schemas.ARCHIVE_LINES,
    "station_files": schemas.STATION_FILES,
    "station_file_lines": schemas.ARCHIVE_LINES,
    "inventory_lines": schemas.TEXT_LINES,
    "station_list_lines": schemas.TEXT_LINES,
}

ROWS_PER_TASK = 250_000


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return os.path.join(folder, f"{name}.parquet")


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan a landed table with its declared schema."""
    return read_table(spark, table_path(folder, name), LANDED[name])


def read_table(spark: SparkSession, path: str, schema=schemas.SOUNDINGS) -> DataFrame:
    """Typed scan of a stored table; a table not yet written reads as empty.

    Partition columns (``day``, ``part``, ``window_label``) are read as strings and only
    the declared columns are returned, in declared order.
    """
    names = [f.name for f in schema.fields]
    extra = {"day", "part"} if schema == schemas.SOUNDINGS else set()
    try:
        df = (
            spark.read.schema(_with_partitions(schema, extra))
            .option("mergeSchema", "false")
            .parquet(path)
        )
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema)
    return df.select(*names)


def tasks_for(table: DataFrame) -> int:
    """Into how many tasks to deal a stored table so that each gets about ``ROWS_PER_TASK`` rows.

    Levels compress so well that tasks of equal bytes could hold many millions of them,
    which sorts and aggregations then keep in memory. Counting reads file footers only.
    """
    return max(table.sparkSession.sparkContext.defaultParallelism, -(-table.count() // ROWS_PER_TASK))


def read_store(spark: SparkSession, root: str, days: list[str] | None = None,
               start=None, end=None, folders: DataFrame | None = None) -> DataFrame:
    """The stored soundings at ``root``, pruned to whole day folders.

    ``days`` (``yyyy-MM-dd``) and a ``start``/``end`` range both become filters on
    the ``day`` partition column, so untouched days are never listed or read;
    the range is also applied to ``time``, which Parquet statistics prune further.
    ``folders`` picks single parts of days; see :func:`in_folders`.
    """
    df = read_folders(spark, root)
    if days is not None:
        df = df.filter(F.col("day").isin(*days))
    if folders is not None:
        df = in_folders(df, folders)
    if start is not None and end is not None:
        df = df.filter(F.col("day").between(start.strftime("%Y-%m-%d"), end.strftime("%Y-%m-%d")))
        df = df.filter(F.col("time").between(F.lit(start), F.lit(end)))
    return df.select(*schemas.SOUNDING_COLUMNS)


def read_folders(spark: SparkSession, root: str) -> DataFrame:
    """The stored soundings at ``root`` with the ``day`` and ``part`` of their folder."""
    schema = _with_partitions(schemas.SOUNDINGS, {"day", "part"})
    try:
        return spark.read.schema(schema).parquet(root)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def folders_of(rows: DataFrame) -> DataFrame:
    """The distinct ``day`` and ``part`` of rows, with how many rows each has."""
    return rows.groupBy("day", "part").agg(F.count("*").alias("rows")).filter("rows > 0")


def in_folders(df: DataFrame, folders: DataFrame) -> DataFrame:
    """Rows of a partitioned table whose ``day`` and ``part`` are in ``folders`` (see :func:`folders_of`).

    The folders are found when the query runs and prune the scan then, so the plan doesn't
    list them. They are broadcast: one short row for each folder of the store at most.
    """
    return df.join(F.broadcast(folders), ["day", "part"], "left_semi")


def station_parts(spark: SparkSession, root: str, new: int = 1) -> int:
    """Into how many parts the store at ``root`` splits its stations; ``new`` if it has no rows yet."""
    try:
        row = spark.read.schema("station string, day string, part string").parquet(root).select("part").first()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        return new
    if row is None:
        return new
    if row["part"] is None:
        raise ValueError(f"{root} isn't split by day and part")
    return int(row["part"].partition("of")[2])


def _with_partitions(schema, partition_cols):
    from pyspark.sql import types as T

    fields = list(schema.fields)
    present = {f.name for f in fields}
    for name in sorted(partition_cols - present):
        fields.append(T.StructField(name, T.StringType()))
    return T.StructType(fields)


def day_of(time_col: str = "time"):
    """UTC ``yyyy-MM-dd`` of an instant: the partition of the stored soundings."""
    return utc_date(time_col).cast("string")


def part_of(parts: int):
    """A station's part among ``parts``, such as ``3of8``: the second partition of the stored soundings."""
    return F.concat(F.pmod(F.xxhash64("station"), F.lit(parts)).cast("string"), F.lit(f"of{parts}"))
