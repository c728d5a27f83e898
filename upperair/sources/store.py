"""Keyed writes to the stored tables.

``soundings`` lives under ``<root>`` partitioned by UTC ``day`` and ``part``, a
share of the stations. An upsert
stages its batch in the shared checkpoint folder (cutting lineage, so a lost
executor recomputes from the staged files, not from the raw deliveries), reads
only the stored folders the batch touches, finds those it would change,
merges and overwrites exactly these.
One writer at a time.

Metric tables live under ``<root>/<name>`` partitioned by ``window_label``;
replacing labels overwrites their folders and clears a label whose new result
is empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upperair import schemas
from upperair.operators.levels import key_match, merge_levels
from upperair.session import scratch_dir, use_job_conf
from upperair.sources.tables import day_of, folders_of, in_folders, part_of, read_store, read_table, station_parts


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _write_parts(rows: DataFrame, root: str, parts: int, mode: str, **options: str) -> None:
    """Write soundings to their folders, sorted within files by the key."""
    rows = rows.select(*schemas.SOUNDING_COLUMNS, day_of("time").alias("day"), part_of(parts).alias("part"))
    # ``rebalance`` lets adaptive execution split an oversized folder (one busy
    # station can hold a large share) across several writer tasks.
    rows = rows.hint("rebalance", "day", "part").sortWithinPartitions(
        "day", "part", "station", "time", F.col("pressure").asc_nulls_last()
    )
    rows.write.mode(mode).options(**options).partitionBy("day", "part").parquet(root)


def write_soundings(df: DataFrame, root: str, mode: str = "overwrite", parts: int = 1) -> None:
    """Write soundings by UTC day, each day's stations split into ``parts``.

    An upsert rewrites a part of a day whole. One part suits days of up to some
    gigabytes; with days of hundreds, 64 parts keep a correction's cost as small.
    """
    _write_parts(df, root, parts, mode)


def replace_soundings(spark: SparkSession, df: DataFrame, root: str) -> None:
    """Replace the whole stored table with ``df``, staged first so the old files
    can be read while the new ones are produced."""
    use_job_conf(spark)
    parts = station_parts(spark, root)
    with scratch_dir(spark, "soundings-replace") as path:
        write_soundings(stage(df.select(*schemas.SOUNDING_COLUMNS), path), root, parts=parts)


def _changed_folders(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Folders (``day``, ``part``) where merging the batch would change the stored rows.

    A folder is unchanged when every batch row is already stored exactly (all
    eight columns, missing values equal) as the only row of its key. So it is
    enough to find batch rows with no identical stored row, and batch keys
    stored more than once.
    """
    same_row = None
    for c in schemas.SOUNDING_COLUMNS:
        cond = batch[c].eqNullSafe(stored[c])
        same_row = cond if same_row is None else same_row & cond
    new_rows = batch.join(stored, same_row, "left_anti").select("day", "part")
    repeated = stored.groupBy(*schemas.KEY).agg(F.count("*").alias("_n")).filter("_n > 1")
    keys = batch.select(*schemas.KEY, "day", "part")
    repeated_keys = keys.join(repeated, key_match(keys, repeated), "left_semi").select("day", "part")
    return folders_of(new_rows.union(repeated_keys))


def upsert_soundings(spark: SparkSession, batch: DataFrame, root: str, parts: int = 1) -> dict:
    """Merge a batch holding one row per key into the stored table at ``root``.

    Matched keys (missing pressures equal) take the batch's measures, NULLs
    included; new keys are added; nothing is deleted. Only folders (a part of a
    day) whose rows would change are rewritten, so an empty batch or a re-run writes
    nothing. A table without rows is split into ``parts``, others stay as they are.
    Returns ``{"batch_rows": n, "days": [days rewritten], "folders": [folders rewritten]}``.
    """
    use_job_conf(spark)
    with scratch_dir(spark, "upsert-batch") as path:
        return merge_staged(spark, stage(batch.select(*schemas.SOUNDING_COLUMNS), path), root, parts)


def merge_staged(spark: SparkSession, staged: DataFrame, root: str, parts: int = 1) -> dict:
    """:func:`upsert_soundings` for a batch that is already stored in files, which are read three times."""
    parts = station_parts(spark, root, parts)
    batch = staged.select(*schemas.SOUNDING_COLUMNS, day_of("time").alias("day"), part_of(parts).alias("part"))
    n = staged.count()
    if not n:
        return {"batch_rows": 0, "days": [], "folders": []}
    with scratch_dir(spark, "changed-folders") as path:
        changed = stage(_changed_folders(batch, read_store(spark, root, folders=folders_of(batch))), path).filter("rows > 0")
        found = sorted((r["day"], r["part"]) for r in changed.collect())
        if found:
            merged = merge_levels(read_store(spark, root, folders=changed), in_folders(batch, changed).drop("day", "part"))
            # New files replace a folder only after all tasks have ended, so the
            # folders can be read while they are rewritten.
            _write_parts(merged, root, parts, "overwrite", partitionOverwriteMode="dynamic")
    return {"batch_rows": n, "days": sorted({day for day, _ in found}), "folders": [f"{day}/{part}" for day, part in found]}


def replace_window(df: DataFrame, root: str, name: str, labels: list[str]) -> dict[str, int]:
    """Replace the rows of ``labels`` in metric table ``name`` under ``root``.

    Labels absent from ``labels`` keep their stored rows; a requested label with
    no new rows is left empty. Returns the rows written per requested label.
    """
    spark = df.sparkSession
    use_job_conf(spark)
    path = os.path.join(root, name)
    schema = schemas.METRIC_TABLES[name]
    chosen = df.filter(F.col("window_label").isin(*labels)) if labels else df.limit(0)
    with scratch_dir(spark, f"metric-{name}") as scratch:
        staged = stage(chosen.select(*[f.name for f in schema.fields]), scratch)
        counts = {r["window_label"]: r["n"] for r in staged.groupBy("window_label").agg(
            F.count("*").alias("n")).collect()}
        if counts:
            (
                staged.hint("rebalance", "window_label")
                .sortWithinPartitions(*[f.name for f in schema.fields])
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("window_label")
                .parquet(path)
            )
    for label in labels:
        if label not in counts:
            spark.createDataFrame([], _without_label(schema)).write.mode("overwrite").parquet(
                os.path.join(path, f"window_label={label}")
            )
    return {label: counts.get(label, 0) for label in labels}


def _without_label(schema):
    from pyspark.sql import types as T

    return T.StructType([f for f in schema.fields if f.name != "window_label"])


def read_metric(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored metric table with labels read back as strings."""
    return read_table(spark, os.path.join(root, name), schemas.METRIC_TABLES[name])
