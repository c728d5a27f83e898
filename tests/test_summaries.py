"""Metrics from stored summaries against metrics from all levels, after a correction of one day."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.conftest import bag
from upperair.functions.time import UTC
from upperair.operators.levels import keep_first
from upperair.plans.refresh import METRIC_NAMES, refresh_from_summaries, refresh_metrics, update_summaries
from upperair.sources.store import read_metric, upsert_soundings, write_soundings
from upperair.sources.tables import read_folders, read_landed, read_table

END = dt.datetime(2025, 6, 30, 12, tzinfo=UTC)


def files(root):
    return {os.path.join(at, f): os.stat(os.path.join(at, f)).st_mtime_ns for at, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def test_refresh_after_a_correction_reads_one_day_and_equals_a_full_one(spark, sf001, tmp_path):
    root, summaries, part, full = (str(tmp_path / x) for x in ("soundings", "summaries", "part", "full"))
    soundings = read_landed(spark, sf001, "soundings").filter(F.col("time") >= "2025-05-20")
    write_soundings(soundings, root, parts=2)
    update_summaries(spark, root, summaries, ["ignored, as nothing is stored yet/x"])
    before = files(summaries)
    readings = read_folders(spark, root).filter("t is not null and pressure < 1000")
    day, station = readings.filter("day < '2025-06-25'").agg(F.max(F.struct("day", "station"))).first()[0]
    levels = keep_first(readings.filter(F.col("day") == day), [F.col("t")])
    done = upsert_soundings(spark, levels.filter(F.col("station") == station).withColumn("t", F.col("t") + 40), root)
    assert len(done["folders"]) == 1 and done["days"] == [day]
    update_summaries(spark, root, summaries, done["folders"])
    changed = files(summaries).items() ^ before.items()
    assert changed and all(f"day={day}/part={done['folders'][0].split('/')[1]}" in path for path, _ in changed)
    update_summaries(spark, root, summaries, [])
    windows = ["7d", "30d"]
    counts = [
        refresh_from_summaries(spark, summaries, part, END, windows, END).collect(),
        refresh_metrics(spark, read_table(spark, root), full, END, windows, END).collect(),
    ]
    assert sorted(counts[0]) == sorted(counts[1]) and all(r["rows"] for r in counts[0])
    for name in METRIC_NAMES:
        assert bag(read_metric(spark, part, name).collect()) == bag(read_metric(spark, full, name).collect())
