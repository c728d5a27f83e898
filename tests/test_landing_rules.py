"""Deliveries registered late, archive reports, sensor bias and time zones, with hand-worked results."""

import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException

from upperair import schemas
from upperair.functions.time import instant_from_utc_wall_clock
from upperair.operators.windows import window_bounds
from upperair.plans import ingest, jobs
from upperair.sources.tables import read_store
from upperair.streaming.ingest_stream import start_level_ingest

UTC = dt.timezone.utc
NOON = dt.datetime(2025, 6, 1, 12)
END = "2025060212"


def level_rows(spark, rows):
    """Delivered levels from ``(delivery_id, seq, pressure, temperature)``."""
    names = [f.name for f in schemas.LEVEL_BATCHES.fields]
    values = [dict(delivery_id=d, seq=s, station="USM00000001", date=NOON, pressure=p, temperature=t) for d, s, p, t in rows]
    return spark.createDataFrame([tuple(v.get(n) for n in names) for v in values], schemas.LEVEL_BATCHES)


def manifest(spark, ids):
    names = [f.name for f in schemas.DELIVERIES.fields]
    values = [dict(delivery_id=i, station="USM00000001", source="service", window_start=NOON, window_end=NOON,
                   landed_at=NOON, all_hours=False) for i in ids]
    return spark.createDataFrame([tuple(v.get(n) for n in names) for v in values], schemas.DELIVERIES)


def stations(spark):
    return spark.createDataFrame([(1, "USM00000001")], "line_no bigint, line string")


def test_levels_of_an_unregistered_delivery_stay_but_give_way(spark):
    levels = level_rows(spark, [(1, 0, 850.0, 1.0), (9, 0, 850.0, 2.0), (9, 1, 500.0, 3.0)])
    batch = ingest.service_batch(levels, manifest(spark, [1]), stations(spark), END)
    assert sorted((r["pressure"], r["t"]) for r in batch.collect()) == [(500.0, 3.0), (850.0, 1.0)]


def test_a_stream_waits_for_its_deliveries_to_be_registered(spark, tmp_path):
    landing, root, checkpoint = (str(tmp_path / n) for n in ("landing", "store", "checkpoint"))
    level_rows(spark, [(1, 0, 850.0, 1.0), (1, 1, 500.0, 2.0)]).write.parquet(landing)
    start = lambda ids: start_level_ingest(spark, landing, lambda: manifest(spark, ids), stations(spark), root, checkpoint, END)
    with pytest.raises(StreamingQueryException):
        start([]).awaitTermination()
    assert not os.path.exists(root)
    start([1]).awaitTermination()
    assert read_store(spark, root).count() == 2


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata", "UTC"])
def test_wall_clock_is_utc_in_every_session_zone(spark, zone):
    times = [dt.datetime(2024, 11, 3, 5, 30), dt.datetime(2024, 11, 3, 6, 30), dt.datetime(2024, 3, 10, 7, 30, 1, 250000)]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
        found = df.select(instant_from_utc_wall_clock("t").alias("i")).selectExpr("unix_micros(i)").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r[0] for r in found] == [round(t.replace(tzinfo=UTC).timestamp() * 1e6) for t in times]


def test_year_to_date_runs_back_the_day_of_the_year():
    [window] = window_bounds("2025030112", ["ytd"])
    assert window.start == dt.datetime(2024, 12, 31, 12, tzinfo=UTC)


def soundings(spark, rows):
    return spark.createDataFrame([(s, NOON, p, t) for s, p, t in rows], "station string, time timestamp, pressure double, t double")


def test_series_of_an_unknown_window_is_empty(spark, sf001):
    assert jobs.query_launches_job(spark, sf001, window="2w").count() == 0
    with pytest.raises(ValueError):
        window_bounds(END, ["2w"])
