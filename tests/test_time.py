"""UTC time helpers ignore the session time zone; bounds must be UTC-aware."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from upperair.functions.time import (
    as_utc_instant,
    instant_from_utc_wall_clock,
    utc_date,
    utc_hour,
    utc_hour_start,
)

UTC = dt.timezone.utc


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata", "America/St_Johns", "Pacific/Kiritimati"])
def test_parts_do_not_depend_on_the_session_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2025, 1, 8, 0, 30), dt.datetime(2025, 1, 7, 23, 59, 59))],
            "a timestamp_ntz, b timestamp_ntz",
        )
        row = df.select(
            *[F.unix_micros(utc_hour_start(instant_from_utc_wall_clock(c))).alias(f"{c}_cycle")
              for c in "ab"],
            *[utc_hour(instant_from_utc_wall_clock(c)).alias(f"{c}_hour") for c in "ab"],
            *[utc_date(instant_from_utc_wall_clock(c)).alias(f"{c}_date") for c in "ab"],
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    epoch = dt.datetime(1970, 1, 1, tzinfo=UTC)

    def micros(t):
        return (t - epoch) // dt.timedelta(microseconds=1)

    assert row.a_cycle == micros(dt.datetime(2025, 1, 8, 0, tzinfo=UTC))
    assert row.b_cycle == micros(dt.datetime(2025, 1, 7, 23, tzinfo=UTC))
    assert (row.a_hour, row.b_hour) == (0, 23)
    assert (row.a_date, row.b_date) == (dt.date(2025, 1, 8), dt.date(2025, 1, 7))


def test_bounds_must_be_utc():
    assert as_utc_instant("2025101412") == dt.datetime(2025, 10, 14, 12, tzinfo=UTC)
    assert as_utc_instant("2025-10-14T12:00:00Z") == dt.datetime(2025, 10, 14, 12, tzinfo=UTC)
    with pytest.raises(ValueError):
        as_utc_instant("2025-10-14T12:00:00")
    with pytest.raises(ValueError):
        as_utc_instant("2025-10-14T12:00:00+01:00")
    with pytest.raises(ValueError):
        as_utc_instant(dt.datetime(2025, 10, 14, 12))


def test_a_missing_end_is_now():
    from upperair.functions.time import UTC, as_utc_instant

    before = dt.datetime.now(UTC)
    assert before <= as_utc_instant(None) <= dt.datetime.now(UTC)
