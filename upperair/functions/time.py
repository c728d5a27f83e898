"""UTC time helpers that do not depend on the session or machine time zone.

Hours, hour starts and dates are derived from epoch microseconds, so a session
set to any zone (including half-hour offsets) gives the same cycles and dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
UTC = dt.timezone.utc


def instant_from_utc_wall_clock(col: Column | str) -> Column:
    """Read a zone-less timestamp as a UTC wall-clock time and return the instant."""
    ntz = F.col(col) if isinstance(col, str) else col
    return F.make_timestamp(
        F.year(ntz), F.month(ntz), F.day(ntz), F.hour(ntz), F.minute(ntz),
        F.extract(F.lit("SECOND"), ntz), F.lit("UTC"),
    )


def _micros(col: Column | str) -> Column:
    return F.unix_micros(F.col(col) if isinstance(col, str) else col)


def utc_hour(col: Column | str) -> Column:
    """Hour of day (0-23) of an instant, in UTC."""
    return F.floor(F.pmod(_micros(col), F.lit(MICROS_PER_DAY)) / MICROS_PER_HOUR).cast("int")


def utc_hour_start(col: Column | str) -> Column:
    """The instant truncated to its whole UTC hour: the launch cycle."""
    micros = _micros(col)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_date(col: Column | str) -> Column:
    """The UTC calendar date of an instant, as a date."""
    return F.date_from_unix_date(F.floor(_micros(col) / MICROS_PER_DAY).cast("int"))


def is_synoptic(col: Column | str) -> Column:
    """True for instants in the 00 or 12 UTC launch hours, at any minute."""
    return utc_hour(col).isin(0, 12)


def as_utc_instant(value: dt.datetime | str | None, name: str = "end") -> dt.datetime:
    """Validate a bound: it must carry a zone with zero UTC offset.

    Accepts an aware ``datetime``, an ISO-8601 string with an offset, or the
    ``YYYYMMDDHH`` form, which is UTC by definition; ``None`` is the current time. A zone-less value or a non-UTC
    offset raises ``ValueError`` before any data is read.
    """
    if value is None:
        return dt.datetime.now(UTC)
    if isinstance(value, str):
        text = value.strip()
        if len(text) == 10 and text.isdigit():
            return dt.datetime.strptime(text, "%Y%m%d%H").replace(tzinfo=UTC)
        value = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    if not isinstance(value, dt.datetime):
        raise ValueError(f"{name} must be a datetime, got {type(value).__name__}")
    offset = value.utcoffset()
    if offset is None:
        raise ValueError(f"{name} must be timezone-aware UTC, got a naive datetime")
    if offset != dt.timedelta(0):
        raise ValueError(f"{name} must be in UTC, got offset {offset}")
    return value.astimezone(UTC)


def utc_literal(value: dt.datetime) -> Column:
    """A timestamp literal for an aware datetime, exact to the microsecond."""
    micros = (value - dt.datetime(1970, 1, 1, tzinfo=UTC)) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))
