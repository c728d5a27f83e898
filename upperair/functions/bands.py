"""Pressure bands of the network-health metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four band labels, from the surface upwards. They sort as text, so
# '500_200' precedes '850_500' wherever bands are ordered by label.
BANDS = ["1000_850", "850_500", "500_200", "lt_200"]


def band_of(pressure: Column | str) -> Column:
    """Band label of a pressure in hPa; the first matching range wins.

    [850, 1000] is '1000_850', [500, 850) '850_500', [200, 500) '500_200' and
    below 200 'lt_200'; NULL or above 1000 has no band.
    """
    p = F.col(pressure) if isinstance(pressure, str) else pressure
    return (
        F.when(p.between(850.0, 1000.0), F.lit("1000_850"))
        .when(p.between(500.0, 850.0), F.lit("850_500"))
        .when(p.between(200.0, 500.0), F.lit("500_200"))
        .when(p < 200.0, F.lit("lt_200"))
    )


def band_code(pressure: Column | str) -> Column:
    """Position of the band in :data:`BANDS` (0-3), or NULL: a cheap grouping key."""
    p = F.col(pressure) if isinstance(pressure, str) else pressure
    return (
        F.when(p.between(850.0, 1000.0), F.lit(0))
        .when(p.between(500.0, 850.0), F.lit(1))
        .when(p.between(200.0, 500.0), F.lit(2))
        .when(p < 200.0, F.lit(3))
    )


def band_floor(code: Column | str) -> Column:
    """The lowest pressure bounding the band of a :func:`band_code`; it lies in that band."""
    return F.get(F.array(*map(F.lit, (850.0, 500.0, 200.0, 0.0))), F.col(code) if isinstance(code, str) else code)
