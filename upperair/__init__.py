"""Upper-air observation analytics on Spark.

Decodes weather-balloon (radiosonde) deliveries, normalises and deduplicates their
pressure levels, upserts them into a day-partitioned Parquet table, and computes
network-health metrics (reporting rates per launch cycle, data presence per pressure
band, exact daily quantiles, station staleness) over trailing windows.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's built-in
functions, so Catalyst pushes filters to the scan and keeps work inside whole-stage
code generation. I/O happens only at the edges, in :mod:`upperair.sources`.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
