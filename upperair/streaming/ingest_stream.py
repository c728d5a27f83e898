"""Incremental ingest on Structured Streaming.

New deliveries land as files under a landing folder; each run picks up only
files it has not seen (tracked in the checkpoint) and merges them into the
stored soundings through ``foreachBatch``. ``availableNow`` runs drain what has
landed and stop, so a scheduler can start the same query daily; a stop at any
point resumes from the checkpoint.

No watermark is set: corrections for old cycles must never be dropped as late.
Deliveries are expected to land in ``landed_at`` order; within one micro-batch
the latest-landed delivery wins per key, which equals applying the deliveries
one after another.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from upperair import schemas
from upperair.plans import ingest
from upperair.session import use_job_conf
from upperair.sources.store import upsert_soundings


def _landed_stream(spark: SparkSession, landing: str, schema) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )


def start_level_ingest(spark: SparkSession, landing: str, deliveries: Callable[[], DataFrame],
                       station_lines: DataFrame, root: str, checkpoint: str, end,
                       days=ingest.DEFAULT_DAYS, all_hours=False,
                       once: bool = True) -> StreamingQuery:
    """Stream landed level-batch files into the soundings at ``root``.

    ``deliveries`` returns the current delivery manifest; it is read at every
    micro-batch so deliveries registered after the start are known. Arrivals that
    aren't registered stop the query; started again, it reads them again.
    """
    use_job_conf(spark)

    def merge_arrivals(arrived: DataFrame, _epoch: int) -> None:
        manifest = deliveries()
        ingest.require_registered(arrived, manifest, "delivery_id")
        batch = ingest.service_batch(arrived, manifest, station_lines, end, days, all_hours)
        upsert_soundings(arrived.sparkSession, batch, root)

    writer = (
        _landed_stream(spark, landing, schemas.LEVEL_BATCHES)
        .writeStream.foreachBatch(merge_arrivals)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_archive_ingest(spark: SparkSession, landing: str, deliveries: Callable[[], DataFrame],
                         station_lines: DataFrame, root: str, quarantine: str, checkpoint: str,
                         end, days=ingest.DEFAULT_DAYS, all_hours=False,
                         once: bool = True) -> StreamingQuery:
    """Stream landed archive files (``path, line_no, line`` rows) into soundings.

    A file that fails to decode contributes nothing. Its undecodable lines go to
    ``<quarantine>/lines``, and its path and station to ``<quarantine>/files``, in a
    folder for each micro-batch that a retry replaces. Other files of the same
    station still load. Files that aren't registered stop the query; started again,
    it reads them again.
    """
    use_job_conf(spark)

    def merge_arrivals(arrived: DataFrame, epoch: int) -> None:
        session = arrived.sparkSession
        manifest = deliveries()
        ingest.require_registered(arrived, manifest, "path")
        batch, failed, errors = ingest.archive_batch_by_file(
            arrived, manifest, station_lines, end, days, all_hours
        )
        for name, rows in (("lines", errors), ("files", failed.select("path", "file_station"))):
            rows.write.mode("overwrite").parquet(f"{quarantine}/{name}/epoch={epoch}")
        upsert_soundings(session, batch, root)

    writer = (
        _landed_stream(spark, landing, schemas.ARCHIVE_LINES)
        .writeStream.foreachBatch(merge_arrivals)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()
