"""Live boards kept as streaming state over landed level-batch files.

Both run without a watermark, so a late delivery for an old cycle still
counts; their state is bounded by stations x cycles (launch board) and by
stations (staleness board), not by rows. The complete result is rewritten to a
table at every micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from upperair import schemas
from upperair.functions.time import is_synoptic, utc_hour_start
from upperair.operators.levels import normalize_levels
from upperair.operators.metrics import days_between
from upperair.session import use_job_conf


def _levels(spark: SparkSession, landing: str) -> DataFrame:
    raw = (
        spark.readStream.schema(schemas.LEVEL_BATCHES)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )
    return normalize_levels(raw)


def launch_board(levels: DataFrame) -> DataFrame:
    """Distinct stations per 00/12 UTC cycle; streaming dedup keeps one row per
    (cycle, station) in state."""
    pairs = levels.filter(is_synoptic("time")).select(
        utc_hour_start("time").alias("cycle"), "station"
    )
    return pairs.dropDuplicates(["cycle", "station"]).groupBy("cycle").agg(
        F.count("*").alias("stations_reporting")
    )


def uptime_board(levels: DataFrame) -> DataFrame:
    """Latest observation and level count per station."""
    return levels.groupBy("station").agg(
        F.max("time").alias("last_seen"), F.count("*").alias("levels")
    )


def _start(board: DataFrame, out: str, checkpoint: str, once: bool) -> StreamingQuery:
    def publish(result: DataFrame, _epoch: int) -> None:
        result.write.mode("overwrite").parquet(out)

    writer = (
        board.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_launch_board(spark: SparkSession, landing: str, out: str, checkpoint: str,
                       once: bool = True) -> StreamingQuery:
    """Keep the launch board at ``out`` up to date with landed files."""
    use_job_conf(spark)
    return _start(launch_board(_levels(spark, landing)), out, checkpoint, once)


def start_uptime_board(spark: SparkSession, landing: str, out: str, checkpoint: str,
                       once: bool = True) -> StreamingQuery:
    """Keep the staleness board at ``out`` up to date with landed files."""
    use_job_conf(spark)
    return _start(uptime_board(_levels(spark, landing)), out, checkpoint, once)


def read_launch_board(spark: SparkSession, out: str) -> DataFrame:
    """The published launch board."""
    return spark.read.schema("cycle timestamp, stations_reporting bigint").parquet(out)


def read_uptime_board(spark: SparkSession, out: str, as_of) -> DataFrame:
    """The published staleness board with days since the last observation."""
    board = spark.read.schema("station string, last_seen timestamp, levels bigint").parquet(out)
    return board.select(
        "station", "last_seen", "levels",
        days_between(F.lit(as_of), F.col("last_seen")).alias("days_since_last"),
    )
