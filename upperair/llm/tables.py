"""Reading corpus tables, and cutting lineage through the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from upperair.session import fresh_dir
from upperair.sources.tables import table_path


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan table ``name`` of a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(table_path(folder, name))


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the cluster's shared folder and read back.

    Later stages then read files that outlive any executor.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def set_aside(columns: list[str]) -> list[Column]:
    """A caller's columns, named by number so that none clashes with an operator's own."""
    return [F.col(c).alias(f"own_{i}") for i, c in enumerate(columns)]


def put_back(columns: list[str]) -> list[Column]:
    """The columns that :func:`set_aside` renamed, under their names again."""
    return [F.col(f"own_{i}").alias(c) for i, c in enumerate(columns)]
