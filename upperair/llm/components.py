"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upperair.llm.tables import staged


def components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach, as ``(node, root)``.

    ``links`` has long columns ``a`` and ``b``; direction, repeats and self-links
    don't matter. Every pass hangs each node's neighbours on the smallest of
    them, first the larger neighbours, then the smaller ones, until all links
    point at a root. Minima are combined before the shuffle, so a node with very
    many links is no burden, and the passes grow with the logarithm of the
    longest chain.
    """
    high, low = F.greatest("a", "b"), F.least("a", "b")
    now = staged(links.filter("a != b").select(high.alias("a"), low.alias("b")).distinct(), "links")
    before = None
    while before != (before := _digest(now)):
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("to"))
        now = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("to").alias("b"))
        least = now.groupBy("a").agg(F.min("b").alias("to"))
        moved = now.join(least, "a").filter("b != to").select(F.col("b").alias("a"), F.col("to").alias("b"))
        now = staged(moved.unionByName(least.withColumnRenamed("to", "b")).distinct(), "links")
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _digest(links: DataFrame) -> tuple:
    """A value that stays the same only while the links do."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
