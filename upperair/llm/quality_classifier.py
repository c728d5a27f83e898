"""A quality score for documents, learnt by comparing good ones with bad ones.

The Bradley-Terry model gives each document a strength, here a weighted sum of
text features, such that the chance of the better document of a pair being
preferred is the logistic function of the difference in strength. The weights
come from all pairs of one good and one bad labelled document, by logistic loss on
the differences of their features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from upperair.llm.tables import read_corpus
from upperair.llm.words import chunks, word_hashes
from upperair.session import scratch_dir
from upperair.sources.store import stage

# Bins of strength in which documents are compared, so that all pairs count without being formed.
BINS = 128
THRESHOLD = 0.7

_KINDS = np.zeros((256, 6), np.float32)
_KINDS[[9, 10, 11, 12, 13, 32], 0] = 1
_KINDS[65:91, 1] = 1
_KINDS[48:58, 2] = 1
_KINDS[[44, 46, 59, 58], 3] = 1
_KINDS[[*range(33, 44), 45, 47, *range(60, 65), *range(91, 97), *range(123, 127)], 4] = 1
_KINDS[10, 5] = 1


def features(texts: list[bytes]) -> np.ndarray:
    """One row of numbers for each text: kinds of characters, word lengths and repetition."""
    out = np.zeros((len(texts), 12))
    for first, last in chunks(texts):
        words, at = word_hashes(texts[first:last])
        for i in range(first, last):
            data = np.frombuffer(texts[i], np.uint8)
            own = words[at[i - first] : at[i - first + 1]]
            if not len(own):
                continue
            kinds = np.bincount(data, minlength=256) @ _KINDS
            n, size = len(own), len(data)
            sizes = (size - kinds[0]) / n
            _, times = np.unique(own, return_counts=True)
            again = np.mean(own[1:] == own[:-1]) if n > 1 else 0.0
            symbols = kinds[4] / n
            out[i] = [
                1, np.log1p(n), np.log1p(sizes), kinds[1] / size, kinds[2] / size, min(kinds[3] / n, 1), min(symbols, 1),
                np.sqrt(min(symbols, 1)), kinds[5] / n, again, np.log(len(times)) / np.log(n + 1), times.max() / n,
            ]
    return np.hstack([out, out[:, 1:] ** 2])


@dataclass(frozen=True)
class Ranker:
    """Weights of standardised features, and the strength at which documents pass."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def standardised(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.centre) / self.scale, -8, 8)

    def strengths(self, x: np.ndarray) -> np.ndarray:
        """Bradley-Terry strength of each row."""
        return self.standardised(x) @ self.weights

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Strengths as numbers from 0 to 1, with ``THRESHOLD`` at the cut."""
        z = self.strengths(x) - self.cut + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def _moments(rows: DataFrame, ranker: Ranker, width: float) -> np.ndarray:
    """Sums of ``v v'`` for bad and good rows in each bin of strength, where ``v`` is 1 and the standardised features."""
    size = len(ranker.weights) + 1

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2 * BINS, size, size))
        for batch in batches:
            x, good = _matrix(batch.column("x")), batch.column("good").to_numpy(zero_copy_only=False)
            v = np.hstack([np.ones((len(x), 1)), ranker.standardised(x)])
            at = np.clip(np.floor(v[:, 1:] @ ranker.weights / width) + BINS // 2, 0, BINS - 1).astype(int) + BINS * good
            for i in np.unique(at):
                part = v[at == i]
                sums[i] += part.T @ part
        cells = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(sums.ravel()[cells])], ["cell", "value"])

    found = rows.mapInArrow(summed, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    sums = np.zeros(2 * BINS * size * size)
    sums[found["cell"].to_numpy(int)] = found["value"]
    return sums.reshape(2, BINS, size, size)


def _newton_step(moments: np.ndarray, weights: np.ndarray, penalty: float) -> np.ndarray:
    """Step towards the least logistic loss over all pairs of a good and a bad row.

    Rows of one bin count with the bin's mean strength.
    """
    n, sums = moments[:, :, 0, 0], moments[:, :, 0, 1:]
    strength = sums @ weights / np.maximum(n, 1)
    p = 1 / (1 + np.exp(np.clip(strength[1][:, None] - strength[0], -500, 500)))  # that the bad one is preferred
    q = p * (1 - p)
    pairs = n[0].sum() * n[1].sum()
    slope = ((p @ n[0]) @ sums[1] - (n[1] @ p) @ sums[0]) / pairs - penalty * weights
    squares, across = moments[:, :, 1:, 1:], sums[1].T @ q @ sums[0]
    curve = np.tensordot(q @ n[0], squares[1], 1) + np.tensordot(n[1] @ q, squares[0], 1) - across - across.T
    return np.linalg.solve(curve / pairs + penalty * np.eye(len(weights)), slope)


def _midway(values: DataFrame, k: int) -> float:
    """Halfway between the ``k``-th smallest ``s`` and the next one.

    Each pass parts the range that holds both in 1,000, so no task sorts all values.
    """
    low, high = values.agg(F.min("s"), F.max("s")).first()
    while low < high:
        bucket = F.least(F.floor((F.col("s") - low) / (high - low) * 1000), F.lit(999))
        found = (
            values.filter(F.col("s").between(low, high)).groupBy(bucket.alias("bucket"))
            .agg(F.count("*").alias("n"), F.min("s").alias("low"), F.max("s").alias("high")).orderBy("bucket").collect()
        )
        for r, after in zip(found, [*found[1:], None]):
            if k == r["n"]:
                return (r["high"] + after["low"]) / 2
            if k < r["n"]:
                low, high = r["low"], r["high"]
                break
            k -= r["n"]
    return low


def fit(rows: DataFrame, scratch: str, penalty: float = 1e-4) -> Ranker:
    """Learn from feature rows ``x`` and whether each is ``good``; without both kinds, every document passes.

    All pairs of a good and a bad row count. The cut is the strength below which lies as
    large a share of the rows as is bad. ``scratch`` is a folder for the rows' strengths.
    """
    size = features([b""]).shape[1]
    each = [F.col("x")[i] for i in range(size)]
    bad, good, *stats = rows.agg(F.count_if(~F.col("good")), F.count_if("good"), *map(F.avg, each), *map(F.stddev_pop, each)).first()
    if not (bad and good):
        return Ranker(np.zeros(size), np.ones(size), np.zeros(size), 0.0)
    ranker = Ranker(np.array(stats[:size]), np.array(stats[size:]) + 1e-6, np.zeros(size), 0.0)
    width = 1.0
    for _ in range(25):  # Newton's method
        moments = _moments(rows, ranker, width)
        step = _newton_step(moments, ranker.weights, penalty)
        ranker = replace(ranker, weights=ranker.weights + step)
        if np.abs(step).max() < 1e-2 * np.abs(ranker.weights).max():
            break
        # The bins reach four standard deviations of the strengths to either side.
        spread = np.sqrt(ranker.weights @ moments.sum((0, 1))[1:, 1:] @ ranker.weights / (bad + good))
        width = max(8 * spread / BINS, 1e-9)

    def strengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(ranker.strengths(_matrix(batch.column("x"))))], ["s"])

    return replace(ranker, cut=_midway(stage(rows.mapInArrow(strengths, "s double"), f"{scratch}/strengths"), bad))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _texts(column: pa.Array) -> list[bytes]:
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def learn(docs: DataFrame, labels: DataFrame) -> Ranker:
    """Fit a :class:`Ranker` on all labelled documents (``doc_id``, ``quality`` 0 or 1)."""
    marked = labels.filter("doc_id is not null and quality in (0, 1)").select("doc_id", (F.col("quality") == 1).alias("good"))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(list(features(_texts(batch.column("text")))))], ["doc_id", "x"])

    # Features meet the labels, not texts, which are many times larger.
    schema = T.StructType([docs.schema["doc_id"]]).add("x", T.ArrayType(T.DoubleType()))
    rows = docs.select("doc_id", "text").mapInArrow(measured, schema).join(marked, "doc_id").select("good", "x")
    with scratch_dir(docs.sparkSession, "quality-features") as path:
        return fit(stage(rows, f"{path}/features"), path)


def score(docs: DataFrame, ranker: Ranker) -> DataFrame:
    """All columns of ``docs``, with ``score`` from 0 to 1 and ``predicted`` 1 where it reaches 0.7.

    Columns of these two names are replaced. A null text counts as empty, and an empty
    text has a score like any other. Every row is scored, repeated ones too.
    """
    docs = docs.drop("score", "predicted")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            s = ranker.scores(features(_texts(batch.column("text"))))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(s), pa.array((s >= THRESHOLD).astype(np.int32))],
                [*batch.schema.names, "score", "predicted"],
            )

    return docs.mapInArrow(scored, T.StructType([*docs.schema.fields]).add("score", "double").add("predicted", "integer"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is set aside for testing: a quarter of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of the whole ``documents`` table, learnt from the labels not held out."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    labels = read_corpus(spark, folder, "labels").filter(~held_out())
    return score(docs, learn(docs, labels)).select("doc_id", held_out().alias("held_out"), "score", "predicted")
