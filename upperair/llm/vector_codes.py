"""Short codes for vectors: each eighth of a vector becomes the number of its nearest codebook entry.

Codebooks are fitted in a few passes over all vectors; a pass brings back only sums for
each entry. Assigning a part looks up its coarse grid cell first. For every cell seen, the
task remembers which entries can be nearest to some point of its box: those that no other
entry beats all over the box. Only these are then measured exactly. All arithmetic is on
integers, so results don't depend on how the rows are dealt to tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from upperair.llm.tables import read_corpus, staged
from upperair.llm.words import mix

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
CACHED_CELLS = 1 << 14
# A label with at least this share of the rows is hot; there can't be more than 1000 of them.
HOT_SHARE = 1000


def _whole_numbers(vectors: DataFrame, size: int) -> DataFrame:
    """``vec_id``, ``label`` and ``whole``: the components times ``SCALE``, rounded down, as 64-bit integers."""
    largest = (1 << 28) / max(size, 1) ** 0.5  # squared distances then stay below 2 ** 59

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(float)
            whole = np.floor(flat * SCALE)
            if len(whole) and np.abs(whole).max() > largest:
                raise OverflowError(f"components beyond {largest / SCALE} can't be coded")
            rows = whole.astype("<i8").reshape(len(batch), size)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array([r.tobytes() for r in rows], pa.binary())],
                ["vec_id", "label", "whole"],
            )

    schema = T.StructType([vectors.schema["vec_id"], vectors.schema["label"], T.StructField("whole", T.BinaryType())])
    return vectors.mapInArrow(convert, schema)


class CellCache:
    """Nearest codebook entries of one part's vectors, with the possible entries of each grid cell remembered."""

    def __init__(self, book: np.ndarray):
        self.book = book
        spread = int(book.max() - book.min()) if book.size else 0
        self.shift = max(0, spread.bit_length() - 4)
        self.keys = np.zeros(0, np.uint64)
        self.cells = np.zeros((0, book.shape[1]), np.int64)
        self.possible = np.zeros((0, len(book)), bool)

    def _judge(self, cells: np.ndarray) -> np.ndarray:
        """For each cell, the entries that aren't farther from all of its box than some other entry."""
        low = (cells << self.shift)[:, None]
        high = low + (1 << self.shift) - 1
        least, most = np.zeros((2, len(cells), len(self.book)), np.int64)
        for d in range(self.book.shape[1]):
            under, over = low[..., d] - self.book[:, d], self.book[:, d] - high[..., d]
            least += np.maximum(np.maximum(under, over), 0) ** 2
            most += np.maximum(np.abs(under), np.abs(over)) ** 2
        return least <= most.min(axis=1, keepdims=True)

    def _possible(self, cells: np.ndarray) -> np.ndarray:
        key = np.zeros(len(cells), np.uint64)
        for d in range(cells.shape[1]):
            key = mix(key + cells[:, d].view(np.uint64) + np.uint64(d + 1))
        found, first, which = np.unique(key, return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, found)
        known = at < len(self.keys)
        known[known] = self.keys[at[known]] == found[known]
        rows = cells[first]
        masks = np.empty((len(found), len(self.book)), bool)
        masks[known] = self.possible[at[known]]
        rows[known] = self.cells[at[known]]
        masks[~known] = self._judge(rows[~known])
        new = np.flatnonzero(~known)[: CACHED_CELLS - len(self.keys)]
        if len(new):
            keys = np.concatenate([self.keys, found[new]])
            order = np.argsort(keys)
            self.keys = keys[order]
            self.cells = np.concatenate([self.cells, rows[new]])[order]
            self.possible = np.concatenate([self.possible, masks[new]])[order]
        out = masks[which]
        out[(rows[which] != cells).any(axis=1)] = True  # another cell with the same hash
        return out

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry and squared distance of each vector; of equally near entries the first."""
        row, entry = np.nonzero(self._possible(vectors >> self.shift))
        far = np.zeros(len(row), np.int64)
        for d in range(vectors.shape[1]):
            far += (vectors[row, d] - self.book[entry, d]) ** 2
        starts = np.searchsorted(row, np.arange(len(vectors)))
        best = np.minimum.reduceat(far * ENTRIES + entry, starts)
        return best % ENTRIES, best // ENTRIES


def _borders(size: int) -> list[tuple[int, int]]:
    return [(size * p // PARTS, size * (p + 1) // PARTS) for p in range(PARTS)]


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i8").reshape(len(column), size)


def _next_books(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the means, rounded down, of the parts nearest to them."""
    size = books.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        caches = [CellCache(books[:, a:b]) for a, b in _borders(size)]
        counts, sums = np.zeros((PARTS, len(books)), np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            if len(batch):
                rows = _matrix(batch.column("whole"), size)
                for p, (a, b) in enumerate(_borders(size)):
                    entry, _ = caches[p].nearest(rows[:, a:b])
                    counts[p] += np.bincount(entry, minlength=len(books))
                    np.add.at(sums[:, a:b], entry, rows[:, a:b])
        # Counts follow the sums, as components from ``size`` on.
        found = np.concatenate([sums, counts.T], axis=1)
        entry, component = np.nonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(entry), pa.array(component), pa.array(found[entry, component])], ["entry", "component", "total"]
        )

    found = vectors.select("whole").mapInArrow(add_up, "entry long, component long, total long")
    totals = np.zeros((len(books), size + PARTS), object)
    for r in found.groupBy("entry", "component").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        totals[r["entry"], r["component"]] = int(r["total"])
    out = books.copy()
    for p, (a, b) in enumerate(_borders(size)):
        for e in range(len(books)):
            if totals[e, size + p]:
                out[e, a:b] = [t // totals[e, size + p] for t in totals[e, a:b]]
    return out


def _coded(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    size = books.shape[1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        caches = [CellCache(books[:, a:b]) for a, b in _borders(size)]
        for batch in batches:
            if not len(batch):
                continue
            rows = _matrix(batch.column("whole"), size)
            found = [caches[p].nearest(rows[:, a:b]) for p, (a, b) in enumerate(_borders(size))]
            codes = np.stack([e for e, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array([c.tobytes().hex() for c in codes]),
                 pa.array(sum(f for _, f in found))],
                ["vec_id", "label", "code", "error"],
            )

    schema = T.StructType([*vectors.schema.fields[:2]]).add("code", "string").add("error", "long")
    return vectors.mapInArrow(assign, schema)


def _with_label_error(coded: DataFrame) -> DataFrame:
    """Add each label's summed error. Hot labels' sums are broadcast, at most ``HOT_SHARE`` of them; the rest are shuffled."""
    sums = staged(coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("n")), "label-errors")
    rows = sums.agg(F.sum("n")).first()[0] or 0
    hot = F.broadcast(sums.filter(F.col("n") * HOT_SHARE >= rows).select(F.col("label").alias("of"), "label_error"))
    cold = sums.filter(F.col("n") * HOT_SHARE < rows).select(F.col("label").alias("of"), "label_error")
    same = F.col("label").eqNullSafe(F.col("of"))
    rest = coded.join(hot, same, "left_anti").join(cold, same)
    return coded.join(hot, same).unionByName(rest).drop("of")


def vector_codes(vectors: DataFrame) -> DataFrame:
    """Code every vector of ``embedding`` with 8 codebooks of 16 entries.

    Takes ``vec_id``, ``embedding`` and ``label``; other columns are ignored. Components count
    as ``floor(4096 * x)``. Codebooks start as the parts of the 16 rows with the smallest
    ``vec_id`` (with fewer rows, they have fewer entries) and are refitted six times. Returns
    ``vec_id``, ``code`` (two hex digits a part), ``error`` (squared distance to the entries),
    ``label_error`` (its sum over equal labels, nulls together) and ``codebooks_sha256``.

    A vector is left out if it is null, holds a null or non-finite component, or has another
    length than the one with the smallest id. Repeated rows all count and are all returned.
    An empty table stays empty.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = vectors.select("vec_id", "label", "embedding").filter(F.col("embedding").isNotNull() & ~bad)
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select(F.size("embedding")).first()
    size = first[0] if first else 0
    whole = staged(_whole_numbers(kept.filter(F.size("embedding") == size), size), "whole-vectors")
    start = whole.orderBy(F.col("vec_id").asc_nulls_last(), "whole").limit(ENTRIES).select("whole").collect()
    books = np.frombuffer(b"".join(r["whole"] for r in start), "<i8").reshape(len(start), size)
    for _ in range(ROUNDS if len(books) else 0):
        books = _next_books(whole, books)
    parts = [str(x) for a, b in _borders(size) for x in books[:, a:b].ravel().tolist()]
    digest = hashlib.sha256(",".join(parts).encode()).hexdigest()
    out = _with_label_error(staged(_coded(whole, books), "vector-codes"))
    return out.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def code_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of the whole ``embeddings`` table."""
    return vector_codes(read_corpus(spark, folder, "embeddings"))
