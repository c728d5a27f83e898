r"""Phrases of two to five words that stand together more often than their words suggest.

Word runs are counted by Rabin-Karp fingerprints: prefix sums of a polynomial over a chunk's
word hashes give the fingerprint of every run with one subtraction and one product. Only
fingerprints are shuffled, each with a count and a pointer to one of its occurrences. As
most runs are rare, this takes two rounds: single words and pairs first, then longer runs
where every pair inside is frequent, as otherwise they can't be frequent.

The pointer names a place, which is one text and its copies. A last pass cuts the text of a
frequent run out of its place alone, so rare phrases are never written out. Runs
whose fingerprints collide are told apart by a second, independent fingerprint.

What is frequent is passed to the tasks as a bitmap of fixed size. With very many frequent
runs it lets through more rare ones, which costs shuffling but never changes a count.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from upperair.llm.tables import read_corpus, staged
from upperair.llm.words import chunks, mix

LONGEST = 5
MIN_COUNT = 100
TOP = 2000
SHARES = 64
PLACES = 1 << 31
BITMAP_BITS = 1 << 26
HELD_RUNS = 1 << 20
SLICE_ROWS = 256
CHUNK_BYTES = 1 << 18

_BLANK, _END = np.zeros((2, 256), bool)
_BLANK[[9, 32]] = True
_END[[10, 11, 12, 13, *b".,;:!?"]] = True


class Polynomial:
    """Hashes of any stretch of a sequence, modulo 2 ** 64, from prefix sums."""

    def __init__(self, seed: int):
        draw = np.random.default_rng(seed)
        base = int(draw.integers(1, 1 << 63)) * 2 + 1
        self.bases = np.uint64(base), np.uint64(pow(base, -1, 1 << 64))
        self.codes = draw.integers(1, 1 << 63, 256, dtype=np.uint64)
        self.codes[65:91] = self.codes[97:123]
        self.up = self.down = np.ones(1, np.uint64)

    def sums(self, values: np.ndarray) -> np.ndarray:
        if len(self.up) <= len(values):
            self.up, self.down = (np.full(len(values) + 1, b, np.uint64) for b in self.bases)
            for powers in (self.up, self.down):
                powers[0] = 1
                np.multiply.accumulate(powers, out=powers)
        out = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.up[: len(values)], out=out[1:])
        return out

    def between(self, sums: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return (sums[last] - sums[first]) * self.down[first]


class Runs:
    """All word runs of a chunk of texts, by fingerprint and by position."""

    def __init__(self, texts: list[bytes], seeds: np.ndarray, polynomials: tuple[Polynomial, Polynomial]):
        self.data = b"\n".join([b"", *texts, b""])
        raw = np.frombuffer(self.data, np.uint8)
        end = _END[raw]
        gap = end | _BLANK[raw]
        edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        borders = np.cumsum([1, *(len(t) + 1 for t in texts)])
        self.polynomials, self.sums = polynomials, []
        for p in polynomials:
            letters = p.sums(p.codes[raw])
            self.sums.append(p.sums(mix(p.between(letters, self.starts, self.ends))))
            places = mix(p.between(letters, borders[:-1], borders[1:] - 1)) % np.uint64(PLACES)
        # A piece is what lies between two ends; the words of a run share theirs.
        self.piece = np.cumsum(end)[self.starts]
        self.text = np.searchsorted(borders, self.starts, "right") - 1
        self.seed, self.place = seeds[self.text], places[self.text].astype(np.int64)

    def first_words(self, size: int) -> np.ndarray:
        """Where runs of ``size`` words begin."""
        last = len(self.starts) - size + 1
        return np.flatnonzero(self.piece[: max(last, 0)] == self.piece[size - 1 :])

    def prints(self, at: np.ndarray, size: int, which: int = 0) -> np.ndarray:
        """Fingerprints of the runs of ``size`` words that begin at ``at``; ``which`` is 0 or 1."""
        found = self.polynomials[which].between(self.sums[which], at, at + size)
        return mix(found + self.seed[at] + np.uint64(size)).view(np.int64)

    def phrase(self, at: int, size: int) -> str:
        """The run's text in lower case (A-Z), with single spaces."""
        found = self.data[self.starts[at] : self.ends[at + size - 1]].lower().replace(b"\t", b" ")
        return b" ".join(filter(None, found.split(b" "))).decode()


def _seed(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Runs, list[str]]]:
    polynomials = Polynomial(12), Polynomial(13)
    for whole in batches:
        for start in range(0, len(whole), SLICE_ROWS):  # so that few texts are held twice
            batch = whole.slice(start, SLICE_ROWS)
            texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            langs = batch.column("lang").to_pylist()
            seeds = {lang: _seed(lang) for lang in set(langs)}
            for first, last in chunks(texts, CHUNK_BYTES):
                here = langs[first:last]
                yield Runs(texts[first:last], np.array([seeds[x] for x in here], np.uint64), polynomials), here


def _count_runs(find: Callable[[Runs], Iterator[tuple[np.ndarray, int]]]):
    """Count fingerprints in each task, so that the shuffle gets each once for every ``HELD_RUNS`` of them."""

    def counted(held: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        prints, checks, places = (np.concatenate(x) for x in zip(*held))
        held.clear()
        order = np.argsort(prints)
        prints, checks, places = prints[order], checks[order], places[order]
        del order
        first = np.flatnonzero(np.r_[True, (prints[1:] != prints[:-1]) | (checks[1:] != checks[:-1])])
        n = np.diff(np.r_[first, len(prints)])
        prints, checks, places = prints[first], checks[first], places[first]
        for i in range(0, len(prints), 1 << 17):
            part = slice(i, i + (1 << 17))
            yield pa.RecordBatch.from_arrays([pa.array(x[part]) for x in (prints, checks, n, places)], ["print", "check", "n", "place"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for runs, _ in _chunks(batches):
            for at, words in find(runs):
                held.append((runs.prints(at, words), runs.prints(at, words, 1).astype(np.int32), runs.place[at].astype(np.int32)))
                size += len(at)
            if size > HELD_RUNS:
                yield from counted(held)
                pa.default_memory_pool().release_unused()
                size = 0
        if size:
            yield from counted(held)
        pa.default_memory_pool().release_unused()

    return count


def _frequent(docs: DataFrame, find: Callable[[Runs], Iterator[tuple[np.ndarray, int]]], min_count: int) -> DataFrame:
    """Fingerprints that occur at least ``min_count`` times, with their count and the place of one occurrence."""
    runs = docs.mapInArrow(_count_runs(find), "print long, check int, n long, place int")
    counts = runs.groupBy("print", "check").agg(F.sum("n").alias("n"), F.min("place").alias("place"))
    return staged(counts.filter(F.col("n") >= min_count), "frequent-runs")


def _bitmap(keys: DataFrame) -> np.ndarray:
    """Bitmap of the 64-bit ``key`` column; the driver gets ``BITMAP_BITS`` bits at most."""
    place = F.pmod(F.col("key"), F.lit(BITMAP_BITS))
    blocks = keys.groupBy(F.floor(place / 32768).cast("int").alias("block")).agg(F.bitmap_construct_agg(place % 32768).alias("bits"))
    bits = np.zeros(BITMAP_BITS // 8, np.uint8)
    for r in blocks.collect():
        bits[4096 * r["block"] : 4096 * (r["block"] + 1)] = np.frombuffer(r["bits"], np.uint8)
    return bits


def _in_bitmap(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys & (BITMAP_BITS - 1)
    return bits[place >> 3] >> (place & 7).astype(np.uint8) & 1 == 1


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """``lang``, ``size``, ``phrase`` and exact count ``n`` of all runs of one to five words that occur often enough.

    A row of ``size`` 0 with an empty phrase counts all words of the language.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    short = _frequent(docs, lambda runs: ((runs.first_words(size), size) for size in (1, 2)), min_count)
    pairs = _bitmap(short.select(F.col("print").alias("key")))

    def may_be_frequent(runs: Runs) -> Iterator[tuple[np.ndarray, int]]:
        pair = np.zeros(len(runs.starts), bool)
        at = runs.first_words(2)
        pair[at] = _in_bitmap(pairs, runs.prints(at, 2))
        for size in range(3, LONGEST + 1):
            at = runs.first_words(size)
            for i in range(size - 1):
                at = at[pair[at + i]]
            yield at, size

    frequent = short.unionByName(_frequent(docs, may_be_frequent, min_count))
    # Two bits for each run, as one alone would let through a share of all runs that grows with the frequent ones.
    key = F.col("print").bitwiseXOR(F.col("place"))
    wanted = _bitmap(frequent.select(F.explode(F.array(key, F.shiftright(key, 26))).alias("key")))

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The texts of runs that are wanted from the place in which they stand, and the number of words of each language."""
        words = Counter()
        for runs, langs in _chunks(batches):
            for lang, n in zip(langs, np.bincount(runs.text, minlength=len(langs)).tolist()):
                words[lang] += n
            for size in range(1, LONGEST + 1):
                at = runs.first_words(size)
                prints = runs.prints(at, size)
                keys = prints ^ runs.place[at]
                keep = _in_bitmap(wanted, keys) & _in_bitmap(wanted, keys >> 26)
                prints, first = np.unique(prints[keep], return_index=True)
                at = at[keep][first]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(prints), pa.array(runs.prints(at, size, 1).astype(np.int32)), pa.array([langs[i] for i in runs.text[at]], pa.string()),
                     pa.array(np.full(len(at), size, np.int32)), pa.array([runs.phrase(i, size) for i in at], pa.string()), pa.nulls(len(at), pa.int64())],
                    ["print", "check", "lang", "size", "phrase", "n"],
                )
        yield pa.RecordBatch.from_pylist(
            [{"lang": lang, "size": 0, "phrase": "", "n": n} for lang, n in words.items()],
            pa.schema({"print": pa.int64(), "check": pa.int32(), "lang": pa.string(), "size": pa.int32(), "phrase": pa.string(), "n": pa.int64()}),
        )

    texts = staged(docs.mapInArrow(cut_out, "print long, check int, lang string, size int, phrase string, n long"), "phrase-texts")
    totals = texts.filter("size = 0").groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))
    phrases = texts.filter("size > 0").groupBy("print", "check").agg(F.min(F.struct("lang", "size", "phrase")).alias("run"))
    return frequent.join(phrases, ["print", "check"]).select("run.*", "n").unionByName(totals)


def _part(first: Column | int, size: Column) -> Column:
    """``size`` words of the phrase from its ``first`` on."""
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def _weakest_cuts(found: DataFrame) -> DataFrame:
    """Each phrase with its lowest-scoring cut in two: counts ``l`` and ``r`` of the parts, and ``score``."""
    parts = found.filter("size > 0").select("lang", F.col("phrase").alias("part"), F.col("n").alias("times"))
    side = lambda name, times: parts.select("lang", F.col("part").alias(name), F.col("times").alias(times))
    # Every share of a language's phrases has its own copy of the total, so that a large language isn't joined in one task.
    totals = found.filter("size = 0").select("lang", F.col("n").alias("total"), F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share"))
    cuts = found.filter("size > 1").select(
        "lang", "phrase", F.col("n").alias("a"), "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")
    ).select(
        "lang", "phrase", "a", "k", _part(1, F.col("k")).alias("before"), _part(F.col("k") + 1, F.col("size") - F.col("k")).alias("after")
    )
    # 38 decimal digits hold these products exactly.
    wide = lambda c: c.cast("decimal(19,0)")
    cuts = (
        cuts.join(side("before", "l"), ["lang", "before"]).join(side("after", "r"), ["lang", "after"])
        .withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(SHARES))).join(totals, ["lang", "share"])
        .withColumn("above", wide(1000 * F.col("a")) * wide(F.col("total")))
        .withColumn("below", wide(F.col("l")) * wide(F.col("r")))
        .withColumn("score", F.expr("above div below"))
    )
    return cuts.groupBy("lang", "share", "phrase", "a", F.col("total").alias("n")).agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")
    ).select("lang", "share", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    r"""The highest-scoring phrases of each language.

    Takes ``text`` and ``lang``; other columns are ignored. Texts are parted at ``.,;:!?``
    and line ends, and the parts into words at spaces and tabs; A-Z count as a-z. A phrase of
    two to five words must occur ``min_count`` times. Cut in two, it scores
    ``floor(1000 * a * n / (l * r))``, where ``a``, ``l`` and ``r`` count the phrase and both
    parts and ``n`` all words; its lowest-scoring cut counts. A phrase that never occurs outside
    one longer phrase is left out. Returns each language's first ``top`` by score, then count,
    then text: ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    A null language is ``und``; a null or empty text has no words. Repeated rows all count.
    An empty table gives no phrases.
    """
    found = staged(frequent_phrases(docs, min_count), "frequent-phrases")
    # Dropping a word at either end is enough: if a longer phrase occurs as often as one inside it, so do all between.
    around = (
        found.filter("size > 2")
        .select("lang", F.explode(F.array(_part(1, F.col("size") - 1), _part(2, F.col("size") - 1))).alias("phrase"), "n")
        .groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    )
    free = _weakest_cuts(found).join(around, ["lang", "phrase"], "left").filter(F.coalesce("longer", F.lit(0)) < F.col("a"))
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    ranked = lambda df, *by: df.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).filter(F.col("rank") <= top)
    # First the best of every share of a language's phrases, so that no task ranks all of them.
    return ranked(ranked(free, "lang", "share"), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )


def collocations_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Collocations of the whole ``documents`` table."""
    return collocations(read_corpus(spark, folder, "documents"))
