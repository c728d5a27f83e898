"""Near-duplicate documents by minwise hashing with combined table keys.

Two documents are linked when the sets of their five-word runs overlap by at
least 75 %. Candidates share a table key. With ``HALVES`` keys on the left and as
many on the right, each made of two minwise hashes, every pair of a left and a
right key names a table: 10 + 10 short keys serve 100 tables, so a document
needs 40 minwise hashes where separate tables would need 400. A linked pair at
exactly 75 % meets in some table with probability 0.9995, a closer one sooner.

Every link is confirmed on the full sets. In each table entry all documents are
first compared with the earliest one, which joins most copies at a cost linear
in their number. Only documents left outside their entry's largest component are
then compared with the others, in blocks of bounded size that give one link for
each component reached. So no link that could join two components is missed,
and a large group of copies never makes all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upperair.llm.components import components
from upperair.llm.tables import read_corpus, staged
from upperair.llm.words import chunks, mix, shingles, word_hashes

HALVES = 10
MIN_PERCENT = 75
BLOCK_SHINGLES = 200_000

_SEEDS = np.random.default_rng(75).integers(1, 1 << 63, (2, HALVES, 2), dtype=np.uint64) | np.uint64(1)


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    raw = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
    for first, last in chunks(raw):
        words, at = word_hashes(raw[first:last])
        for i in range(last - first):
            yield shingles(words[at[i] : at[i + 1]])


def _set_id(found: np.ndarray) -> int:
    """One hash for a whole set; 0 is the empty set."""
    return int(mix(found + np.uint64(len(found))).sum(dtype=np.uint64).view(np.int64)) if len(found) else 0


def _half_keys(found: np.ndarray) -> np.ndarray:
    """Left and right keys of a set, each from the smallest values under two hash functions."""
    least = np.empty(_SEEDS.shape, np.uint64)
    for at in np.ndindex(*_SEEDS.shape):
        x = found * _SEEDS[at]
        x ^= x >> np.uint64(31)
        x *= np.uint64(0xD6E8FEB86659FD93)
        least[at] = x.min()
    return mix(least[:, :, 0] * _SEEDS[:, :, 1] + least[:, :, 1] + _SEEDS[:, :, 0]).view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, sizes, left, right = [], [], [], []
        for found in _sets(batch.column("text")):
            keys = _half_keys(found) if len(found) else np.zeros((2, 0), np.int64)
            ids.append(_set_id(found))
            sizes.append(len(found))
            left.append(keys[0])
            right.append(keys[1])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
             pa.array(left, pa.list_(pa.int64())), pa.array(right, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_id", "left", "right"],
        )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            found = list(_sets(batch.column("text").slice(start, 256)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([_set_id(x) for x in found], pa.int64()),
                 pa.array([x.view(np.int64) for x in found], pa.list_(pa.int64()))],
                ["set_id", "shingles"],
            )


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` of set ids whose full sets overlap enough."""
    both = F.size(F.array_intersect("x", "y"))
    return (
        pairs.join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("x")), "a")
        .join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("y")), "b")
        .filter(100 * both >= MIN_PERCENT * (F.size("x") + F.size("y") - both))
        .select("a", "b")
    )


def _apart(entries: DataFrame, joined: DataFrame) -> DataFrame:
    """The documents of table entries that still hold several components, by the largest of these.

    ``side`` is ``out`` for documents that aren't of that component ``main``. Large
    groups are cut into a grid of blocks, each with some of all documents and some
    of those outside.
    """
    now = entries.join(joined.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id")
    )
    main = (
        now.groupBy("half", "other", "root").agg(F.count("*").alias("n"))
        .groupBy("half", "other").agg(F.max(F.struct("n", "root"))["root"].alias("main"), F.count("*").alias("parts"))
        .filter("parts > 1").drop("parts")
    )
    rows = staged(
        now.join(main, ["half", "other"]).select("main", "set_id", "root", "n_shingles").distinct(), "apart"
    )
    blocks = lambda n: F.ceil(F.sum(n) / BLOCK_SHINGLES).alias
    sizes = rows.groupBy("main").agg(
        blocks(F.col("n_shingles"))("all_blocks"),
        blocks(F.when(F.col("root") != F.col("main"), F.col("n_shingles")))("out_blocks"),
    )
    rows = rows.join(sizes, "main")
    own = lambda n: F.pmod(F.xxhash64("set_id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    inside = rows.select("main", "set_id", "root", F.lit("all").alias("side"), own("all_blocks").alias("i"), every("out_blocks").alias("j"))
    outside = rows.filter("root != main").select(
        "main", "set_id", "root", F.lit("out").alias("side"), own("out_blocks").alias("j"), every("all_blocks").alias("i")
    )
    return inside.unionByName(outside)


def _links_of_block(block: pa.Table) -> pa.Table:
    """Links from the block's documents outside to others, one for each component reached."""
    side = np.asarray(block.column("side").to_pylist())
    found = [np.asarray(x.values) for x in block.column("shingles")]
    ids, roots = np.asarray(block.column("set_id")), np.asarray(block.column("root"))
    every = np.flatnonzero(side == "all")
    a, b = [], []
    if len(every):
        sizes = np.array([len(found[i]) for i in every])
        values, at = np.unique(np.concatenate([found[i] for i in every]), return_inverse=True)
        starts = np.cumsum(sizes) - sizes
        for i in np.flatnonzero(side == "out"):
            hit = np.isin(values, found[i], assume_unique=True)
            both = np.add.reduceat(hit[at], starts, dtype=np.int64)
            near = (100 * both >= MIN_PERCENT * (sizes + len(found[i]) - both)) & (roots[every] != roots[i])
            _, one = np.unique(roots[every][near], return_index=True)
            b += ids[every][near][one].tolist()
            a += [int(ids[i])] * len(one)
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose five-word runs overlap by 75 % or more, directly or through others.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns for every row
    ``doc_id``, ``n_shingles`` (distinct runs), ``component_id`` (the smallest
    ``doc_id`` of its group) and ``kept`` (whether it is that document). A text of
    fewer than five words is one run. A null, empty or blank text has no run and
    is linked with nothing. Rows that repeat a ``doc_id`` stay, each judged by its
    own text; of rows without ``doc_id`` the group and ``kept`` may be null.
    """
    docs = docs.select("doc_id", "text")
    signed = staged(
        docs.mapInArrow(
            _signatures,
            "doc_id long, n_shingles long, set_id long, left array<long>, right array<long>",
        ),
        "signatures",
    )
    classes = (
        signed.filter("n_shingles > 0").groupBy("set_id")
        .agg(F.min("doc_id").alias("first"), F.first("n_shingles").alias("n_shingles"),
             F.first("left").alias("left"), F.first("right").alias("right"))
    )
    classes = staged(classes, "distinct-sets")
    halves = staged(classes.select("set_id", "first", "right", "n_shingles", F.explode("left").alias("half")), "half-keys")
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).filter("n > 1").select("half")
    full = halves.join(shared, "half").select("set_id", "first", "n_shingles", "half", F.explode("right").alias("other"))
    tables = (
        full.groupBy("half", "other")
        .agg(F.min(F.struct("first", "set_id"))["set_id"].alias("pivot"), F.count("*").alias("n"))
        .filter("n > 1").drop("n")
    )
    entries = staged(full.join(tables, ["half", "other"]), "table-entries")

    wanted = entries.select(F.col("first").alias("doc_id")).distinct()
    sets = staged(
        docs.join(wanted, "doc_id", "left_semi").select("text").mapInArrow(_full_sets, "set_id long, shingles array<long>"),
        "shingle-sets",
    )
    pairs = entries.filter("set_id != pivot").select(F.col("pivot").alias("a"), F.col("set_id").alias("b")).distinct()
    links = staged(_confirmed(pairs, sets), "confirmed")
    apart = _apart(entries, components(links)).join(sets, "set_id")
    more = apart.groupBy("main", "i", "j").applyInArrow(_links_of_block, "a long, b long")
    joined = components(links.unionByName(more))

    roots = classes.select("set_id", "first").join(joined.withColumnRenamed("node", "set_id"), "set_id", "left")
    roots = roots.withColumn("root", F.coalesce("root", "set_id"))
    smallest = roots.groupBy("root").agg(F.min("first").alias("component_id"))
    named = roots.join(smallest, "root").select("set_id", "component_id")
    component = F.coalesce("component_id", "doc_id")
    return signed.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read_corpus(spark, folder, "documents"))
