"""Dropping lines that many documents share, through a sharded minimal perfect hash.

One pass over the corpus gives the distinct long lines, each with the number of
documents holding it and the largest id among them. The lines that occur often
enough are dealt by hash into shards of bounded size. A minimal perfect hash
over a shard's line hashes gives every line its own place in two compact arrays,
one of fingerprints and one of counts and owners. Documents' lines then travel
to their shard as bare hashes and are looked up in the arrays; line texts are
never joined or shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from upperair.llm.tables import read_corpus, staged
from upperair.llm.words import mix

MIN_CHARS = 40
MIN_DOCUMENTS = 5
SHARD_LINES = 1 << 16
# Each shard's arrays are held by so many tasks, so that one very common line burdens none alone.
SPREAD = 16
BLANKS = b" \t\n\v\f\r"


def line_key(line: bytes) -> int | None:
    """Hash of a line without outer blanks and in lower case (A-Z), or None for a short one."""
    line = line.strip(BLANKS)
    if len(line) < MIN_CHARS or (not line.isascii() and len(line.decode()) < MIN_CHARS):
        return None
    return xxhash.xxh3_64_intdigest(line.lower()) - (1 << 63)


def perfect_hash(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bit levels giving each of the distinct 64-bit ``keys`` its own place below ``len(keys)``.

    On every level a key alone at its bit settles there; the others move on. A
    key's place is the number of set bits before its own. Returns the levels' sizes
    and all their bits.
    """
    sizes, bits, left = [], [], keys
    while len(left):
        size = 2 * len(left)
        at = _place(left, len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        sizes.append(size)
        bits.append(alone)
        left = left[~alone[at]]
    return np.array(sizes, np.int64), np.concatenate(bits) if bits else np.zeros(0, bool)


def look_up(keys: np.ndarray, sizes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Places of ``keys``; a key outside the hashed set gets any place, or -1."""
    out, open_, start = np.full(len(keys), -1), np.arange(len(keys)), 0
    ranks = np.cumsum(bits) - 1
    for level, size in enumerate(sizes):
        at = start + _place(keys[open_], level, size)
        out[open_[bits[at]]] = ranks[at[bits[at]]]
        open_, start = open_[~bits[at]], start + size
    return out


def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    salt = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    return (mix(keys.view(np.uint64) + salt) % np.uint64(size)).astype(np.int64)


def _keys_of_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, ids = [], []
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
            own = {line_key(line) for line in (text or b"").split(b"\n")} - {None}
            keys += own
            ids += [doc] * len(own)
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(ids, pa.int64())], ["key", "doc_id"])


def _index_of_shard(key: tuple, lines: pa.Table) -> pa.Table:
    """One row with a shard's perfect hash and the arrays that it indexes."""
    keys = np.asarray(lines.column("key"))
    sizes, bits = perfect_hash(keys)
    order = np.empty(len(keys), np.int64)
    order[look_up(keys, sizes, bits)] = np.arange(len(keys))
    return pa.table({
        "shard": [key[0].as_py()],
        "sizes": [sizes.tobytes()],
        "bits": [np.packbits(bits).tobytes()],
        "prints": [keys[order].tobytes()],
        "counts": [np.asarray(lines.column("n"))[order].tobytes()],
        "owners": [np.asarray(lines.column("owner"))[order].tobytes()],
    })


def _probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines to drop, from rows in which each shard's arrays stand before the lines sent to it."""
    index = None
    for batch in batches:
        heads = np.flatnonzero(np.asarray(batch.column("sizes").is_valid()))
        keys, docs = (batch.column(c).fill_null(0).to_numpy() for c in ("key", "doc_id"))
        for first, last in zip([-1, *heads], [*heads, len(batch)]):
            if first >= 0:
                sizes, bits, prints, counts, owners = (
                    np.frombuffer(batch.column(c)[first].as_py(), kind)
                    for c, kind in (("sizes", "i8"), ("bits", "u1"), ("prints", "i8"), ("counts", "i8"), ("owners", "i8"))
                )
                index = sizes, np.unpackbits(bits, count=int(sizes.sum())).astype(bool), prints, counts, owners
            if last - first < 2:
                continue
            k, d = keys[first + 1 : last], docs[first + 1 : last]
            if index is None:
                continue
            sizes, bits, prints, counts, owners = index
            at = look_up(k, sizes, bits)
            drop = (at >= 0) & (prints[at] == k) & (counts[at] >= MIN_DOCUMENTS) & (owners[at] != d)
            yield pa.RecordBatch.from_arrays([pa.array(d[drop]), pa.array(k[drop])], ["doc_id", "key"])


def _lines_to_drop(docs: DataFrame) -> DataFrame:
    """``(doc_id, key)`` of every line that a document loses."""
    lines = staged(docs.filter("doc_id is not null").mapInArrow(_keys_of_documents, "key long, doc_id long"), "lines")
    common = staged(
        lines.groupBy("key").agg(F.count("*").alias("n"), F.max("doc_id").alias("owner"))
        .filter(F.col("n") >= MIN_DOCUMENTS),
        "common-lines",
    )
    shards = common.count() // SHARD_LINES + 1
    shard = F.pmod(F.xxhash64("key"), F.lit(shards)).alias("shard")
    index = common.select("*", shard).groupBy("shard").applyInArrow(
        _index_of_shard,
        "shard long, sizes binary, bits binary, prints binary, counts binary, owners binary",
    )
    index = staged(index, "line-index").select("*", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("task"))
    sent = lines.select("*", shard, F.pmod(F.hash("doc_id"), F.lit(SPREAD)).alias("task"))
    return (
        index.unionByName(sent, allowMissingColumns=True)
        .repartition("shard", "task")
        .sortWithinPartitions("shard", "task", F.col("sizes").isNull())
        .mapInArrow(_probe, "doc_id long, key long")
    )


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        *names, lost = batch.schema.names
        texts, total, gone = [], [], []
        for text, drop in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column(lost).to_pylist()):
            lines = (text or b"").split(b"\n")
            kept = lines
            if drop:
                drop = set(drop)
                kept = [line for line in lines if line_key(line) not in drop]
            texts.append(text if kept is lines else b"\n".join(kept))
            total.append(len(lines))
            gone.append(len(lines) - len(kept))
        columns = {n: batch.column(n) for n in names}
        columns["text"] = pa.array(texts, pa.binary()).cast(pa.string())
        columns |= {"n_lines": pa.array(total, pa.int64()), "n_dropped": pa.array(gone, pa.int64())}
        yield pa.RecordBatch.from_pydict(columns)


def drop_common_lines(docs: DataFrame) -> DataFrame:
    r"""Documents without the lines of 40 or more characters that 5 or more documents hold.

    Lines are parted at ``\n`` and compared without outer blanks and with A-Z as
    a-z. The document with the largest ``doc_id`` keeps its copies. Returns all
    columns, ``text`` shortened, with ``n_lines`` (before dropping) and ``n_dropped``;
    these two replace columns of the same name. A null text stays null and counts as
    one empty line. Rows without ``doc_id`` keep all their lines and don't count as
    holders. Rows that repeat a ``doc_id`` each count, and each lose or keep their lines.
    """
    docs = docs.drop("n_lines", "n_dropped")
    lost = max(docs.columns, key=len) + "_"  # longer than every column's name, so not one of them
    drop = _lines_to_drop(docs.select("doc_id", "text")).groupBy("doc_id").agg(F.collect_set("key").alias(lost))
    schema = T.StructType([*docs.schema.fields]).add("n_lines", "long").add("n_dropped", "long")
    return docs.join(drop, "doc_id", "left").select(*docs.columns, lost).mapInArrow(_without_lines, schema)


def line_dedup_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What each row of ``documents`` loses to line dedup, with a digest of the text that stays."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return drop_common_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2(text, 256).alias("kept_sha256"))
