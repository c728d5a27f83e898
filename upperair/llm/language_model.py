"""Scoring texts with a hierarchical Pitman-Yor language model learnt from the corpus.

Every context (the word before, hashed to one of ``CONTEXTS``) is a restaurant
whose customers are the words that follow it. All of them share one parent
restaurant: whoever opens a table in a context sends a customer to the parent,
whose own base is uniform over the vocabulary and one unseen word. Seatings are
sampled by Gibbs sweeps in which a word's customers leave a restaurant and are
seated again one after another, given everyone else. A text's probability comes
from the predictive probabilities averaged over several sweeps.

Words are dealt to parts by their hash, so a part holds all restaurants' tables
of its words and the parent's customers for them. Parts only share each context's
totals, ``CONTEXTS`` numbers, between sweeps. Tokens travel as packed arrays:
once, summed by word and context, to be counted, and once to be scored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from upperair.llm.tables import read_corpus, staged
from upperair.llm.words import chunks, word_hashes

CONTEXTS = 1 << 14
PART_BYTES = 16_000_000
FLUSH_TOKENS = 3_000_000
BURN_IN, SAMPLES = 2, 3
STRENGTH = 1.0
START = np.uint64(0x5851F42D4C957F2D)
END = np.uint64(0x14057B7EF767814F)


@dataclass(frozen=True)
class Totals:
    """What all parts share: per context its customers and tables, and counts over all words."""

    customers: np.ndarray
    tables: np.ndarray
    vocabulary: int
    pairs_once: int
    pairs_twice: int

    @property
    def tokens(self) -> int:
        return int(self.customers.sum())

    @property
    def discount(self) -> float:
        """Discount of a Pitman-Yor process by how many pairs occur once and twice."""
        return float(np.clip(self.pairs_once / max(1, self.pairs_once + 2 * self.pairs_twice), 0.1, 0.95))


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Word hash, context and document index of all tokens, for as many documents as fit in memory.

    Ends with the documents' ids, whether each is learnt from, and their token counts.
    """
    words, contexts, sizes, ids, learnt, held = [], [], [], [], [], 0
    for batch in batches:
        texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
        all_ids, all_learnt = batch.column("doc_id").to_pylist(), batch.column("learnt").to_pylist()
        for first, last in chunks(texts):
            found, at = word_hashes(texts[first:last])
            n = len(found) + last - first
            word, before = np.full(n, END), np.full(n, START)
            ends = at[1:] + np.arange(last - first)
            inner = np.ones(n, bool)
            inner[ends] = False
            word[inner] = found
            before[1:] = word[:-1]
            before[np.r_[0, ends[:-1] + 1]] = START
            words.append(word)
            contexts.append((before >> np.uint64(20)).astype(np.uint16) & np.uint16(CONTEXTS - 1))
            sizes.append(np.diff(at) + 1)
            ids += all_ids[first:last]
            learnt += all_learnt[first:last]
            held += n
            if held >= FLUSH_TOKENS or len(ids) > 60_000:
                yield _joined(words, contexts, sizes, ids, learnt)
                words, contexts, sizes, ids, learnt, held = [], [], [], [], [], 0
    if ids:
        yield _joined(words, contexts, sizes, ids, learnt)


def _joined(words, contexts, sizes, ids, learnt) -> tuple:
    sizes = np.concatenate(sizes)
    return np.concatenate(words), np.concatenate(contexts), np.repeat(np.arange(len(sizes)), sizes), ids, np.array(learnt, bool), sizes


def _cuts(words: np.ndarray, parts: int) -> np.ndarray:
    """Where each part begins in sorted word hashes; parts are equal ranges of hashes."""
    borders = [min(i * (1 << 64) // parts, (1 << 64) - 1) for i in range(parts)]
    return np.r_[np.searchsorted(words, np.array(borders, np.uint64)), len(words)]


def _counted(parts: int) -> Callable:
    """Per part, the distinct words, and for their contexts how often each was seen, in texts learnt from."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, contexts, doc, _, learnt, _ in _tokens(batches):
            own = learnt[doc]
            yield from _packed(*_summed(words[own], contexts[own], None), parts)

    return count


def _summed(words: np.ndarray, contexts: np.ndarray, times: np.ndarray | None) -> tuple:
    """Distinct words, and the distinct pairs of word and context as ``word index * CONTEXTS + context`` with counts."""
    distinct, at = np.unique(words, return_inverse=True)
    pairs = at.astype(np.int64) * CONTEXTS + contexts
    if times is None:
        pairs, counts = np.unique(pairs, return_counts=True)
        return distinct, pairs, counts
    pairs, at = np.unique(pairs, return_inverse=True)
    return distinct, pairs, np.bincount(at, times).astype(np.int64)


def _packed(words: np.ndarray, pairs: np.ndarray, counts: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    cuts = _cuts(words, parts)
    ends = np.searchsorted(pairs, cuts * CONTEXTS)
    runs = np.bincount(pairs // CONTEXTS, minlength=len(words)).astype("<u2")
    for part in np.flatnonzero(np.diff(cuts)):
        a, b, i, j = cuts[part], cuts[part + 1], ends[part], ends[part + 1]
        yield pa.RecordBatch.from_arrays(
            [pa.array([int(part)], pa.int64()), *(pa.array([x.tobytes()]) for x in (
                words[a:b], runs[a:b], (pairs[i:j] % CONTEXTS).astype("<u2"), counts[i:j].astype("<u4")))],
            ["part", "words", "runs", "contexts", "counts"],
        )


PACKED = "part long, words binary, runs binary, contexts binary, counts binary"


def _unpacked(batch: pa.RecordBatch, row: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words, runs, contexts, counts = (
        np.frombuffer(batch.column(c)[row].as_py(), k)
        for c, k in (("words", "<u8"), ("runs", "<u2"), ("contexts", "<u2"), ("counts", "<u4"))
    )
    return words, np.repeat(np.arange(len(words)), runs) * CONTEXTS + contexts, counts.astype(np.int64)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each part, from rows sorted by part; sums are formed as soon as enough rows have come."""
    part, held, size = None, [], 0

    def sum_up() -> tuple:
        words = [np.repeat(w, np.bincount(p // CONTEXTS, minlength=len(w))) for w, p, _ in held]
        return _summed(np.concatenate(words), np.concatenate([p % CONTEXTS for _, p, _ in held]), np.concatenate([c for *_, c in held]))

    def row() -> pa.RecordBatch:
        words, pairs, counts = sum_up()
        runs = np.bincount(pairs // CONTEXTS, minlength=len(words)).astype("<u2")
        return pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int64()), *(pa.array([x.tobytes()]) for x in (
                words, runs, (pairs % CONTEXTS).astype("<u2"), counts.astype("<u4")))],
            ["part", "words", "runs", "contexts", "counts"],
        )

    for batch in batches:
        for i, now in enumerate(batch.column("part").to_pylist()):
            if now != part and held:
                yield row()
                held, size = [], 0
            part = now
            held.append(_unpacked(batch, i))
            size += len(held[-1][1])
            if len(held) > 1 and size > 4 * len(held[0][1]) + FLUSH_TOKENS:
                held = [sum_up()]
                size = len(held[0][1])
    if held:
        yield row()


def seat(counts: np.ndarray, fresh: np.ndarray, discount: float, draw: np.random.Generator) -> np.ndarray:
    """Tables taken by ``counts`` customers each, seated one after another.

    The next customer opens a table with weight ``fresh`` and sits down at one of the
    ``t`` tables with weight ``n - discount * t`` after ``n`` customers. Late customers of
    a large group, whose chances hardly change, are seated an eighth of the group at a time.
    """
    tables = np.minimum(counts, 1)
    open_ = np.flatnonzero(counts > 1)
    n, t = np.ones(len(open_), np.int64), np.ones(len(open_), np.int64)
    goal, weight = counts[open_], fresh[open_]
    while len(open_):
        step = np.minimum(np.maximum(1, n // 8), goal - n)
        t += draw.binomial(step, np.clip(weight / (weight + n - discount * t), 0, 1))
        n += step
        done = n >= goal
        if done.any():
            tables[open_[done]] = t[done]
            open_, n, t, goal, weight = (x[~done] for x in (open_, n, t, goal, weight))
    return tables


def sweeps(pairs: np.ndarray, counts: np.ndarray, n_words: int, totals: Totals, seed: int) -> Iterator[tuple]:
    """Gibbs sweeps over one part: after each, the tables of every pair and the parent's customers less discounts of every word."""
    draw, word, context = np.random.default_rng(seed), pairs // CONTEXTS, pairs % CONTEXTS
    d, share = totals.discount, STRENGTH + totals.discount * totals.tables
    base = (STRENGTH + d * totals.vocabulary) / (totals.vocabulary + 1)
    tables, rest = np.ones(len(pairs), np.int64), None
    while True:
        if rest is not None:
            parent = (rest + base) / (STRENGTH + totals.tables.sum())
            tables = seat(counts, share[context] * parent[word], d, draw)
        # Each table is a customer of the parent, which seats them over the uniform base.
        customers = np.bincount(word, tables, n_words).astype(np.int64)
        rest = customers - d * seat(customers, np.full(n_words, base), d, draw)
        yield tables, rest


def _totals(pairs: DataFrame, before: Totals | None) -> Totals:
    """Sum what the parts hold: the plain counts at first, then the tables after a few sweeps."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        customers, tables = np.zeros(CONTEXTS + 2, np.int64), np.zeros(CONTEXTS + 2, np.int64)
        for batch in batches:
            for i, part in enumerate(batch.column("part").to_pylist()):
                words, found, counts = _unpacked(batch, i)
                seated = np.ones(len(found), np.int64)
                if before:
                    for _, (seated, _) in zip(range(BURN_IN), sweeps(found, counts, len(words), before, part)):
                        pass
                customers[:CONTEXTS] += np.bincount(found % CONTEXTS, counts, CONTEXTS).astype(np.int64)
                tables[:CONTEXTS] += np.bincount(found % CONTEXTS, seated, CONTEXTS).astype(np.int64)
                customers[CONTEXTS:] += [len(words), np.sum(counts == 1)]
                tables[CONTEXTS:] += [0, np.sum(counts == 2)]
        some = np.flatnonzero(customers + tables)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(customers[some]), pa.array(tables[some])], ["i", "c", "t"])

    rows = pairs.mapInArrow(add, "i long, c long, t long").groupBy("i").agg(F.sum("c").alias("c"), F.sum("t").alias("t")).collect()
    customers, tables = np.zeros(CONTEXTS + 2, np.int64), np.zeros(CONTEXTS + 2, np.int64)
    for i, c, t in rows:
        customers[i], tables[i] = c, t
    return Totals(customers[:CONTEXTS], tables[:CONTEXTS], int(customers[CONTEXTS]), int(customers[-1]), int(tables[-1]))


def _model(totals: Totals) -> Callable:
    """Per part, averages over sweeps: each pair's customers less discounts, and the parent's of each word."""

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, part in enumerate(batch.column("part").to_pylist()):
                words, pairs, counts = _unpacked(batch, i)
                tables, rest = np.zeros(len(pairs)), np.zeros(len(words))
                for k, (t, r) in zip(range(BURN_IN + SAMPLES), sweeps(pairs, counts, len(words), totals, part + 1)):
                    if k >= BURN_IN:
                        tables += t / SAMPLES
                        rest += r / SAMPLES
                own = (counts - totals.discount * tables).astype("<f4")
                seen = np.bincount(pairs // CONTEXTS, counts, len(words)).astype("<i8")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part], pa.int64()), *(batch.column(c).slice(i, 1) for c in ("words", "runs", "contexts")),
                     *(pa.array([x.tobytes()]) for x in (own, rest, seen))],
                    ["part", "words", "runs", "contexts", "own", "rest", "seen"],
                )

    return average


@dataclass(frozen=True)
class Shares:
    """What the averaged model leaves to less specific restaurants, so that its probabilities sum to one."""

    context: np.ndarray
    parent: float
    base: float


def _shares(model: DataFrame, totals: Totals) -> Shares:
    """From the discounts that the averaged seating has taken off each context's and the parent's customers."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.zeros(CONTEXTS + 1)
        for batch in batches:
            for contexts, own, rest in zip(*(batch.column(c).to_pylist() for c in ("contexts", "own", "rest"))):
                kept[:CONTEXTS] += np.bincount(np.frombuffer(contexts, "<u2"), np.frombuffer(own, "<f4"), CONTEXTS)
                kept[CONTEXTS] += np.frombuffer(rest).sum()
        some = np.flatnonzero(kept)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(kept[some])], ["i", "kept"])

    kept = np.zeros(CONTEXTS + 1)
    for i, x in model.select("contexts", "own", "rest").mapInArrow(add, "i long, kept double").groupBy("i").agg(F.sum("kept")).collect():
        kept[i] = x
    taken = totals.customers - kept[:CONTEXTS]
    customers = taken.sum() / totals.discount
    return Shares(STRENGTH + taken, STRENGTH + customers, (STRENGTH + customers - kept[CONTEXTS]) / (totals.vocabulary + 1))


def _sent(parts: int) -> Callable:
    """Tokens of all texts, packed by part: distinct words, how many tokens each has, and their contexts and documents."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for turn, (words, contexts, doc, ids, learnt, sizes) in enumerate(_tokens(batches)):
            order = np.argsort(words, kind="stable")
            words, contexts, doc = words[order], contexts[order], doc[order].astype("<u4")
            group = TaskContext.get().partitionId() << 24 | turn
            cuts = _cuts(words, parts)
            for k, part in enumerate(np.flatnonzero(np.diff(cuts))):
                a, b = cuts[part], cuts[part + 1]
                distinct, runs = np.unique(words[a:b], return_counts=True)
                rows = [x.tobytes() for x in (distinct, runs.astype("<u4"), contexts[a:b], doc[a:b])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(part)], pa.int64()), pa.array([group], pa.int64()), pa.array([len(ids)], pa.int64()),
                     *(pa.array([x]) for x in rows), pa.array([None if k else ids], pa.list_(pa.int64())),
                     pa.array([None if k else sizes], pa.list_(pa.int64())), pa.array([None if k else ~learnt], pa.list_(pa.bool_()))],
                    ["part", "group", "n", "w", "r", "c", "d", "ids", "sizes", "held_out"],
                )

    return send


SENT = "part long, group long, n long, w binary, r binary, c binary, d binary, ids array<long>, sizes array<long>, held_out array<boolean>"
SUMS = "group long, n long, sums binary, ids array<long>, sizes array<long>, held_out array<boolean>"


def _scored(totals: Totals, shares: Shares) -> Callable:
    """Per group of documents and part, each document's sums over the part's words.

    In the sorted rows a part's model stands before the tokens sent to it.
    """
    whole = STRENGTH + totals.customers
    base = np.log10(totals.tokens + totals.vocabulary + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, model = None, None
        for batch in batches:
            for i, part in enumerate(batch.column("part").to_pylist()):
                if batch.column("own")[i].is_valid:
                    read = lambda c, k: np.frombuffer(batch.column(c)[i].as_py(), k)
                    words, runs = read("words", "<u8"), read("runs", "<u2")
                    pairs = np.repeat(np.arange(len(words)), runs) * CONTEXTS + read("contexts", "<u2")
                    held, model = part, (words, pairs, read("own", "<f4"), read("rest", "<f8"), read("seen", "<i8"))
                    continue
                w, r, c, d = (np.frombuffer(batch.column(x)[i].as_py(), k) for x, k in (("w", "<u8"), ("r", "<u4"), ("c", "<u2"), ("d", "<u4")))
                n = batch.column("n")[i].as_py()
                rest, seen, own = np.zeros(len(w)), np.zeros(len(w), np.int64), np.zeros(len(c))
                if held == part:
                    words, pairs, kept, rests, times = model
                    at = np.minimum(np.searchsorted(words, w), len(words) - 1)
                    known = words[at] == w
                    rest[known], seen[known] = rests[at[known]], times[at[known]]
                    wanted = np.repeat(np.where(known, at, -1), r) * CONTEXTS + c
                    place = np.minimum(np.searchsorted(pairs, wanted), len(pairs) - 1)
                    own = np.where(pairs[place] == wanted, kept[place], 0.0)
                parent = (rest + shares.base) / shares.parent
                p = (own + shares.context[c] * np.repeat(parent, r)) / whole[c]
                known = np.repeat(seen > 0, r)
                plain = np.repeat(np.log10(seen + 1) - base, r)
                sums = np.stack([np.bincount(d, x, n) for x in (np.log10(p), plain, known)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("group").slice(i, 1), pa.array([n], pa.int64()), pa.array([sums.tobytes()]),
                     *(batch.column(x).slice(i, 1) for x in ("ids", "sizes", "held_out"))],
                    ["group", "n", "sums", "ids", "sizes", "held_out"],
                )

    return score


def _by_document(tokens: int) -> Callable:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add up the parts' sums, from rows sorted by group of documents."""
        group, sums, docs = None, None, None

        def rows() -> pa.RecordBatch:
            n = len(docs[0])
            return pa.RecordBatch.from_arrays(
                [docs[0], docs[2], docs[1], pa.array(np.rint(sums[2]).astype(np.int64)), pa.array(np.full(n, tokens)),
                 pa.array(sums[1]), pa.array(sums[0])],
                ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

        for batch in batches:
            for i, now in enumerate(batch.column("group").to_pylist()):
                if now != group:
                    if group is not None:
                        yield rows()
                    group, sums = now, np.zeros((3, batch.column("n")[i].as_py()))
                sums += np.frombuffer(batch.column("sums")[i].as_py()).reshape(3, -1)
                if batch.column("ids")[i].is_valid:
                    docs = [batch.column(c)[i].values for c in ("ids", "sizes", "held_out")]
        if group is not None:
            yield rows()

    return add


def score_texts(docs: DataFrame, learnt: Column) -> DataFrame:
    """Log10 probability of every text under a model learnt from the rows where ``learnt`` is true.

    Takes ``doc_id`` and ``text``. Tokens are the words in lower case (A-Z) and one end, so a
    null or empty text is an end alone. Returns for every row ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in learning), ``train_tokens`` (all tokens
    learnt from), ``base_score`` (under add-one smoothed word frequencies) and ``score``.
    Where nothing is learnt from, all words are equally likely. Repeated rows count and
    are scored each.
    """
    docs = docs.select("doc_id", "text", F.coalesce(learnt, F.lit(True)).alias("learnt"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1
    pairs = staged(
        docs.mapInArrow(_counted(parts), PACKED).repartition(parts, "part").sortWithinPartitions("part").mapInArrow(_merge, PACKED),
        "word-pairs",
    )
    totals = _totals(pairs, _totals(pairs, None))
    model = staged(
        pairs.mapInArrow(_model(totals), "part long, words binary, runs binary, contexts binary, own binary, rest binary, seen binary"),
        "language-model",
    )
    return (
        model.unionByName(docs.mapInArrow(_sent(parts), SENT), allowMissingColumns=True)
        .repartition(parts, "part").sortWithinPartitions("part", F.col("own").isNull())
        .mapInArrow(_scored(totals, _shares(model, totals)), SUMS)
        .repartition(parts, "group").sortWithinPartitions("group")
        .mapInArrow(_by_document(totals.tokens), "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    )


def score_document_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the whole ``documents`` table; a seventh, by a checksum of the id, is held out from learning."""
    docs = read_corpus(spark, folder, "documents")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2)
