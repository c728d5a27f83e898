"""Packing tokenised documents into training sequences of fixed length.

Only the histogram of piece lengths reaches the driver. Patterns of one to three
length classes that fill a sequence are enumerated, how often to use each is
fitted to the histogram by non-negative least squares and rounded down, and what
the patterns leave over is packed best fit, largest first, into the gaps and into
new sequences. The outcome is a table of runs ("pieces 120 to 155 of length 803 go
to sequences 7000 to 7035 at offset 2100"), whose size depends on the sequence
length alone, and by which all pieces find their places in parallel.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from upperair.llm.tables import read_corpus, staged
from upperair.llm.words import chunks

SEQUENCE_TOKENS = 4096
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
LENGTH_CLASSES = 64
CACHED_WORDS = 1_000_000

# The characters by which byte-level vocabularies write bytes: printable ones as themselves, the others from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_CHARS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}

_MARK, _ALPHANUMERIC = np.zeros((2, 256), bool)
_MARK[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) != "'"]] = True
# First bytes of the letters U+00C0 to U+017F; signs among these end in 0x97 or 0xB7.
_LATIN = np.isin(np.arange(256), [0xC3, 0xC4, 0xC5])
_ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True


def _parted(texts: list[bytes]) -> list[bytes]:
    """The texts with marks set apart from the word before and A-Z in lower case, so that they have fewer distinct words.

    Apostrophes stay, as they can open an ending. With combining accents about, case stays,
    as it can decide whether a letter and its accent become one.
    """
    data = b" ".join([b" ", *texts, b""])
    raw = np.frombuffer(data, np.uint8)
    before = _ALPHANUMERIC[raw[1:-2]] | (_LATIN[raw[:-3]] & (raw[1:-2] | 0x20 != 0xB7))
    at = np.flatnonzero(_MARK[raw[2:-1]] & before) + 2
    borders = np.cumsum([2, *(len(t) + 1 for t in texts)])
    borders += np.searchsorted(at, borders)
    data = np.insert(raw, at, 32).tobytes() if len(at) else data
    if b"\xcc" not in data and b"\xcd" not in data:
        data = data.lower()
    return [data[a:b] for a, b in zip(borders.tolist(), borders[1:].tolist())]


class WordTokenizer(dict):
    """Token ids of texts as little-endian 32-bit bytes, each distinct word encoded once and remembered.

    Serves byte-level tokenizers that drop white space, ignore case and part words from marks.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.width = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.merge = self.tokenizer.model.tokenize
        if self._in_full("Ab été. Ef") != self[b"ab"] + self["été".encode()] + self[b"."] + self[b"ef"]:
            raise ValueError(f"{path} doesn't tokenise words one by one")

    def _in_full(self, text: str) -> bytes:
        return b"".join([self.width[i] for i in self.tokenizer.encode(text, add_special_tokens=False).ids])

    def __missing__(self, word: bytes) -> bytes:
        """Encode a new word: one of letters alone by the vocabulary's merges directly, others in full."""
        if word.isalpha() and word.islower():
            letters = word.decode("ascii")
        else:
            text = word.decode()
            letters = word.decode("latin-1").translate(_BYTE_CHARS)
            if not text.isalpha() or text != text.lower() or not is_normalized("NFC", text):
                letters = ""
        self[word] = ids = b"".join([self.width[t.id] for t in self.merge(letters)]) if letters else self._in_full(text)
        return ids

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text."""
        if len(self) > CACHED_WORDS:
            self.clear()
        return [b"".join(map(self.__getitem__, text.split())) for text in _parted(texts)]


_TOKENIZERS: dict[str, WordTokenizer] = {}


def tokenised(docs: DataFrame, tokenizer: str, limit: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pieces of at most ``limit`` tokens: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit ids; every document ends with
    ``end_id``, so a null or empty text is that id alone. ``tokenizer`` is a file that
    every executor can open.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if tokenizer not in _TOKENIZERS:
            _TOKENIZERS[tokenizer] = WordTokenizer(tokenizer)
        encode, end, width = _TOKENIZERS[tokenizer].encode, np.uint32(end_id).tobytes(), 4 * limit
        for batch in batches:
            texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            docs_ = batch.column("doc_id").to_pylist()
            for first, last in chunks(texts):
                rows = []
                for doc, ids in zip(docs_[first:last], encode(texts[first:last])):
                    ids += end
                    rows += [(doc, i // width, i // 4, min(width, len(ids) - i) // 4, ids[i : i + width])
                             for i in range(0, len(ids), width)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                    ["doc_id", "piece", "start", "length", "ids"],
                )
        pa.default_memory_pool().release_unused()  # workers are reused, and their memory counts while they wait

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def fit_patterns(counts: np.ndarray, limit: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of up to three length classes that fill a sequence, with their rounded repeat counts.

    Class ``k`` holds lengths above ``(k - 1) * limit / LENGTH_CLASSES`` and up to
    ``k * limit / LENGTH_CLASSES``; ``counts[k]`` is its number of pieces.
    """
    n = len(counts) - 1
    patterns = [(a, n - a) for a in range(n // 2, n) if n - a > 0] + [
        (a, b, n - a - b) for a in range(1, n) for b in range(1, a + 1) if 1 <= n - a - b <= b
    ]
    matrix = np.zeros((n + 1, len(patterns)))
    for j, pattern in enumerate(patterns):
        for k in pattern:
            matrix[k, j] += 1
    times = non_negative_least_squares(matrix, counts.astype(float))
    return [(p, int(t)) for p, t in zip(patterns, times) if t >= 1]


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The ``x >= 0`` with the least ``|matrix @ x - target|``, by the active-set method."""
    x, used = np.zeros(matrix.shape[1]), np.zeros(matrix.shape[1], bool)
    for _ in range(3 * matrix.shape[0]):
        slope = matrix.T @ (target - matrix @ x)
        slope[used] = -np.inf
        if slope.max() <= 1e-9 * max(1.0, np.abs(target).max()):
            break
        used[slope.argmax()] = True
        while True:
            trial = np.zeros_like(x)
            trial[used] = np.linalg.lstsq(matrix[:, used], target, rcond=None)[0]
            low = used & (trial <= 0)
            if not low.any():
                break
            step = np.min(x[low] / np.maximum(x[low] - trial[low], 1e-300))
            x += step * (trial - x)
            used &= x > 1e-9
            x[~used] = 0
        x = trial
    return x


def pack_lengths(histogram: dict[int, int], limit: int) -> np.ndarray:
    """Where the pieces of each length go, as rows ``(length, first, count, sequence, offset)``.

    Pieces ``first`` to ``first + count - 1`` of that length (counted from 0) go to as
    many neighbouring sequences from ``sequence`` on, all at the same offset.
    """
    width = -(-limit // LENGTH_CLASSES)
    left, taken, runs = dict(histogram), defaultdict(int), []
    sequences = 0
    free: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: runs of sequences (first, count)

    def put(length: int, count: int, sequence: int, offset: int) -> None:
        runs.append((length, taken[length], count, sequence, offset))
        taken[length] += count
        left[length] -= count

    by_class: dict[int, list[int]] = defaultdict(list)
    for length in sorted(left):
        by_class[-(-length // width)].append(length)
    counts = np.array([sum(left[x] for x in by_class[k]) for k in range(-(-limit // width) + 1)])
    for pattern, times in fit_patterns(counts, limit):
        times = min([times, *(sum(left[x] for x in by_class[k]) // pattern.count(k) for k in set(pattern))])
        if times < 1:
            continue
        open_ = [(sequences, times, 0)]
        sequences += times
        for turn, k in enumerate(pattern):  # long and short ones of the classes meet
            lengths, then = iter(by_class[k][:: -1 if turn % 2 else 1]), []
            length = next(lengths)
            for sequence, count, offset in open_:
                while count:
                    while not left[length]:
                        length = next(lengths)
                    n = min(count, left[length])
                    put(length, n, sequence, offset)
                    then.append((sequence, n, offset + length))
                    sequence, count = sequence + n, count - n
            open_ = then
        for sequence, count, offset in open_:
            free[limit - offset].append((sequence, count))

    gaps = sorted(free)
    for length in sorted(left, reverse=True):
        while left[length]:
            at = int(np.searchsorted(gaps, length))
            if at == len(gaps):
                per = limit // length
                n = max(1, left[length] // per)
                free[limit].append((sequences, n))
                sequences += n
                gaps.append(limit)
                continue
            gap = gaps[at]
            sequence, count = free[gap].pop()
            n = min(count, left[length])
            if count > n:
                free[gap].append((sequence + n, count - n))
            if not free[gap]:
                del free[gap], gaps[at]
            put(length, n, sequence, limit - gap)
            if gap > length:
                if gap - length not in free:
                    gaps.insert(int(np.searchsorted(gaps, gap - length)), gap - length)
                free[gap - length].append((sequence, n))
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give each piece, of ``length`` 1 to ``limit``, a ``sequence_id`` and its ``offset`` there.

    Sequences are filled without gaps from offset 0. Other columns stay; those named
    ``sequence_id`` or ``offset`` are replaced. An empty table stays empty.
    """
    pieces = pieces.drop("sequence_id", "offset")
    names = pieces.columns

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Number the pieces of each length that this task reads."""
        seen, task = np.zeros(limit + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            lengths = np.asarray(batch.column("length"))
            order = np.argsort(lengths, kind="stable")
            ranked = lengths[order]
            nth = np.empty(len(lengths), np.int64)
            nth[order] = np.arange(len(lengths)) - np.searchsorted(ranked, ranked)
            nth += seen[lengths]
            seen += np.bincount(lengths, minlength=limit + 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(lengths), task)), pa.array(nth)], [*names, "_task", "_nth"]
            )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    rows = staged(pieces.mapInArrow(numbered, f"{schema}, _task long, _nth long"), "pieces")
    sizes = staged(rows.groupBy("_task", "length").agg(F.count("*").alias("n")), "piece-counts")
    before = F.sum("n").over(Window.partitionBy("length").orderBy("_task")) - F.col("n")
    firsts = sizes.select("_task", "length", before.alias("_first"))
    histogram = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = pack_lengths(histogram, limit)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        big = np.int64(1) << 40
        starts = runs[:, 0] * big + runs[:, 1]
        for batch in batches:
            nth = np.asarray(batch.column("_first")) + np.asarray(batch.column("_nth"))
            run = np.searchsorted(starts, np.asarray(batch.column("length")) * big + nth, "right") - 1
            sequence = runs[run, 3] + nth - runs[run, 1]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(sequence), pa.array(runs[run, 4])],
                [*names, "sequence_id", "offset"],
            )

    # The first numbers grow with the tasks, so they are shuffled to the pieces and never broadcast.
    return rows.join(firsts.hint("merge"), ["_task", "length"]).mapInArrow(place, f"{schema}, sequence_id long, offset long")


def packed_documents(docs: DataFrame, tokenizer: str, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Places of all documents' pieces in sequences, with a checksum of each piece's ids."""
    pieces = tokenised(docs, tokenizer, limit).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    # Staged first, so that tokenising and numbering don't keep two Python workers at once for every core.
    return pack(staged(pieces, "document-pieces"), limit)


def packed_tokens(docs: DataFrame, tokenizer: str, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Like :func:`packed_documents`, with each piece's ``ids`` in place of their checksum.

    A sequence is the ``ids`` of its pieces in order of ``offset``. The ids are shuffled once,
    to the places that were found from the pieces' lengths.
    """
    pieces = staged(tokenised(docs, tokenizer, limit).withColumn("row", F.monotonically_increasing_id()), "document-pieces")
    return pieces.join(pack(pieces.select("row", "length"), limit).drop("length"), "row").drop("row")


def pack_document_table(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Pack the whole ``documents`` table; the tokenizer file defaults to one in ``TOKENIZER_DIR``."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return packed_documents(read_corpus(spark, folder, "documents"), tokenizer)
