"""Finding benchmark passages in documents by shared character q-grams.

A passage with at most ``k`` edits against a benchmark item of ``m`` characters
still shares ``m + 1 - q * (k + 1)`` q-grams with it, all of them near one diagonal
(text position minus item position). So shared q-grams are counted in overlapping
bands of diagonals, only bands that reach the bound are kept, and these are
verified by an alignment inside the band. Texts are compared as the UTF-8 bytes
of their lower-case letters and digits, so neither line breaks nor punctuation
hide a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from upperair.llm.tables import read_corpus

Q = 8
EDIT_SHARE = 0.1
# Shorter items must be copied exactly.
EXACT_BELOW = 40
# Equal q-grams of a text and the items that are looked at together.
SLICE_HITS = 2_000_000
# Benchmark text that one pass over the documents carries to every task.
BLOCK_CHARS = 8_000_000
_FILTER_BITS = 22

_LETTERS = np.arange(256) >= 128
_LETTERS[[*range(48, 58), *range(97, 123)]] = True


def plain(text: str | None) -> np.ndarray:
    """Bytes of a text's lower-case letters and digits."""
    data = np.frombuffer((text or "").lower().encode(), np.uint8)
    return data[_LETTERS[data]]


def _grams(data: np.ndarray) -> np.ndarray:
    """Every run of eight bytes as one number."""
    return np.ndarray((max(0, len(data) - Q + 1),), "<u8", np.ascontiguousarray(data), 0, (1,))


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _FILTER_BITS)


class Items:
    """Benchmark items with an index from q-grams to where they occur."""

    def __init__(self, ids: list[int], texts: list[str | None]):
        plains = [plain(t) for t in texts]
        keep = [i for i, p in enumerate(plains) if len(p) >= Q]
        self.ids, self.texts = [ids[i] for i in keep], [plains[i] for i in keep]
        self.sizes = np.array([len(t) for t in self.texts], np.int64)
        self.budgets = np.where(self.sizes < EXACT_BELOW, 0, EDIT_SHARE * self.sizes).astype(np.int64)
        grams = [_grams(t) for t in self.texts]
        all_ = np.concatenate([np.zeros(0, "<u8"), *grams])
        order = np.argsort(all_, kind="stable")
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(g)) for g in grams)])[order]
        self.grams, self.first, self.times = np.unique(all_[order], return_index=True, return_counts=True)
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[_slot(self.grams)] = True
        self.band = max(1, 2 * int(self.budgets.max(initial=0)))

    def regions(self, data: np.ndarray) -> list[tuple[int, int]]:
        """``(item, first diagonal)`` of bands with enough shared q-grams."""
        grams = _grams(data)
        at = np.flatnonzero(self.filter[_slot(grams)])
        if not len(at) or not len(self.grams):
            return []
        slot = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        same = self.grams[slot] == grams[at]
        at, slot = at[same], slot[same]
        times = self.times[slot]
        sums, cuts = np.cumsum(times), [0]
        while cuts[-1] < len(at):
            done = sums[cuts[-1] - 1] if cuts[-1] else 0
            cuts.append(max(cuts[-1] + 1, int(np.searchsorted(sums, done + SLICE_HITS, "right"))))
        found = []
        for shift in (0, self.band // 2):
            parts = [self._bands(at[a:b], slot[a:b], shift) for a, b in zip(cuts, cuts[1:])]
            if not parts:
                continue
            keys, which = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
            count = np.bincount(which, np.concatenate([n for _, n in parts]))
            items = keys >> 40
            need = np.maximum(1, self.sizes[items] + 1 - Q * (self.budgets[items] + 1))
            ok = count >= need
            found += zip(items[ok].tolist(), ((keys[ok] & ((1 << 40) - 1)) * self.band - shift - (1 << 20)).tolist())
        return found

    def _bands(self, at: np.ndarray, slot: np.ndarray, shift: int) -> tuple[np.ndarray, np.ndarray]:
        """Items' bands of diagonals that hold the q-grams at ``at``, and how many each holds."""
        times = self.times[slot]
        hit = np.repeat(self.first[slot] - np.cumsum(times) + times, times) + np.arange(times.sum())
        diagonal = np.repeat(at, times) - self.place[hit] + (1 << 20)
        return np.unique(self.item[hit] << 40 | (diagonal + shift) // self.band, return_counts=True)

    def align(self, data: np.ndarray, item: int, diagonal: int) -> tuple[int, int]:
        """Fewest edits that turn the item into a part of ``data`` inside the band, and where the part ends."""
        text, budget = self.texts[item], int(self.budgets[item])
        width = self.band + 2 * budget + 1
        start = diagonal - budget
        steps = np.arange(width)
        padded = np.zeros(len(text) + width, np.uint8)
        a, b = max(0, start), min(len(data), start + len(padded))
        if b > a:
            padded[a - start : b - start] = data[a:b]
        row = np.zeros(width, np.int64)
        for i, byte in enumerate(text):
            now = row + (padded[i : i + width] != byte)
            now[:-1] = np.minimum(now[:-1], row[1:] + 1)
            row = np.minimum.accumulate(now - steps) + steps
        best = int(row.argmin())
        return int(row[best]), start + len(text) + best


def _blocks(benchmark: DataFrame) -> Iterator[Items]:
    ids, texts, size = [], [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        if size > BLOCK_CHARS:
            yield Items(ids, texts)
            ids, texts, size = [], [], 0
        ids.append(row["item_id"])
        texts.append(row["text"])
        size += len(row["text"] or "")
    yield Items(ids, texts)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents: ``doc_id``, ``item_id``, ``edits`` and ``share``.

    An item is found where a passage of the text differs from it by at most a tenth of
    the item's letters and digits; ``edits`` counts the differences of the best such
    passage and ``share`` is their part of the item. Items of fewer than 40 letters and
    digits are found where they are copied exactly; those of fewer than 8 are left out, as are
    null and empty ones. A null
    or empty text holds nothing. Repeated rows each give their own results. A large
    benchmark is taken in blocks of bounded size, each in its own pass.
    """
    out = None
    for items in _blocks(benchmark):
        def search(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                    data, best = plain(text.as_py()), {}
                    for item, diagonal in items.regions(data):
                        if best.get(item) == 0:
                            continue
                        edits, _ = items.align(data, item, diagonal)
                        if edits <= items.budgets[item]:
                            best[item] = min(edits, best.get(item, edits))
                    rows += [(doc, items.ids[i], e, e / items.sizes[i]) for i, e in best.items()]
                columns = list(zip(*rows)) or [()] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.float64()))],
                    ["doc_id", "item_id", "edits", "share"],
                )

        found = docs.select("doc_id", "text").mapInArrow(search, "doc_id long, item_id long, edits long, share double")
        out = found if out is None else out.unionByName(found)
    return out


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of the ``benchmark`` table in the whole ``documents`` table."""
    return benchmark_passages(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))
