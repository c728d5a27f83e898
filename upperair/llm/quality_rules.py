"""Quality rules for documents, with the frequency of their lines across a host's documents.

Everything here is built from Spark's own functions, so texts never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from upperair.llm.tables import read_corpus, staged

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"
# A line is common on a host from this many different texts on, however many the host has.
COMMON_TEXTS = 20
MAX_COMMON_SHARE = 0.5


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _without(text: Column, chars: str) -> Column:
    return F.translate(text, chars, "")


def _words(text: Column) -> Column:
    """Runs of characters other than the six ASCII blanks."""
    return F.array_remove(F.split(F.translate(text, BLANKS, " " * len(BLANKS)), " "), "")


def _lines(text: Column) -> Column:
    """The text's lines that hold a word."""
    return F.filter(F.split(text, "\n"), lambda x: _without(x, BLANKS) != "")


def _repeated_words(words: Column) -> Column:
    """How many words stand in a three-word window that the text holds at least twice."""
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)),
    )

    def covered(places: Column) -> Column:
        gaps = F.transform(places, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - p, F.lit(3))))
        return F.aggregate(gaps, F.lit(0), lambda a, b: a + b)

    def count(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = lambda s: F.filter(s, lambda e, i: (e["h"] == F.get(s, i - 1)["h"]) | (e["h"] == F.get(s, i + 1)["h"]))
        places = F.sort_array(F.transform(let(pairs, again), lambda e: e["i"]))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), let(places, covered)).otherwise(0)

    return let(windows, count)


def _common_lines(docs: DataFrame) -> DataFrame:
    """Per host and text, where lines common on the host stand (``places``, from 0) and their characters (``gone``)."""
    line = F.transform(F.split("text", "\n"), lambda x, i: F.struct(
        i.alias("place"), F.xxhash64(F.lower(F.trim(x))).alias("line"), F.length(x).alias("size"), (_without(x, BLANKS) != "").alias("worded")))
    lines = staged(
        docs.select("host", "text_hash", F.explode(line).alias("l")).filter("l.worded")
        .groupBy("host", "text_hash", "l.place").agg(F.first("l.line").alias("line"), F.first("l.size").alias("size")),
        "host-lines",
    )
    holders = lines.select("host", "line", "text_hash").distinct().groupBy("host", "line").agg(F.count("*").alias("n"))
    common = holders.filter(F.col("n") >= COMMON_TEXTS).select("host", "line")
    return lines.join(common, ["host", "line"]).groupBy("host", "text_hash").agg(
        F.sum("size").alias("gone"), F.sort_array(F.collect_list("place")).alias("places"))


def _without_lines(text: Column, places: Column) -> Column:
    """The text without the lines at ``places``, put together from the stretches between them."""

    def rest(lines: Column) -> Column:
        ends = F.concat(places, F.array(F.size(lines)))
        stretch = lambda end, i: let(
            F.when(i == 0, 0).otherwise(F.get(ends, i - 1) + 1), lambda start: F.slice(lines, start + 1, end - start))
        return F.array_join(F.flatten(F.transform(ends, stretch)), "\n")

    return F.when(places.isNull(), text).otherwise(let(F.split(text, "\n"), rest))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether to keep it.

    Takes ``doc_id``, ``text`` and ``source`` (the host). ``base_failed``: fewer than 50
    words, or over half of them in repeated three-word windows. Of the others those are
    dropped of which over half the characters lie in lines common on their host: held by
    at least 20 of its different texts, on large hosts as on small ones. Exact copies count
    as one text, so copying a document doesn't condemn it. ``common_share`` is that part, and ``text`` is
    the text without these lines; if it isn't used, texts aren't shuffled. A null text has no words. Rows without a source share one host. Repeated rows are each judged.
    """
    docs = docs.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("host")
    ).withColumn("text_hash", F.xxhash64("text"))
    text = F.col("text")
    counts = let(_words(text), lambda w: F.struct(F.size(w).alias("n"), _repeated_words(w).alias("again")))
    lines = let(_lines(text), lambda x: F.size(x) - F.size(F.array_distinct(x)))
    judged = docs.select(
        "doc_id", "host", "text_hash",
        F.length(_without(text, BLANKS)).cast("long").alias("word_chars"),
        (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long").alias("n_symbols"),
        lines.cast("long").alias("n_dup_lines"), counts.alias("c"), "text",
        F.aggregate(_lines(text), F.lit(0).cast("long"), lambda n, x: n + F.length(x)).alias("line_chars"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (
        judged.join(_common_lines(docs), ["host", "text_hash"], "left")
        .select(
            "doc_id", F.col("c.n").cast("long").alias("n_words"), "word_chars", "n_symbols", "n_dup_lines",
            F.col("c.again").cast("long").alias("n_repeat_words"), F.coalesce(F.col("gone") / F.col("line_chars"), F.lit(0.0)).alias("common_share"),
            _without_lines(text, F.col("places")).alias("text"),
        )
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("common_share") <= MAX_COMMON_SHARE))
    )


def judge_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality rules over the whole ``documents`` table."""
    return judge_quality(read_corpus(spark, folder, "documents")).drop("text")
