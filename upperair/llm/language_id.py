"""Language identification that weighs a text against what its page and host say.

Bayes' rule combines four kinds of evidence: the likelihood of the text's byte
three-grams under each language, the language declared in the markup, the one
named in the address (a country ending or a path like ``/de/``), and how often the
host was seen in each language. Host priors are shrunk towards those of the
host's domain, and these towards all pages, so a rare host leans on its parents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from upperair.llm.page_text import main_text
from upperair.llm.tables import put_back, read_corpus, set_aside, staged
from upperair.llm.url_rules import host_and_path

SLOTS = 1 << 13
# Three-grams of one text are far from independent; their evidence counts this much, and at most so many of them.
GRAM_WEIGHT, MAX_GRAMS = 0.5, 200
DECLARED_TRUST, ADDRESS_TRUST = 0.9, 0.8
SHRINK = 10.0


def gram_counts(text: bytes) -> np.ndarray:
    """How often each slot of hashed three-grams occurs in a lower-case text."""
    data = np.frombuffer(b" " + text.lower() + b" ", np.uint8).astype(np.uint32)
    grams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    return np.bincount((grams * np.uint32(2654435761)) >> np.uint32(19), minlength=SLOTS)


@dataclass(frozen=True)
class TextModel:
    """Log-probabilities of three-gram slots, a row for each language."""

    languages: list[str]
    logs: np.ndarray

    def evidence(self, text: bytes) -> np.ndarray:
        """Weighted log-likelihood of ``text`` in every language."""
        counts = gram_counts(text)
        n = counts.sum() if text.strip() else 0
        return self.logs @ counts * (GRAM_WEIGHT * min(1.0, MAX_GRAMS / n)) if n else np.zeros(len(self.languages))


def learn_text_model(docs: DataFrame) -> TextModel:
    """Count three-grams per language over all rows that have a ``text`` and a ``lang``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
                sums[lang] = sums.get(lang, 0) + gram_counts(text)
        for lang, counts in sums.items():
            slots = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(slots)), pa.array(slots), pa.array(counts[slots])], ["lang", "slot", "n"])

    rows = (
        docs.filter("text is not null and lang is not null").select("lang", "text")
        .mapInArrow(count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = sorted(rows["lang"].unique())
    counts = np.ones((len(languages), SLOTS))
    np.add.at(counts, (np.searchsorted(languages, rows["lang"]), rows["slot"].to_numpy(int)), rows["n"])
    return TextModel(languages, np.log(counts / counts.sum(1, keepdims=True)))


def address_language(url: Column, languages: list[str]) -> Column:
    """Language named by the first place of a URL's path, or else by the ending of its host."""
    host, path = host_and_path(url)
    named = [F.lower(F.regexp_extract(path, "^/([A-Za-z]{2})(?:[-_][A-Za-z]{2})?(?:/|$)", 1)), F.regexp_extract(host, r"\.([a-z]{2})$", 1)]
    return F.coalesce(*(F.when(n.isin(*languages), n) for n in named), F.lit(None).cast("string"))


def declared_language(page: Column) -> Column:
    """Two-letter language of a page's ``html`` tag, or null."""
    found = F.lower(F.regexp_extract(page, r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2})", 1))
    return F.when(found != "", found)


def identify(rows: DataFrame, model: TextModel) -> DataFrame:
    """The likeliest language of each row, ``language``, with its probability, ``confidence``.

    Takes ``text``, ``declared``, ``address`` and ``host``, any of which may be null and then
    tells nothing; a row without any evidence gets the commonest language. Other columns
    stay; those named like a result are replaced. Ties go to the first language in
    alphabetical order. Repeated rows are each identified.
    """
    columns = rows.drop("text", "language", "confidence").columns
    rows = rows.select(*set_aside(columns), "text", "declared", "address", "host")
    n, codes = len(model.languages), model.languages
    weighed = ("text", "declared", "address")
    schema = T.StructType([f for f in rows.schema if f.name not in weighed]).add("text_says", T.ArrayType(T.DoubleType()))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logs = np.array([model.evidence(t or b"") for t in batch.column("text").cast(pa.binary()).to_pylist()]).reshape(-1, n)
            for name, trust in (("declared", DECLARED_TRUST), ("address", ADDRESS_TRUST)):
                for i, said in enumerate(batch.column(name).to_pylist()):
                    if said in codes:
                        logs[i] += np.log((1 - trust) / n)
                        logs[i, codes.index(said)] += np.log(trust + (1 - trust) / n) - np.log((1 - trust) / n)
            names = [c for c in batch.schema.names if c not in weighed]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(list(logs), pa.list_(pa.float64()))], [*names, "text_says"])

    known = staged(rows.mapInArrow(weigh, schema), "language-evidence")
    known = known.withColumn("domain", F.regexp_extract("host", r"([^.]*\.?[^.]*)$", 1))

    best = F.array_position("text_says", F.array_max("text_says")).cast("int") - 1
    votes = known.filter("host is not null").groupBy("domain", "host", best.alias("k")).agg(F.count("*").alias("n"))
    votes = staged(votes, "language-votes")
    each = lambda total: F.array(*(F.sum(F.when(F.col("k") == k, F.col(total)).otherwise(0)).cast("double") for k in range(n)))
    overall = votes.agg(each("n")).first()[0] or [0.0] * n
    top = (np.array([x or 0.0 for x in overall]) + 1) / (sum(x or 0.0 for x in overall) + n)

    def shrunk(counts: str, parent: Column) -> Column:
        total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
        return F.zip_with(counts, parent, lambda c, p: (c + SHRINK * p) / (total + SHRINK))

    domains = votes.groupBy("domain").agg(each("n").alias("d")).select("domain", shrunk("d", F.lit(top.tolist())).alias("prior"))
    hosts = votes.groupBy("domain", "host").agg(each("n").alias("h")).join(domains, "domain")
    hosts = hosts.select("host", shrunk("h", F.col("prior")).alias("prior"))
    says = F.zip_with("text_says", F.coalesce("prior", F.lit(top.tolist())), lambda a, p: a + F.log(p))
    most = F.array_max("all_says")
    share = 1 / F.aggregate("all_says", F.lit(0.0), lambda a, x: a + F.exp(x - most))
    language = F.get(F.lit(codes), F.array_position("all_says", most).cast("int") - 1)
    return (
        known.join(hosts, "host", "left").withColumn("all_says", says)
        .select(*put_back(columns), language.alias("language"), share.alias("confidence"))
    )


def identify_corpus_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all rows of ``documents`` (``doc_id``) and ``pages`` (``page_id``).

    A document's host is its source; it declares no language and has no address. The
    text model is learnt from the documents' language column.
    """
    docs = read_corpus(spark, folder, "documents")
    model = learn_text_model(docs)
    nothing = F.lit(None).cast("string")
    rows = docs.select(
        "doc_id", F.lit(None).cast("long").alias("page_id"), "text", nothing.alias("declared"), nothing.alias("address"),
        F.col("source").alias("host"),
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(p) for p in batch.column("html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in batch.schema.names if c != "html"), texts], ["page_id", "declared", "address", "host", "text"])

    pages = read_corpus(spark, folder, "pages").select(
        F.col("page_id").cast("long"), declared_language(F.col("html")).alias("declared"),
        address_language(F.col("url"), model.languages).alias("address"),
        F.nullif(host_and_path(F.col("url"))[0], F.lit("")).alias("host"), "html",
    ).mapInArrow(read, "page_id long, declared string, address string, host string, text string")
    found = identify(rows.unionByName(pages, allowMissingColumns=True), model)
    return found.select("doc_id", "page_id", "language", "confidence")
