"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents that the one before kept and writes its result to
the cluster's shared folder, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upperair.llm.decontamination import benchmark_passages
from upperair.llm.line_dedup import drop_common_lines
from upperair.llm.near_duplicates import near_duplicates
from upperair.llm.packing import TOKENIZER_FILE, packed_tokens
from upperair.llm.quality_classifier import learn, score
from upperair.llm.tables import read_corpus, staged


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier, learnt from all labels, rejects.

    Null and empty texts are scored too; each repeated row is judged by its own text.
    """
    ranker = learn(docs, read_corpus(spark, folder, "labels"))
    return score(docs, ranker).filter("predicted = 1").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that many documents share; a document left without any text goes."""
    found = drop_common_lines(docs)
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.filter("n_dropped = 0 or trim(text) != ''").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates keep the document with the smallest id; rows without an id stay."""
    gone = near_duplicates(docs).filter("not kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    leaks = benchmark_passages(docs, read_corpus(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and give their pieces, ids included, places in training sequences.

    A null or empty text is a piece of its end token alone; repeated rows each get a place.
    """
    return packed_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = read_corpus(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
