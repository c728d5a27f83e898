"""Operators and pipeline stages on null ids, repeated rows, empty tables and columns with clashing names (all made up)."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_operators import ODD, prose
from upperair.llm.decontamination import benchmark_passages
from upperair.llm.language_id import TextModel, gram_counts, identify
from upperair.llm.language_model import score_texts
from upperair.llm.license_notices import find_notices
from upperair.llm.line_dedup import drop_common_lines
from upperair.llm.near_duplicates import near_duplicates
from upperair.llm.page_text import extract_text
from upperair.llm.quality_rules import judge_quality
from upperair.llm.url_rules import judge_urls

CLASHING = (
    "key n common host set_id first root shard task sizes bits label quality predicted score kept component_id n_lines n_dropped _drop "
    "_any _here _parts learnt rule_verdict prior domain text_says k h d own_0 own_1 template rule verdict text_hash piece start length offset sequence_id ids language confidence edits share item_id".split()
)
COMMON = "This line stands in many documents and is long enough to count"


@pytest.fixture(scope="module")
def docs(spark):
    texts = [*ODD, prose(1), prose(1), prose(2) + "\n" + COMMON, *(f"{COMMON}\n{prose(i)}" for i in range(3, 9))]
    rows = [(i, t, "en" if i % 2 else None, None if i % 3 else "web") for i, t in enumerate(texts)]
    rows += [rows[-1], rows[-1], (None, prose(1), None, None), (None, None, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return df.select("*", *(F.lit("x").alias(c) for c in CLASHING))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    spark.createDataFrame([(i, i % 2) for i in range(12)] + [(None, 1), (3, None)], "doc_id long, quality int").write.parquet(
        str(path / "labels.parquet"))
    spark.createDataFrame([(1, prose(4, 30)), (None, None)], "item_id long, text string").write.parquet(str(path / "benchmark.parquet"))
    return str(path)


def language(df):
    model = TextModel(["de", "en"], (gram_counts(b"der die das") + gram_counts(b"the and of") + 1.0)[None].repeat(2, 0) * -1e-3)
    return identify(df.withColumn("declared", F.col("lang")).withColumn("address", F.lit(None).cast("string")), model)


ROW_WISE = {
    "near duplicates": near_duplicates,
    "language model": lambda df: score_texts(df, F.lit(True)),
    "quality rules": judge_quality,
    "language id": language,
    "page text": lambda df: extract_text(df.withColumnRenamed("text", "html")),
    "urls": lambda df: judge_urls(df.withColumn("url", F.concat(F.lit("http://a.org/"), "text"))),
    "line dedup": drop_common_lines,
    "license notices": find_notices,
}


@pytest.mark.parametrize("name", ROW_WISE)
def test_every_row_has_one_result(docs, name):
    assert ROW_WISE[name](docs).count() == docs.count()
    assert ROW_WISE[name](docs.limit(0)).count() == 0


def test_every_repeated_or_unnamed_row_is_searched(spark, docs):
    benchmark = spark.createDataFrame([(1, prose(8, 30)), (None, prose(1, 30))], "item_id long, text string")
    found = benchmark_passages(docs, benchmark)
    assert found.filter("item_id = 1").count() == 3  # a document and its two repeats
    assert found.filter("item_id is null and doc_id is null").count() == 1
    assert benchmark_passages(docs, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_and_empty_tables(spark, docs, folder, name, stage):
    out = stage(spark, docs, folder)
    assert out.count() > 0
    if (name, stage) != corpus_pipeline.STAGES[-1]:
        assert out.columns == docs.columns and out.count() <= docs.count()
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_stages_keep_clean_documents_and_drop_copies_and_leaks(spark, docs, folder):
    stages = dict(corpus_pipeline.STAGES)
    ids = lambda df: {r["doc_id"] for r in df.select("doc_id").collect()}
    every, first = ids(docs), len(ODD)
    assert every - ids(stages["near-duplicate removal"](spark, docs, folder)) == {first + 1}
    assert every - ids(stages["benchmark decontamination"](spark, docs, folder)) == {first + 4}
    assert ids(stages["line dedup"](spark, docs, folder)) == every
