"""Allowing and blocking URLs by rules and, beyond these, by path templates learnt from them.

Each host's paths form a tree. Where a place in the path takes many values, they
are generalised to a wildcard; branches of one shape whose share of blocked URLs
doesn't differ significantly are merged. A template is blocked when the share of
blocked URLs among those that the rules decide, smoothed towards one half, is high.
All of it is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from upperair.llm.tables import put_back, read_corpus, set_aside, staged

# Host and path prefix, with the verdict for the host, its subdomains and all paths that start so.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
MIN_VALUES = 10
MIN_VALUE_SHARE = 0.05
SMOOTHING = 2.0
BLOCK_PURITY = 0.8
SIGNIFICANT = 1.96

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z as a-z) and path of a URL; both empty where it is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = [F.lit(None).cast("string")]
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found.insert(-1, F.when(fits, F.lit(rule)))
    return F.coalesce(*found)


def _templates(urls: DataFrame) -> DataFrame:
    """The template of every ``host`` and ``path``: the path with its variable places generalised to ``*``.

    Goes down the tree one place at a time, over distinct paths. A place can only vary where
    enough paths go on, so a branch with fewer is finished as it stands, however deep it is.
    """
    parts = F.split(F.regexp_replace("path", "^/|/$", ""), "/")
    paths = urls.groupBy("host", "path").agg(F.count("*").alias("n"))
    growing = staged(paths.select("*", parts.alias("parts"), F.lit("").alias("template")), "url-paths")
    finished = growing.select("host", "path", "template").limit(0)
    depth = 0
    while not growing.isEmpty():
        here = F.get("parts", F.lit(depth))
        places = (
            growing.withColumn("here", here).filter("here is not null")
            .groupBy("host", "template", "here").agg(F.sum("n").alias("n"), F.count("*").alias("paths"))
            .groupBy("host", "template").agg(F.count("*").alias("k"), F.sum("n").alias("n"), F.sum("paths").alias("paths"))
            .filter(F.col("paths") >= MIN_VALUES)
            .select("host", "template", ((F.col("k") >= MIN_VALUES) & (F.col("k") >= MIN_VALUE_SHARE * F.col("n"))).alias("varies"))
        )
        now = staged(growing.join(places, ["host", "template"], "left"), "url-places")
        goes_on = F.col("varies").isNotNull() & here.isNotNull()
        rest = F.concat_ws("", F.transform(F.slice("parts", depth + 1, F.greatest(F.size("parts") - depth, F.lit(0))), lambda x: F.concat(F.lit("/"), x)))
        finished = finished.unionByName(now.filter(~goes_on).select("host", "path", F.concat("template", rest).alias("template")))
        step = F.concat("template", F.lit("/"), F.when(F.col("varies"), "*").otherwise(here))
        growing = now.filter(goes_on).withColumn("template", step).drop("varies")
        depth += 1
    return finished


def _verdicts(urls: DataFrame) -> DataFrame:
    """Each host's templates with the verdict of the merged branch they belong to."""
    blocked = F.count_if(F.col("rule_verdict") == "block")
    found = urls.groupBy("host", "template").agg(blocked.alias("blocked"), F.count("rule_verdict").alias("labelled"))
    shape = F.regexp_replace("template", r"[^/*]+", "x")
    found = found.withColumn("shape", shape).withColumn("rate", F.col("blocked") / F.nullif("labelled", F.lit(0)))
    row = Window.partitionBy("host", "shape").orderBy("rate", "template")
    before_n, before_b = F.lag("labelled").over(row), F.lag("blocked").over(row)
    pooled = (F.col("blocked") + before_b + 1) / (F.col("labelled") + before_n + 2)
    spread = F.sqrt(pooled * (1 - pooled) * (1 / F.nullif("labelled", F.lit(0)) + 1 / F.nullif(before_n, F.lit(0))))
    alike = F.abs(F.col("rate") - F.lag("rate").over(row)) <= SIGNIFICANT * spread
    found = found.withColumn("new", F.when(F.coalesce(alike, F.lit(False)), 0).otherwise(1))
    found = found.withColumn("branch", F.sum("new").over(row))
    branch = Window.partitionBy("host", "shape", "branch")
    purity = (F.sum("blocked").over(branch) + SMOOTHING / 2) / (F.sum("labelled").over(branch) + SMOOTHING)
    return found.select("host", "template", F.when(purity >= BLOCK_PURITY, "block").otherwise("allow").alias("learnt"))


def judge_urls(urls: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """Verdict on every ``url``: ``host``, ``path``, the deciding ``rule``, ``template`` and ``verdict``.

    Where no rule fits, ``rule`` is null and the URL's template decides; a template without
    URLs that rules decide is allowed. All columns of ``urls`` stay, but those named like a
    result are replaced. A null URL has an empty host and path. Repeated rows are each judged.
    """
    rules = RULES if rules is None else rules
    host, path = host_and_path(F.col("url"))
    columns = urls.drop("host", "path", "rule", "template", "verdict").columns
    urls = urls.select(*set_aside(columns), host.alias("host"), path.alias("path"))
    urls = urls.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce(*(F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()), F.lit(None).cast("string"))
    urls = urls.withColumn("rule_verdict", verdict)
    urls = urls.join(_templates(urls), ["host", "path"])
    judged = urls.join(_verdicts(urls), ["host", "template"], "left")
    verdict = F.coalesce("rule_verdict", "learnt").alias("verdict")
    return judged.select(*put_back(columns), "host", "path", "rule", "template", verdict)


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the URLs of the whole ``pages`` table."""
    pages = read_corpus(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "template")
