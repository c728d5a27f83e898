"""Corpus operators against brute force, exact round trips and held-out labels, on small made-up texts."""

import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest

from upperair.llm.components import components
from upperair.llm.decontamination import benchmark_passages
from upperair.llm.language_id import TextModel, gram_counts, identify
from upperair.llm.language_model import score_texts
from upperair.llm.line_dedup import drop_common_lines, look_up, perfect_hash
from upperair.llm.near_duplicates import near_duplicates
from upperair.llm.packing import TOKENIZER_FILE, non_negative_least_squares, pack, tokenised
from upperair.llm.page_text import extract_text, main_text
from upperair.llm.quality_classifier import _midway, features, fit, learn, score
from upperair.llm.quality_rules import judge_quality
from upperair.llm.url_rules import judge_urls

WORDS = [a + b for a in "ba co du fe gi ho ku la me ni".split() for b in "ra se ti vo xu".split()]


def prose(seed, n=80):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


def table(spark, texts, **extra):
    """Documents with the given texts, and columns whose names operators use themselves."""
    rows = [(i, t, "en", "host", 7, "x", 1.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_lines int, offset string, score double")


ODD = [None, "", " \n\t ", "one", "a b c d e f", "long " * 30_000]


def runs(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_brute_force(spark):
    texts = [*ODD]
    for i in range(12):
        words = prose(i, 120).split()
        texts += [" ".join(words), " ".join(words).upper()]
        for k in range(6):
            words[(17 * k + i) % 120] = "edit"
            texts.append(" ".join(words))
    parent = list(range(len(texts)))
    find = lambda x: x if parent[x] == x else find(parent[x])
    sets = [runs(t) for t in texts]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                x, y = sorted((find(i), find(j)))
                parent[y] = x
    found = {r["doc_id"]: r for r in near_duplicates(table(spark, texts)).collect()}
    assert [found[i]["component_id"] for i in range(len(texts))] == [find(i) for i in range(len(texts))]
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert near_duplicates(table(spark, texts).limit(0)).count() == 0


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (7, 7)], "a long, b long")
    found = dict(components(links).collect())
    assert found == {**{i: 0 for i in range(41)}, 99: 99, 100: 99}


def test_perfect_hash_gives_every_key_its_own_place():
    keys = np.unique(np.random.default_rng(1).integers(-(1 << 62), 1 << 62, 5000))
    assert sorted(look_up(keys, *perfect_hash(keys))) == list(range(len(keys)))


def test_common_lines_stay_in_the_last_document(spark):
    common, short = "A line that is surely longer than forty characters", "short line"
    texts = [*ODD, *(f"{prose(i)}\n  {common.upper() if i % 2 else common}\t\n{short}" for i in range(5)), f"{common}\n{common}"]
    found = {r["doc_id"]: r for r in drop_common_lines(table(spark, texts)).collect()}
    last = len(texts) - 1
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if i == last or x.strip().lower() != common.lower()]
        assert (found[i]["n_lines"], found[i]["n_dropped"], found[i]["text"]) == (
            len(lines), len(lines) - len(kept), text if text is None else "\n".join(kept))
    assert drop_common_lines(table(spark, ODD).limit(0)).count() == 0


def test_packing_keeps_every_token(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    texts = [*ODD, "É'll be 42 naïve!! don't", *(prose(i, 30 + 40 * (i % 9)) for i in range(60))]
    pieces = tokenised(table(spark, texts), path, limit=512)
    rows = pack(pieces, limit=512).collect()
    ids = {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] * 4 == len(ids.get(r["doc_id"], b""))
        ids[r["doc_id"]] = ids.get(r["doc_id"], b"") + bytes(r["ids"])
    whole = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        assert np.frombuffer(ids[i], "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids + [1]
    used = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == used[r["sequence_id"]]
        used[r["sequence_id"]] += r["length"]
    assert max(used.values()) <= 512 and len(used) <= 1.05 * sum(used.values()) / 512 + 1
    assert pack(pieces.limit(0), limit=512).count() == 0


def test_non_negative_least_squares():
    matrix = np.random.default_rng(2).random((30, 12))
    truth = np.array([0, 3, 0, 1, 0, 0, 2, 0, 0, 5, 0, 0.5])
    assert np.allclose(non_negative_least_squares(matrix, matrix @ truth), truth, atol=1e-6)


def test_benchmark_passages_are_found_with_few_edits_only(spark):
    item = prose(500, 30)
    letters = item.replace(" ", "")
    light, heavy = list(item), list(item)
    for i in range(0, len(item), 20):
        light[i] = "z"
    for i in range(0, len(item), 4):
        heavy[i] = "z"
    texts = [*ODD, prose(1) + "\n" + item.upper() + "! " + prose(2), "".join(light), "".join(heavy), prose(3, 400)]
    benchmark = spark.createDataFrame([(4, item), (5, None), (6, "too short")], "item_id long, text string")
    found = {r["doc_id"]: (r["item_id"], r["edits"]) for r in benchmark_passages(table(spark, texts), benchmark).collect()}
    n = len(ODD)
    assert set(found) == {n, n + 1} and found[n] == (4, 0) and 0 < found[n + 1][1] <= len(letters) / 10


def test_quality_rules_count_by_hand(spark):
    text = "a b c # a b c\nsame\nsame\n\n\n" + prose(4, 60)
    boiler = [f"{prose(900, 60)}\n{i}" for i in range(25)]
    found = {r["doc_id"]: r for r in judge_quality(table(spark, [*ODD, text, *boiler, *[prose(8)] * 25])).collect()}
    row = found[len(ODD)]
    assert (row["n_words"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"], row["kept"]) == (69, 1, 1, 6, True)
    assert all(found[i]["base_failed"] for i in range(len(ODD)))
    assert not any(found[len(ODD) + 1 + i]["kept"] for i in range(25))  # nearly all of each is a line of the others
    assert all(found[len(ODD) + 26 + i]["kept"] for i in range(25))  # exact copies are one text


def test_common_lines_leave_the_text(spark):
    """Each line of made-up texts against a plain count of the texts that hold it."""
    rng = np.random.default_rng(4)
    pool = [prose(500 + i, 3 + i % 4) for i in range(30)] + ["", "  ", "Same", " same "]
    texts = ["\n".join(pool[int(i)] for i in rng.choice(len(pool), rng.integers(1, 40), p=np.arange(1, 35) / 595)) for _ in range(60)]
    texts += [texts[0]] * 30 + ODD
    holders = Counter(line for t in set(filter(None, texts)) for line in {x.strip(" ").lower() for x in t.split("\n")})
    common = lambda x: x.strip() and holders[x.strip(" ").lower()] >= 20
    for row in judge_quality(table(spark, texts)).collect():
        lines = (texts[row["doc_id"]] or "").split("\n")
        assert row["text"] == "\n".join(x for x in lines if not common(x))
        worded = sum(len(x) for x in lines if x.strip(" \t\n\v\f\r"))
        assert abs(row["common_share"] * worded - sum(len(x) for x in lines if common(x))) < 1e-6


def test_a_line_is_common_on_a_large_host_as_on_a_small_one(spark):
    boiler = [f"{prose(900, 60)}\n{i}" for i in range(25)]
    others = [f"text {i}" for i in range(3000)]
    found = judge_quality(table(spark, boiler + others)).filter("doc_id < 25").collect()
    assert len(found) == 25 and all(r["common_share"] > 0.9 and not r["kept"] for r in found)


def test_classifier_tells_held_out_junk_from_prose(spark):
    junk = lambda i: " ".join(w + "###" for w in prose(i, 60).split()) if i % 2 else (WORDS[i % 50] + " ") * 70
    texts = [prose(i, 60) + "." if i % 3 else junk(i) for i in range(300)] + ODD
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(999, None)], "doc_id long, quality int")
    found = {r["doc_id"]: r for r in score(docs, learn(docs, labels)).collect()}
    assert np.mean([found[i]["predicted"] == (i % 3 > 0) for i in range(200, 300)]) >= 0.95
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in found.values())
    assert score(docs, learn(docs, labels.limit(0))).filter("predicted = 1").count() == len(texts)


def test_classifier_learns_from_every_label(spark):
    docs = spark.range(20_500).selectExpr("id doc_id", "concat(repeat('ab ', id % 7 + id % 2), id) text")
    ranker = learn(docs, docs.selectExpr("doc_id", "cast(doc_id % 2 as int) quality"))
    expected = features([(f"{'ab ' * (i % 7 + i % 2)}{i}").encode() for i in range(20_500)]).mean(0)
    assert np.allclose(ranker.centre, expected, rtol=1e-9)


def test_classifier_weighs_all_pairs(spark, tmp_path):
    """The loss over all pairs, written out, has no slope left at the weights found."""
    draw = np.random.default_rng(3)
    good = draw.random(400) < 0.7
    x = draw.normal(size=(400, 23)) + np.outer(good, np.linspace(0, 0.8, 23))
    rows = spark.createDataFrame([(bool(g), r.tolist()) for g, r in zip(good, x)], "good boolean, x array<double>")
    ranker = fit(rows, str(tmp_path))
    z = ranker.standardised(x)
    gaps = (z[good][:, None] - z[~good]).reshape(-1, 23)
    slope = lambda w: np.abs((gaps / (1 + np.exp(gaps @ w))[:, None]).mean(0) - 1e-4 * w).max()
    assert slope(ranker.weights) < 0.01 * slope(np.zeros(23))
    assert (ranker.strengths(x) < ranker.cut).sum() == (~good).sum()


def test_midway_between_neighbours_in_order(spark):
    values = [5.0, 5.0, 5.0, 5.0 + 1e-9, -3.0, 1e6, 7.0, 7.0]
    df = spark.createDataFrame([(v,) for v in values], "s double")
    values.sort()
    assert [_midway(df, k) for k in range(1, 8)] == [(a + b) / 2 for a, b in zip(values, values[1:])]


def test_language_model_beats_word_frequencies(spark):
    line = lambda i: " ".join(w for k in range(20) for w in (WORDS[(i * k) % 10], WORDS[10 + (i * k) % 10]))
    texts = [line(i) for i in range(1, 200)] + ODD
    rows = score_texts(table(spark, texts), (zlib_of("doc_id") % 7) != 2).collect()
    counts = Counter(w for i, t in enumerate(texts) if zlib.crc32(str(i).encode()) % 7 != 2 for w in [*(t or "").split(), None])
    total, kinds = sum(counts.values()), len(counts)
    for r in rows:
        words = [*(texts[r["doc_id"]] or "").split(), None]
        base = sum(np.log10((counts[w] + 1) / (total + kinds + 1)) for w in words)
        assert r["n_tokens"] == len(words) and r["n_known"] == sum(counts[w] > 0 for w in words)
        assert r["train_tokens"] == total and abs(r["base_score"] - base) < 1e-6 * abs(base)
    held = [r for r in rows if r["held_out"] and r["doc_id"] < 199]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def zlib_of(column):
    from pyspark.sql import functions as F

    return F.crc32(F.col(column).cast("string").cast("binary"))


def test_language_model_gives_texts_proper_probabilities(spark):
    """Different texts are disjoint events, so no set of them can have a probability above one."""
    corpus = ["a b"] * 30 + ["b"] * 20 + [""] * 10
    texts = corpus + ["a", "unseen"]
    from pyspark.sql import functions as F

    rows = score_texts(table(spark, texts), F.col("doc_id") < len(corpus)).collect()
    first = {texts[r["doc_id"]]: r["score"] for r in rows}
    assert first[""] < 0 and first["b"] > first["a"] > first["unseen"]
    assert sum(10 ** first[t] for t in ("", "a", "b", "a b", "unseen")) <= 1 + 1e-6


def test_language_model_scores_each_of_many_short_texts(spark):
    from pyspark.sql import functions as F

    docs = spark.range(0, 70_000, 1, 1).select(F.col("id").alias("doc_id"), F.lit("word").alias("text"))
    found = score_texts(docs, F.lit(True)).agg(F.count("*"), F.min("n_known"), F.max("n_known"), F.min("score"), F.max("score")).first()
    assert found[:3] == (70_000, 2, 2) and found[3] == pytest.approx(found[4]) and found[4] < 0


def test_language_evidence(spark):
    texts = {"de": b"der die und das ist nicht", "en": b"the and that this with from"}
    logs = np.stack([gram_counts(t * 50) + 1.0 for t in texts.values()])
    model = TextModel(list(texts), np.log(logs / logs.sum(1, keepdims=True)))
    rows = [(1, "the and this with that", None, None, "h"), (2, None, "de", "de", "h"), (3, None, None, None, None), (4, "", "xx", None, "h")]
    df = spark.createDataFrame(rows, "id long, text string, declared string, address string, host string")
    found = {r["id"]: r for r in identify(df, model).collect()}
    assert found[1]["language"] == "en" and found[2]["language"] == "de"
    assert all(0 < r["confidence"] <= 1 for r in found.values()) and len(found) == 4
    assert identify(df.limit(0), model).count() == 0


PAGE = """<html><head><title>T</title><script>var a="</p>";</script></head><body class="menu-open"><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div class="ad">Buy the best of all things now.</div><article><h1>Title &amp; more</h1><p>Short.<br>Text&nbsp;of the <b>page</b>
goes on.</article><div id="comments"><p>The comment of a reader is not a part of the text.</p></div><footer>&copy; us</footer></body></html>"""


def test_main_text(spark):
    assert main_text(PAGE) == "Title & more Short. Text of the page goes on."
    long = "The story of the town and of the river is told in a book that was found on the hill. " * 3
    assert main_text(f"<div><a href=x>More</a></div><div>{long}</div><div>Ok then.</div>") == long.strip() + " Ok then."
    for left_out in ("</head>", "<head>"):
        assert main_text(PAGE.replace(left_out, "")) == main_text(PAGE)
    assert main_text(f"<head><title>T</title><meta charset=utf-8><p>{long}") == long.strip()  # neither </head> nor <body>
    pages = spark.createDataFrame([(1, PAGE, 3), (2, None, 3), (3, "", 3), (4, "<p", 3)], "page_id long, html string, n_chars int")
    found = {r["page_id"]: (r["text"], r["n_chars"]) for r in extract_text(pages).collect()}
    assert found[2] == found[3] == ("", 0) and found[1][1] == len(found[1][0])


@pytest.mark.parametrize("page", [
    "<div class='content-sidebar-wrap'><p>{}</div>",
    "<main class='has-sidebar'><p>{}</main>",
    "<main class=sidebar><p>{}</main>",
    "<article class='post comments-open'><p>{}</article>",
    "<div class='page sidebar'><article><p>{}</article></div>",
    "<div class=header><div id=share><p>{}</p><main></main></div></div>",
    "<article><p>{}</article><div id=comments><article><p>The comment of a reader is not a part of the text.</article></div>",
    "<div class=cookie-banner><p>We use the cookies of this site and of others to show it to you.</div><p>{}",
])
def test_wrappers_named_like_boilerplate_keep_the_article(page):
    text = "The story of the town and of the river is told in a book that was found on the hill."
    assert main_text(page.format(text)) == text


@pytest.mark.parametrize("page", [
    "<article><p>{}</p></article><ol class='comment-list'><li>I was at the river and it is not as long as you say, by far.</ol>",
    "<article><p>{}</p></article><div class='post-comments'><p>I was at the river and it is not as long as you say, by far.</div>",
    "<article><p>{}</p><button>Send it</button><label for=x>Your name</label></article>",
    "<div><p>{}</div><div><a href=/x><h3>The story of the other town and of what was in it for all of us to see and hear</h3></a></div>",
])
def test_comments_form_parts_and_linked_blocks_are_left_out(page):
    text = "The story of the town and of the river is told in a book that was found on the hill."
    assert main_text(page.format(text)) == text


def test_a_sentence_that_is_mostly_a_link_stays_in_its_article():
    page = "<article><p>It rained for a week.</p><p>See the <a href=/r>full report on the river</a>.</p><p>Then it was dry.</p></article>"
    assert main_text(page) == "It rained for a week. See the full report on the river. Then it was dry."


@pytest.mark.parametrize("part", ['<a title="x>y', "</div>", "<article>", "<div class='x", "<script ", "<", "<b <i"])
def test_time_grows_with_a_damaged_page_and_not_with_its_square(part):
    begun = time.process_time()
    main_text("<p>text</p>" + part * 100_000 + "<p>more</p>")
    assert time.process_time() - begun < 4


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("https://News.Example.net/en/1?x=2", "news.example.net", "/en/1", "example.net/en/", "allow"),
    ("http://a.net", "a.net", "", None, "allow"),
    ("http://a.net/x", "a.net", "/x", "net/", "block"),
    ("http://planet/x", "planet", "/x", None, "allow"),
    ("no scheme", "", "", None, "allow"),
    (None, "", "", None, "allow"),
])
def test_url_rules(spark, url, host, path, rule, verdict):
    row = judge_urls(spark.createDataFrame([(url, 1)], "url string, host int")).first()
    assert (row["host"], row["path"], row["rule"], row["verdict"]) == (host, path, rule, verdict)


def test_url_templates_learn_from_decided_urls(spark):
    urls = [(f"http://h.org/{kind}/{i}/p",) for kind in ("bad", "good") for i in range(40)]
    rules = {f"h.org/{kind}/{i}/": v for kind, v in (("bad", "block"), ("good", "allow")) for i in range(20)}
    found = judge_urls(spark.createDataFrame(urls, "url string"), rules).filter("rule is null").groupBy("template", "verdict").count().collect()
    assert sorted(map(tuple, found)) == [("/bad/*/p", "block", 20), ("/good/*/p", "allow", 20)]


def test_url_templates_reach_any_depth(spark):
    """Made-up paths of up to eight places against a plain walk down each host's tree."""
    rng = np.random.default_rng(6)
    value = lambda i: str(rng.integers(0, 40)) if i in (1, 5, 6) else "ab"[rng.integers(0, 2)]
    paths = ["/" + "/".join(value(i) for i in range(rng.integers(0, 9))) for _ in range(1500)] + ["/" + "x/" * 300, "", "//"]

    def templates(places, found):
        if not places:
            return
        heads = [p[0] for p, _ in places if p]
        k = len(set(heads))
        varies = k >= 10 and k >= 0.05 * len(heads)
        groups = {}
        for p, i in places:
            if p:
                found[i] += "/" + ("*" if varies else p[0])
                groups.setdefault("*" if varies else p[0], []).append((p[1:], i))
        for group in groups.values():
            templates(group, found)

    expected = [""] * len(paths)
    templates([(re.sub("^/|/$", "", p).split("/"), i) for i, p in enumerate(paths)], expected)
    urls = spark.createDataFrame([(i, "http://h.org" + p) for i, p in enumerate(paths)], "i int, url string")
    found = {r["i"]: r["template"] for r in judge_urls(urls, {}).collect()}
    assert [found[i] for i in range(len(paths))] == expected
