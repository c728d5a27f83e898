"""Phrase mining, license notices and vector codes against brute force, on small made-up rows."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.test_operators import ODD, prose
from upperair.llm import license_notices as licenses
from upperair.llm.decontamination import Items, benchmark_passages, plain
from upperair.llm.packing import TOKENIZER_FILE, packed_tokens
from upperair.llm.phrases import collocations
from upperair.llm.vector_codes import CellCache, vector_codes


def best_phrases(rows, least, top):
    """The highest-scoring phrases by plain counting."""
    counts, words, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(w)
            counts[lang].update(tuple(w[i : i + n]) for n in range(1, 6) for i in range(len(w) - n + 1))
    for lang, c in counts.items():
        often = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        inside = {p[i : i + n] for p, a in often.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if a >= c[p[i : i + n]]}
        found = []
        for p in often.keys() - inside:
            score, k = min((1000 * c[p] * words[lang] // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -c[p], " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, words[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def test_phrases_match_plain_counting(spark):
    draw = random.Random(3)
    words = ["the", "The", "old", "mill", "été", "of", "a.", "b,", "\tc", "d\x00"]
    rows = [(draw.choice(["en", "fr", None]), " ".join(draw.choice(words) for _ in range(60)) + draw.choice(["\nby the old mill", " "])) for _ in range(60)]
    rows += [("en", t) for t in ODD] + [rows[0]] * 5
    docs = spark.createDataFrame([(i, *r, 1, "x") for i, r in enumerate(rows)], "doc_id long, lang string, text string, n int, phrase string")
    for top in (1000, 3):
        found = collocations(docs, min_count=8, top=top)
        assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, found.collect())) == best_phrases(rows, 8, top)
    assert collocations(docs.limit(0)).count() == 0


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_license_notices_match_a_plain_search(spark):
    mit = dict((n, label) for label, n in licenses.NOTICES)
    long_notice = next(n for n in mit if n.startswith("Permission is hereby"))
    texts = [
        *ODD, "All rights reserved, all RIGHTS-reserved.", "cc by cc by", "x cc by", "GNU general public\nlicense 3 K",
        "Licensed under the Apache License, Version 2.0.", "Version 2.0 of the\nApache licence", "under the mit license, released today",
        prose(1) + "\n" + long_notice.replace(" ", "\n") + ". " + prose(2), long_notice.replace("software", "work"), long_notice[:90],
        *(f"{prose(i)}\n{notice}\n{prose(i + 1)}" for i, notice in enumerate(mit)),
    ]
    rows = [(i, t, "a", 0.5) for i, t in enumerate(texts)]
    found = {r["doc_id"]: r for r in licenses.find_notices(spark.createDataFrame(rows, "doc_id long, text string, labels string, score double")).collect()}
    for i, text in enumerate(texts):
        words, places, base = words_of(text), [], set()
        for phrase, label in licenses.PHRASES.items():
            here = [k for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
            places += here
            base |= {label} if here else set()
        blocks = [set(words_of(b)) for b in (text or "").split("\n") + re.split(licenses.BLOCK_ENDS, text or "")]
        share = {label: 0.0 for label, _ in licenses.NOTICES}
        for label, notice in licenses.NOTICES:
            want = set(words_of(notice))
            share[label] = max(share[label], *(len(b & want) / len(want) for b in blocks if 100 * len(b & want) >= 90 * len(want)), 0.0)
        assert tuple(found[i]) == (
            i, len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)),
            ",".join(sorted(base | {k for k, v in share.items() if v})), 1.0 if places else max(share.values()),
        )


def plain_codes(rows):
    """Codes, errors and digest of ``(vec_id, vector, label)`` by measuring every distance."""
    rows = sorted((r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    whole = [[math.floor(4096 * x) for x in v] for _, v, _ in rows]
    size = len(whole[0]) // 8
    parts = [[tuple(v[p * size : (p + 1) * size]) for v in whole] for p in range(8)]
    books = [part[:16] for part in parts]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v, book: min((far(v, e), i) for i, e in enumerate(book))
    for _ in range(6):
        for part, book in zip(parts, books):
            groups = defaultdict(list)
            for v in part:
                groups[nearest(v, book)[1]].append(v)
            for i, group in groups.items():
                book[i] = tuple(sum(x) // len(group) for x in zip(*group))
    found = [[nearest(v, book) for v, book in zip(vs, books)] for vs in zip(*parts)]
    errors = Counter()
    for (_, _, label), f in zip(rows, found):
        errors[label] += sum(d for d, _ in f)
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return sorted((r[0], "".join(f"{i:02x}" for _, i in f), sum(d for d, _ in f), errors[r[2]], digest) for r, f in zip(rows, found))


@pytest.mark.parametrize("n", [5, 300])
def test_vector_codes_match_plain_distances(spark, n):
    draw = random.Random(n)
    rows = [(i, [float(np.float32(draw.gauss(i % 3, 0.3))) for _ in range(24)], draw.choice([None, 1, 2])) for i in range(n)]
    rows += [(n, rows[3][1], 1), (n + 1, None, 1), (n + 2, [None] + [0.0] * 23, 2), (n + 3, [math.nan] * 24, 2), (n + 4, [math.inf] * 24, None)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, code string")
    assert sorted(map(tuple, vector_codes(vectors).collect())) == plain_codes(rows)
    assert vector_codes(vectors.limit(0)).count() == 0


def test_cells_keep_every_entry_that_can_be_nearest():
    draw = np.random.default_rng(1)
    vectors, book = draw.integers(-900, 900, (4000, 4)), draw.integers(-900, 900, (16, 4))
    book[9] = book[2]  # a tie goes to the first
    cache = CellCache(book)
    for _ in range(2):  # the second time from the cache
        entry, far = cache.nearest(vectors)
        every = ((vectors[:, None] - book) ** 2).sum(2)
        assert (entry == every.argmin(1)).all() and (far == every.min(1)).all()
    assert cache.possible.mean() < 0.7


def test_packed_sequences_read_back_as_documents(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    texts = [prose(i, 20 + 10 * (i % 7)) for i in range(40)]
    sequences = defaultdict(dict)
    for r in packed_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path, limit=512).collect():
        sequences[r["sequence_id"]][r["offset"]] = np.frombuffer(r["ids"], "<u4")
    whole, found = Tokenizer.from_file(path), []
    for pieces in sequences.values():
        ids = np.concatenate([pieces[k] for k in sorted(pieces)])
        assert len(ids) <= 512 and ids[-1] == 1
        found += [whole.decode(x[x != 1].tolist()) for x in np.split(ids, np.flatnonzero(ids == 1) + 1)[:-1]]
    squeezed = lambda texts: sorted(t.replace(" ", "").replace("</w>", "") for t in texts)
    assert squeezed(found) == squeezed(texts)


def test_short_items_and_repetitive_texts(spark):
    benchmark = spark.createDataFrame([(1, "Who built the old mill?"), (2, "ha" * 100), (3, "Yes.")], "item_id long, text string")
    texts = ["x Who built the old mill x", "who built the odd mill", "ha" * 800_000, "Yes."]
    found = benchmark_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), benchmark)
    assert sorted((r["doc_id"], r["item_id"], r["edits"]) for r in found.collect()) == [(0, 1, 0), (2, 2, 0)]


def edits_inside(item, text):
    """Fewest edits that turn ``item`` into some part of ``text``."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        now = [i]
        for j, b in enumerate(text, 1):
            now.append(min(row[j] + 1, now[-1] + 1, row[j - 1] + (a != b)))
        row = now
    return min(row)


def test_passages_match_plain_edit_distance():
    draw = random.Random(5)
    items = [prose(i, 14) for i in range(6)]
    search = Items(list(range(6)), items)
    for i in range(40):
        letters = list(items[i % 6])
        for _ in range(i // 4):
            letters[draw.randrange(len(letters))] = draw.choice(["", "z", "qx"])
        data = plain(prose(100 + i, 10) + "".join(letters) + prose(200 + i, 10))
        best = {}
        for item, diagonal in search.regions(data):
            best[item] = min(search.align(data, item, diagonal)[0], best.get(item, 99))
        for k, item in enumerate(items):
            edits = edits_inside(plain(item).tolist(), data.tolist())
            if edits <= search.budgets[k]:
                assert best[k] == edits
            else:
                assert best.get(k, 99) > search.budgets[k]
