"""The main text of web pages, by two passes of rules over their blocks.

The first pass decides blocks from their length, the share of their text in
links, the share of stop words, and the kind of container they stand in. Short
blocks that these leave open take the label of the nearest decided neighbours.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from upperair.llm.tables import read_corpus

MAX_LINK_SHARE = 0.3
SHORT_CHARS = 80
LONG_CHARS = 200
STOP_SHARE = 0.2

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "the of and to in a is that it for was on are as with by at from or be this an not "
    "der die das und den von zu mit sich des auf für ist im dem nicht ein eine als auch "
    "le la les de et des en un une du est que dans qui par pour sur au pas plus "
    "el los las y del se por con una para es al lo como más o".split()
)

_BOILERPLATE = frozenset("nav header footer aside form menu dialog button label fieldset".split())
_MAIN = frozenset(("article", "main"))
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ASIDE_WORD = (
    r"(?:ads?|advert[a-z]*|banner|sponsor[a-z]*|promo[a-z]*|sidebar|comments?|respond|replies|cookies?|consent|notice|"
    r"newsletter|subscribe|popup|modal|menu|nav[a-z]*|breadcrumbs?|footer|header|share|social|related|widget|login|signup)"
)
# Whole names made of such words and numbers: "cookie-banner" and "sidebar-2", but not "has-sidebar".
_ASIDE = re.compile(rf"(?i)(?:^|\s){_ASIDE_WORD}(?:[_-]+(?:{_ASIDE_WORD}|\d+))*(?:$|\s)")
# Longer names of readers' comments, such as "comment-list" and "post-comments", but not "comments-open".
_COMMENT = r"(?:comments?|replies|respond)"
_COMMENTS = re.compile(
    rf"(?i)(?:^|\s)(?:{_COMMENT}[_-](?!open|closed|enabled|disabled|off|on\b)[\w-]+|(?!has-|no-|with-)[\w-]+[_-]{_COMMENT})(?:$|\s)"
)
_HIDDEN = re.compile(
    r"(?is)<!--.*?(?:-->|$)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b[^>]*>.*?(?:</\1\s*>|$)|<[!?][^>]*>"
)
_TAG = re.compile(r"(?i)<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>")
_BROKEN_TAG = re.compile(r"(?i)<(/?)([a-z][^\s/>]*)([^>]*)>")
_NAMES = re.compile(r"(?i)\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))")


@dataclass
class _Container:
    """A block-level tag: whether its tag or its names mark it as boilerplate, and what it stands in and holds."""

    tag: str
    outer: _Container | None
    aside: bool
    named_aside: bool
    main: bool
    inside_tag: bool = False
    inside_named: bool = False
    holds_article: bool = False
    holds_main: bool = False

    def hold(self, main: bool) -> None:
        """Note an article, or a main part, in this container and those around it."""
        s = self
        while s and not (s.holds_main if main else s.holds_article):
            s.holds_article = True
            if main:
                s.holds_main, s.named_aside = True, False
            s = s.outer


def _tags(page: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """Start and end of each tag, whether it closes, its name and its attributes; comments, scripts and the like have no name.

    A tag ends at the first ``>`` outside quotes. Once a quote is found that never closes,
    quotes no longer count, so the time stays in proportion to the page.
    """
    pattern, at, last = _TAG, 0, page.rfind(">")
    while 0 <= (at := page.find("<", at)) < last:
        found = _HIDDEN.match(page, at)
        if found:
            yield at, found.end(), False, "", ""
        elif page[at + 1].isalpha() or page[at + 1] == "/":
            found = pattern.match(page, at)
            if not found and pattern is _TAG and _BROKEN_TAG.match(page, at):
                pattern = _BROKEN_TAG
                continue
            if found:
                yield at, found.end(), bool(found[1]), found[2].lower(), found[3]
        at = found.end() if found else at + 1


@dataclass
class Block:
    """Text between two block-level tags, and where it stands."""

    text: str
    linked: int
    aside: bool
    main: bool


def blocks(page: str) -> list[Block]:
    """The page's visible blocks in order, with white space normalised.

    Names such as "sidebar" don't mark main, article or what holds main. What holds an
    article is marked only if another article stands elsewhere, as comments and teasers
    are often articles too.
    """
    out, parts, linked = [], [], 0
    opened: list[_Container] = []
    stack = [_Container("", None, False, False, False)]
    still_open = Counter()
    link, at, elsewhere = 0, 0, False  # ``link``: how deep the link that is open now began, or 0

    def close() -> None:
        nonlocal parts, linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            out.append((text, linked, stack[-1]))
        parts, linked = [], 0

    for start, end, closes, name, attributes in _tags(page):
        text = page[at:start]
        parts.append(text)
        linked += len(text) * (link > 0)
        at = end
        if not name:
            continue
        if name == "a":
            link = len(stack) if not closes and "href" in attributes.lower() else 0
        if name in _INLINE:
            continue
        close()
        if closes:
            while still_open[name]:
                tag = stack.pop().tag
                still_open[tag] -= 1
                if tag == name:
                    break
            if len(stack) < link:
                link = 0
        elif name not in _VOID and name not in ("p", "li") and not attributes.endswith("/"):
            named = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes))
            outer = stack[-1]
            if name in _MAIN:
                outer.hold(name == "main")
                elsewhere = elsewhere or not (outer.inside_tag or outer.inside_named and name != "main")
            aside = name in _BOILERPLATE and not (name == "header" and outer.main)
            named_aside = name not in ("body", "head", "html", *_MAIN) and bool(_ASIDE.search(named) or _COMMENTS.search(named))
            opened.append(_Container(
                name, outer, aside, named_aside, name in _MAIN or outer.main,
                inside_tag=outer.inside_tag or aside, inside_named=name != "main" and (outer.inside_named or named_aside),
            ))
            stack.append(opened[-1])
            still_open[name] += 1
    parts.append(page[at:])
    close()
    for s in opened:
        s.aside = s.aside or s.outer.aside or s.named_aside and (elsewhere or not s.holds_article)
    return [Block(text, linked, s.aside, s.main) for text, linked, s in out]


def first_pass(block: Block) -> bool | None:
    """Whether a block is main text, or None where its neighbours must tell."""
    if block.aside:
        return False
    size = len(block.text)
    if block.linked > MAX_LINK_SHARE * size:
        # A sentence of the article can be mostly a link; a menu has little else.
        return None if block.main and block.linked < 0.9 * size else False
    if block.main:
        return True
    words = block.text.lower().split()
    stops = sum(w.strip(".,;:!?") in STOP_WORDS for w in words) / len(words)
    if size >= SHORT_CHARS and stops >= STOP_SHARE:
        return True
    return False if size >= LONG_CHARS and stops < STOP_SHARE / 4 else None


def main_text(page: str | None) -> str:
    """Main text of an HTML page, blocks joined by one space; empty if there is none.

    A block left open by the first pass is kept if the nearest decided blocks on both
    sides are, or the nearer one if they differ; a page without decided blocks is kept.
    """
    found = blocks(page or "")
    labels = [first_pass(b) for b in found]
    decided = [i for i, x in enumerate(labels) if x is not None]
    kept, k = [], 0
    for i, block in enumerate(found):
        while k < len(decided) and decided[k] < i:
            k += 1
        label = labels[i]
        if label is None:
            near = [decided[j] for j in (k - 1, k) if 0 <= j < len(decided)]
            label = labels[min(near, key=lambda j: abs(j - i))] if near else True
        if label:
            kept.append(block.text)
    return " ".join(kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """All columns of ``pages`` with ``text``, the main text of ``html``, and ``n_chars``, its length.

    These two replace columns of the same name. A null or empty page has an empty text.
    Repeated rows are each extracted.
    """
    pages = pages.drop("text", "n_chars")

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(p.as_py()) for p in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                [*batch.schema.names, "text", "n_chars"],
            )

    return pages.mapInArrow(extracted, T.StructType([*pages.schema.fields]).add("text", "string").add("n_chars", "long"))


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    pages = read_corpus(spark, folder, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", "n_chars")
