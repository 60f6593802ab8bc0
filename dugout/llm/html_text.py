"""Extract the main text of web pages.

A page becomes a flat list of text blocks.  Each block is described by its
number of words and share of linked words, the same of its two neighbours,
and what the elements around it say about it.  A decision tree, trained on a
small table of labelled blocks, keeps the blocks of the article.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.boosting import Trees, fit
from dugout.sources.tables import read_table

#: Elements that run on inside a line; any other one ends a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr "
    "math semantics mfenced mfrac mi mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup mtext munder munderover".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as text.
SILENT = frozenset("script style noscript template head title svg iframe object canvas audio video select button textarea datalist annotation annotation-xml".split())
#: Elements whose end tag may be missing before the next of them.
CLOSED_BY_NEXT = frozenset("p li dt dd option tr td th".split())
BESIDE = frozenset("nav aside footer form dialog menu".split())
#: Elements that say something without any attribute.
TELLING = BESIDE | {"article", "main", "header"}
#: Words in a class, id or role that name what is not the article.
BESIDE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising aside banner breadcrumb breadcrumbs byline-share complementary consent contentinfo cookie cookies disclaimer "
    "footer form gdpr header login masthead menu menubar modal nav navbar navigation newsletter notice notices notification pager pagination popup promo promoted promotion "
    "recommended related search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)
COMMENT_WORDS = frozenset("comment comments commentlist discussion disqus replies reply respond".split())
MAIN_WORDS = frozenset("article content entry main post story".split())
#: Words that such names are often joined with.  Any other word makes a name of its own: "related-work" is a chapter.
PLAIN_WORDS = MAIN_WORDS | frozenset(
    "area articles bar block body bottom box btn button buttons card col column container footer form global group header icons inline inner item items left link links list "
    "module outer page panel posts primary right row secondary section site slot stories text title top unit wrap wrapper".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: What the elements around a block say about it, from surely not the article to surely the article.
NEVER, ASIDE, NEUTRAL, MAIN = 0, 1, 2, 3


#: Inside a form, which counts as never unless an article or main text begins in it.
IN_FORM = -1


def _words(tag: str, attributes: dict[str, str]) -> set[str]:
    """The telling words in what an element is named: of each name as a whole, not of parts of longer ones.

    A heading's id is made from its text and says nothing.
    """
    names = " ".join(attributes.get(k, "") for k in ("class", "role", "id")[: 2 if tag in HEADINGS else 3]).lower().split()
    found = {*names}
    for parts in ({*re.split(r"[^a-z]+", name)} - {""} for name in names):
        if parts <= BESIDE_WORDS | COMMENT_WORDS | PLAIN_WORDS:
            found |= parts
        else:
            found |= parts & MAIN_WORDS
    return found


def _place(tag: str, attributes: dict[str, str], words: set[str], around: int, wraps: bool) -> int:
    """What an element makes of its content, given what is around it; one that wraps the page's text isn't beside it."""
    if not attributes and tag not in TELLING:
        return around
    if around == NEVER or (tag in BESIDE and tag != "form") or "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return NEVER
    if tag in ("html", "body"):
        return around
    if words & COMMENT_WORDS or re.search(r"display\s*:\s*none", attributes.get("style", "")):
        return NEVER
    if tag in ("article", "main") or attributes.get("role") == "main":
        return MAIN
    if not wraps:
        if tag == "form" or around == IN_FORM:
            return IN_FORM
        if words & BESIDE_WORDS or (tag == "header" and around != MAIN):
            return ASIDE
    return MAIN if around == NEUTRAL and words & MAIN_WORDS else around


TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*'|["'])*+)>|<[!?/][^>]*>?""", re.DOTALL)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")


def _attributes(text: str) -> dict[str, str]:
    return {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(text)}


def text_blocks(html: str) -> list[tuple[str, int, int, int]]:
    """The blocks of a page in order: text, words, linked words, and what is around.

    Where no element says that it is the article, a form or an element named
    like something beside it can wrap the whole page.  One that holds over half
    of the words outside links does, and then says nothing about its content.
    """
    blocks, _, outer = _parsed(html, lambda element: False)
    if not outer or any(block[3] == MAIN for block in blocks):
        return blocks
    shown, within, _ = _parsed(html, lambda element: True)
    held = [0] * (len(outer) + 1)  # the last is the page
    for (_, words, linked, around), element in zip(shown, within, strict=True):
        if around != NEVER:
            held[element] += words - linked
    for element in reversed(range(len(outer))):
        held[outer[element]] += held[element]
    return _parsed(html, lambda element: 2 * held[element] > held[-1])[0]


def _parsed(html: str, wraps: Callable[[int], bool]) -> tuple[list[tuple[str, int, int, int]], list[int], list[int]]:
    """The blocks, the innermost form or element named as beside the article around each, and the one around each of those.

    These elements are numbered in order, and -1 is the page; ``wraps`` tells
    which of them say nothing.  Comments and the content of elements without
    visible text are left out.  End tags without a start are ignored and missing
    ones are implied by the end of an outer element, as browsers do.
    """
    found: list[tuple[str, int, int, int]] = []
    open_: list[tuple[str, int, int]] = [("", NEUTRAL, -1)]
    within: list[int] = []
    outer: list[int] = []
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def end_block() -> None:
        nonlocal linked
        words = "".join(parts).split()
        if words:
            found.append((" ".join(words), len(words), min(linked, len(words)), max(open_[-1][1], NEVER)))
            within.append(open_[-1][2])
        parts.clear()
        linked = 0

    while True:
        tag = TAG.search(html, at)
        data = html[at : tag.start() if tag else len(html)]
        if data:
            data = unescape(data) if "&" in data else data
            parts.append(data)
            if in_link:
                linked += len(data.split())
        if not tag:
            end_block()
            return found, within, outer
        at = tag.end()
        name = (tag[2] or "").lower()
        if name in INLINE:
            if name == "a":
                in_link = not tag[1]
            elif name == "br":
                parts.append(" ")
        elif name in SILENT and not tag[1]:
            # Its tags aren't parsed: only its own end tag ends it.
            if not tag[3].endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(html, at)
                at = end.end() if end else len(html)
        elif name:
            end_block()
            if tag[1]:
                in_link = False
                if any(name == other for other, _, _ in open_):
                    while open_.pop()[0] != name:
                        pass
            elif name not in VOID:
                if name in CLOSED_BY_NEXT and open_[-1][0] in CLOSED_BY_NEXT:
                    open_.pop()
                _, around, element = open_[-1]
                attributes = _attributes(tag[3]) if tag[3] else {}
                names = _words(name, attributes) if attributes else set()
                beside = name in ("form", "header") or (name not in ("html", "body") and bool(names & BESIDE_WORDS))
                if beside:
                    outer.append(element)
                    element = len(outer) - 1
                open_.append((name, _place(name, attributes, names, around, beside and wraps(element)), element))


#: Labelled blocks, made up to train the tree: words, link share, words and link share of the block before,
#: the same of the one after, surroundings (0 to 3 as above), and whether it belongs to the article.
LABELLED = (
    (120, 0.0, 80, 0.0, 60, 0.0, 3, 1), (45, 0.1, 0, 0.0, 90, 0.0, 3, 1), (6, 0.0, 3, 1.0, 70, 0.0, 3, 1), (1, 0.0, 50, 0.0, 50, 0.0, 3, 1),
    (2, 0.0, 2, 0.0, 3, 0.0, 3, 1), (3, 1.0, 40, 0.0, 35, 0.0, 3, 1), (1, 0.0, 1, 1.0, 9, 0.0, 3, 1), (25, 0.6, 30, 0.0, 4, 0.0, 3, 1),
    (3, 0.0, 8, 0.0, 4, 0.2, 3, 1), (4, 0.2, 3, 0.0, 2, 0.0, 3, 1), (2, 1.0, 2, 1.0, 2, 1.0, 3, 1), (9, 0.0, 5, 1.0, 3, 1.0, 3, 1),
    (5, 0.0, 0, 0.0, 0, 0.0, 3, 1), (7, 0.5, 1, 1.0, 0, 0.0, 3, 1), (15, 0.0, 4, 0.0, 2, 1.0, 3, 1), (8, 0.9, 20, 0.8, 25, 0.9, 3, 1),
    (1, 1.0, 1, 1.0, 1, 1.0, 2, 0), (2, 1.0, 1, 1.0, 2, 1.0, 2, 0), (4, 1.0, 3, 1.0, 60, 0.0, 2, 0), (3, 0.5, 2, 1.0, 4, 1.0, 2, 0),
    (80, 0.0, 5, 0.0, 90, 0.0, 2, 1), (35, 0.1, 40, 0.0, 3, 0.0, 2, 1), (22, 0.0, 2, 1.0, 30, 0.1, 2, 1), (60, 0.2, 1, 1.0, 1, 1.0, 2, 1),
    (5, 0.0, 45, 0.0, 50, 0.0, 2, 1), (7, 0.0, 60, 0.1, 25, 0.0, 2, 1), (8, 0.0, 2, 1.0, 3, 1.0, 2, 0), (5, 0.0, 0, 0.0, 1, 1.0, 2, 0),
    (30, 0.8, 2, 1.0, 3, 1.0, 2, 0), (18, 0.9, 20, 0.9, 22, 0.8, 2, 0), (6, 0.0, 3, 0.5, 0, 0.0, 2, 0), (40, 0.7, 35, 0.0, 2, 1.0, 2, 0),
    (90, 0.0, 60, 0.0, 70, 0.0, 1, 0), (8, 0.0, 5, 1.0, 90, 0.0, 1, 0), (25, 0.1, 30, 0.0, 40, 0.0, 1, 0), (1, 1.0, 1, 1.0, 1, 1.0, 1, 0),
    (50, 0.2, 2, 0.0, 3, 0.0, 1, 0), (12, 0.0, 70, 0.0, 80, 0.0, 1, 0), (4, 0.0, 60, 0.0, 50, 0.0, 1, 0), (33, 0.0, 90, 0.1, 10, 0.0, 1, 0),
    (70, 0.0, 50, 0.0, 60, 0.0, 0, 0), (12, 0.0, 80, 0.0, 4, 0.0, 0, 0), (3, 1.0, 2, 1.0, 50, 0.0, 0, 0), (30, 0.0, 1, 0.0, 20, 0.0, 0, 0),
    (6, 0.0, 55, 0.0, 45, 0.0, 0, 0), (95, 0.1, 3, 1.0, 2, 0.0, 0, 0), (22, 0.0, 40, 0.0, 60, 0.0, 0, 0), (5, 0.0, 30, 0.0, 70, 0.0, 0, 0),
)


@cache
def block_tree() -> Trees:
    """One decision tree, fitted on the labelled blocks."""
    table = np.array(LABELLED, float)
    return fit(table[:, :-1], table[:, -1], trees=1, depth=5, rate=1.0, ridge=1e-3, least=0.2)


def main_texts(pages: list[str], tree: Trees) -> list[str]:
    """For each page the article's blocks in order, one on each line."""
    blocks = [text_blocks(page) for page in pages]
    edge = (("", 1, 0, 0),)
    rows = [
        (own[1], own[2] / own[1], before[1] * (before is not edge[0]), before[2] / before[1], after[1] * (after is not edge[0]), after[2] / after[1], own[3])
        for page in blocks
        for before, own, after in zip((*edge, *page), page, (*page[1:], *edge), strict=False)
    ]
    keep = iter(tree.scores(np.array(rows, float).reshape(-1, 7)) >= 0.5)
    return ["\n".join([block[0] for block in page if next(keep)]) for page in blocks]


def with_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """The columns of ``pages`` but ``html``, and ``text``, which is empty for a page without article or html.

    An own column ``text`` of ``pages`` is replaced; repeated rows each keep their row.
    """
    tree = block_tree()
    kept = [c for c in pages.columns if c not in (html, "text")]
    packed = pages.select(F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(f"`{html}`").cast("string").alias("html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array(main_texts([page or "" for page in batch.column(1).to_pylist()], tree), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), texts], names=["row", "text"])

    return packed.mapInArrow(extract, f"row {packed.schema['row'].dataType.simpleString()}, text string").select("row.*", "text").drop("_")


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    pages = with_main_text(read_table(spark, folder, "pages", ["page_id", "url", "html"]))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
