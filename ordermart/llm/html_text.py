"""Main text of web pages, by the container path that the pages of a host agree on.

First each page finds the container of its article and names it by its path of
tags and classes, with digits generalised.  The pages of a host vote, and then
every page gives the text under its host's winning path; a page without it goes by
its own best container.  Names that sound like page furniture count only inside the
winning container.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.store import stored

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)>""", re.S)
_CLASSES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORD = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")
_ARTICLE = re.compile(r"article|main|post|entry|story|content")

RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg", "annotation", "annotation-xml", "object", "video", "audio", "select"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img", "br"}
INLINE |= {"math", "semantics", "mrow", "mi", "mn", "mo", "ms", "mtext", "mfrac", "msqrt", "mroot", "msub", "msup", "msubsup", "munder", "mover", "munderover", "mstyle", "mspace", "mpadded", "mfenced"}
#: An opening tag ends an open element of these kinds, up to the next container.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SKIPPED = {"nav", "footer", "aside", "button", "dialog", "menu", "head"}
#: Words in a class, id or role that mark page furniture.
FURNITURE = {"ad", "ads", "adv", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie", "cookies", "consent", "disqus", "footer", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "promotion", "related", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
REMARKS = {"comment", "comments", "disqus"}
#: Names that begin so tell what a container has beside it, not what it is.
ASIDE_FROM = {"has", "with", "no", "without"}
LANDMARKS = {"article", "main"}
CONTAINERS = {"div", "td", "section", "body", "html", "form", "table", "tbody", "tr", "center", *LANDMARKS}
#: Share of a page's text that the container of its article holds at least; less will do for an element made for articles.
MOST, MOST_OF_LANDMARK = 0.9, 0.5


@dataclass(slots=True)
class Element:
    tag: str
    path: bytes  # digest of the tags and classes from the root to here
    parent: int
    block: int  # nearest element, itself included, that is not inline
    depth: int = 0
    skip: bool = False
    furniture: str = ""  # "" if not marked, "mixed" if the name has other words too, else "plain" or "remarks"
    in_article: bool = False
    headed: bool = False
    prose: int = 0  # characters outside links, with those of the elements inside


@dataclass
class Page:
    elements: list[Element] = field(default_factory=lambda: [Element("", b"", -1, 0)])
    blocks: list[tuple[int, str, int]] = field(default_factory=list)  # element, text, characters outside links


def _marked(tag: str, names: str) -> str:
    """What the names of an element say about its being page furniture."""
    found = "mixed" if tag == "form" else ""
    if tag in ("body", "html", *LANDMARKS):
        return found
    for name in names.split():
        words = _WORD.findall(name)
        if words and words[0] not in ASIDE_FROM and not FURNITURE.isdisjoint(words):
            if not REMARKS.isdisjoint(words):
                return "remarks"
            found = "plain" if FURNITURE.issuperset(words) else found or "mixed"
    return found


def parse(source: str) -> Page:
    """Elements and text blocks of a page, without those that no article can hold."""
    page, stack, at = Page(), [0], 0
    elements, text, links = page.elements, [], 0
    opened: Counter[str] = Counter()
    paths: dict[tuple[bytes, str], bytes] = {}

    def end_block() -> None:
        nonlocal links
        if text:
            joined = _SPACE.sub(" ", html.unescape("".join(text))).strip()
            if joined:
                k = elements[stack[-1]].block
                page.blocks.append((k, joined, max(0, len(joined) - 2 * links)))
                if elements[k].tag in ("h1", "h2"):
                    elements[elements[k].parent].headed = True
            text.clear()
        links = 0

    def close(depth: int) -> None:
        opened.subtract(elements[k].tag for k in stack[depth:])
        del stack[depth:]

    while at < len(source):
        found = _TAG.search(source, at)
        found_at, after = found.span() if found else (len(source), len(source))
        if found_at > at and not elements[stack[-1]].skip:
            piece = source[at:found_at]
            text.append(piece)
            if any(elements[k].tag == "a" for k in stack[-3:]):
                links += len(piece)
        at = after
        if not found or not found[2]:
            continue
        tag = found[2].lower()
        if tag == "br":
            text.append(" ")
        elif tag not in INLINE and tag not in RAW:
            end_block()
        if found[1]:
            if opened[tag] > 0:
                close(next(d for d in range(len(stack) - 1, 0, -1) if elements[stack[d]].tag == tag))
            continue
        if tag in VOID:
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(source, at)
            at = end.end() if end else len(source)
            continue
        if tag not in INLINE:
            # A paragraph, and the inline elements left open in it, ends where a block begins.
            closes = CLOSES.get(tag, set()) | {"p"}
            while (around := elements[elements[stack[-1]].block]).tag in closes:
                close(around.depth)
        above, k = elements[stack[-1]], len(elements)
        if tag in INLINE:
            elements.append(Element(tag, above.path, stack[-1], above.block, len(stack), above.skip))
        else:
            names = " ".join(m.strip("\"'") for m in _CLASSES.findall(found[3])).lower() if found[3] else ""
            label = f"{tag} {re.sub(r'[0-9]+', '#', names)}"
            path = paths.get((above.path, label))
            if path is None:
                path = paths[above.path, label] = blake2b(above.path + label.encode("utf-8", "replace"), digest_size=16).digest()
            skip = above.skip or tag in SKIPPED or (tag == "header" and not above.in_article)
            in_article = above.in_article or bool(_ARTICLE.search(label))
            elements.append(Element(tag, path, stack[-1], k, len(stack), skip, _marked(tag, names), in_article))
        stack.append(k)
        opened[tag] += 1
    end_block()
    _settle_marks(page)
    return page


def _add_up(page: Page, counts: Callable[[int], bool]) -> None:
    """Set every element's prose to that of the blocks within it whose element ``counts``."""
    elements = page.elements
    for e in elements:
        e.prose = 0
    for k, _, prose in page.blocks:
        elements[k].prose += prose if counts(k) else 0
    for e in reversed(elements):
        if e.parent >= 0:
            elements[e.parent].prose += e.prose


def _settle_marks(page: Page) -> None:
    """Unmark containers that hold most of a page's text, and leave furniture out of the sums.

    A name with other words too, as in ``content-sidebar-wrap``, is no furniture if it
    holds most of the text; one of furniture words alone must also hold an article
    element.  Readers' comments stay marked however long they are.
    """
    elements = page.elements
    _add_up(page, lambda k: True)
    holds = {e.parent for e in elements if e.tag in LANDMARKS}
    for k in range(len(elements) - 1, 0, -1):
        if k in holds:
            holds.add(elements[k].parent)
    for k, e in enumerate(elements):
        if 2 * e.prose > elements[0].prose and (e.furniture == "mixed" or e.furniture == "plain" and k in holds):
            e.furniture = ""
    hidden = [False] * len(elements)
    for k, e in enumerate(elements[1:], 1):
        hidden[k] = hidden[e.parent] or bool(e.furniture)
    _add_up(page, lambda k: not hidden[k])


def best_path(page: Page) -> tuple[bytes, int]:
    """Path and prose of the smallest container that holds the whole article.

    That is the innermost one with ``MOST`` of the page's text outside links and
    furniture, so an article in several containers stays together; its headed parent
    if it has one.
    """
    elements, at = page.elements, 0
    total = elements[0].prose
    if not total:
        return b"", 0
    for k, e in enumerate(elements):
        # Elements come in page order, so each is looked at after the one around it.
        if e.parent == at and e.tag in CONTAINERS and e.prose >= total * (MOST_OF_LANDMARK if e.tag in LANDMARKS else MOST):
            at = k
            if e.tag == "article":
                break
    above = elements[at].parent
    if elements[at].tag not in LANDMARKS and above > 0 and elements[above].headed and elements[above].tag not in ("body", "html"):
        at = above
    return elements[at].path, total


def text_under(page: Page, path: bytes | None) -> str:
    """The blocks within the containers of this path, without the furniture inside them; nothing for None."""
    shown = [path == b""]
    for e in page.elements[1:]:
        shown.append(e.path == path or shown[e.parent] and not e.furniture)
    return "\n".join(text for k, text, _ in page.blocks if shown[k])


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", text_col: str = "main_text") -> DataFrame:
    """Add ``text_col``: the page's main text, one line per block.

    Character references are decoded and white space inside a block becomes one
    space.  Left out are menus, headers outside the article, footers, sidebars,
    notices, adverts, forms, comments and scripts.  A NULL or empty page gives an
    empty text; pages with a NULL or broken url count as one host.  ``text_col``
    replaces a column of that name, which must not be the url or the page.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(f"`{url_col}`").cast("string"), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    source = F.col(f"`{html_col}`").cast("string")

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = [best_path(parse(x.as_py())) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([p for p, _ in best], pa.binary()), pa.array([s for _, s in best], pa.float64())], ["host", "path", "score"])

    votes = pages.select(host.alias("host"), source.alias("html")).where("html is not null").mapInArrow(vote, "host string, path binary, score double")
    counted = votes.where("score > 0").groupBy("host", "path").agg(F.count("*").alias("pages"), F.sum("score").alias("score"))
    # Written, so that Spark knows their size: few hosts are broadcast and the pages stay where they are.
    winners = stored(counted.groupBy("host").agg(F.max_by("path", F.struct("pages", "score", "path")).alias("path")), "host-paths")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for winner, x in zip(batch.column(batch.num_columns - 2), batch.column(batch.num_columns - 1), strict=True):
                page = parse(x.as_py() or "")
                texts.append(text_under(page, winner.as_py() or None) or text_under(page, best_path(page)[0]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(texts, pa.string())], [*batch.schema.names[:-2], text_col])

    names = [c for c in pages.columns if c != text_col]
    rest = F.struct(*(F.col(f"`{c}`") for c in names)).alias("row")
    joined = pages.select(rest, host.alias("host"), source.alias("html")).join(winners, "host", "left").select("row", "path", "html")
    read_schema = joined.select("row", F.lit("").alias(text_col)).schema
    return joined.mapInArrow(read, read_schema).select(*(F.col("row").getField(c).alias(c) for c in names), F.col(text_col))
