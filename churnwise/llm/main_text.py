"""Main text of web pages by the best-scoring run of a page.

A page is a sequence of tags and words. Each word scores by the element that holds it and
each tag costs a little; the run of tags and words with the highest sum is the content, and
one linear scan finds it. The scores are learned from labelled pages, those that mark their
content with ``<article>`` or ``<main>``: a kind of element whose words mostly lie inside
the marked part scores above zero, one whose words lie outside scores below.

Kinds of elements that are furniture by their standard meaning (navigation, forms, adverts
and so on) start with counts that say so, which labelled pages then add to. Furniture in
the middle of the best run is left out of the text.
"""

from __future__ import annotations

import html
import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.storage import hashed_sample

LABELLED_PAGES = 2000
TAG_COST = -0.05
PRIOR_WORDS = 200.0

# Elements and names in class, id or role that mark page furniture.
FURNITURE_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select", "iframe"}
FURNITURE_NAMES = {
    "ad", "ads", "advert", "advertisement", "sponsor", "sponsored", "promo", "banner", "cookie", "cookies", "consent",
    "notice", "popup", "modal", "newsletter", "subscribe", "signup", "nav", "navigation", "navbar", "menu", "breadcrumb",
    "breadcrumbs", "header", "masthead", "footer", "sidebar", "aside", "related", "recommended", "share", "social",
    "comment", "comments", "reply", "replies", "disqus", "login", "search", "widget", "complementary", "contentinfo",
}
# Beside these a furniture word only says what the element has around it ("has-sidebar", "no-comments").
NEGATING_NAMES = set("has have no non not with without hide hides layout".split())
CONTENT_TAGS = {"article", "main"}
NEVER_FURNITURE = CONTENT_TAGS | {"html", "body"}
SILENT_TAGS = ("script", "style", "noscript", "template", "title", "textarea", "svg", "math", "head")
INLINE_TAGS = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
               "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}

# A tag whose quoted values hold no angle bracket matches at once; the last part finds all other tags' beginnings.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title|textarea|svg|math)\b.*?(?:</\1\s*>|\Z)
    |<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>=]++|=\s*+"[^"<>]*+"|=\s*+'[^'<>]*+'|=(?!\s*+["']))*+)>|<[!?/][^>]*>
    |<([a-zA-Z][^\s/<>]*+)""", re.S | re.I | re.X)
UNQUOTED = re.compile(r"""(?:[^<>=]++|=(?!\s*+["']))*+(?:=\s*+(["']))?""")
NAMES = re.compile(r"""(?<![\w:-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


def _is_furniture(kind: str) -> bool:
    return kind[0] == "-" or kind in FURNITURE_TAGS


def _kind(tag: str, attributes: str) -> str:
    """``-name`` for an element with a furniture word in one of its names, else its tag."""
    for found in NAMES.findall(attributes) if "=" in attributes and tag not in NEVER_FURNITURE else ():
        for name in "".join(found).lower().split():
            words = [w for w in re.split(r"[^a-z]+", name) if w]
            marks = [w for w in words if w in FURNITURE_NAMES]
            if marks and NEGATING_NAMES.isdisjoint(words):
                return "-" + marks[0]
    return tag


def _tag_end(page: str, at: int, futile: set[int]) -> int:
    """Where the tag ends whose attributes start at ``at``, or -1 if another tag begins first.

    Quoted values may have any length and hold brackets; a quote that is never closed counts
    as a plain character. ``futile`` keeps the values that led to no end, so that a page full
    of unfinished tags is still read in linear time.
    """
    tried = []
    while True:
        part = UNQUOTED.match(page, at)
        at = part.end()
        if not part[1]:
            if page.startswith(">", at):
                return at
            break
        if at in futile:
            break
        tried.append(at)
        at = max(at, page.find(part[1], at) + 1)
    futile.update(tried)
    return -1


def segments(page: str) -> list[tuple[str, str, bool, bool]]:
    """The page as (text, kind of element, in marked content, starts a new block).

    The kind is that of the outermost furniture around the text, else of the block it is in.
    Unclosed elements end with the element around them.
    """
    out, stack, at, fresh = [], [], 0, True
    search, futile = 0, set()

    def add(text: str) -> None:
        nonlocal fresh
        if text:
            kind = next((k for _, k in stack if _is_furniture(k)), None)
            if kind is None:
                kind = next((k for t, k in reversed(stack) if t not in INLINE_TAGS), "body")
            out.append((text, kind, any(t in CONTENT_TAGS for t, _ in stack), fresh))
            fresh = False

    while m := MARKUP.search(page, search):
        search, closing, tag, attributes = m.end(), m[2], (m[3] or m[5] or "").lower(), m[4]
        if m[5]:
            end = _tag_end(page, search, futile)
            if end < 0:
                continue  # no tag: its characters are text
            attributes, search = page[search:end], end + 1
        add(page[at:m.start()])
        at = search
        fresh |= bool(m[1]) or (bool(tag) and tag not in INLINE_TAGS)
        if not tag or tag in VOID_TAGS:
            continue
        if closing:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
                if stack[i][0] not in INLINE_TAGS and stack[i][0] != "p" and tag in INLINE_TAGS | {"p"}:
                    break  # a stray end tag closes nothing around its block
        elif not attributes.endswith("/"):
            if tag not in INLINE_TAGS:
                while stack and (stack[-1][0] == "p" or stack[-1][0] in INLINE_TAGS):
                    stack.pop()  # a new block ends an open paragraph
            stack.append((tag, _kind(tag, attributes)))
    add(page[at:])
    return out


def learn_weights(pages: DataFrame, html_col: str = "html", labelled_pages: int = LABELLED_PAGES) -> dict[str, float]:
    """Log-odds, by kind of element, that its words are content.

    Uses at most ``labelled_pages`` pages that mark their content, those with the smallest
    hashes. The result has one number for each kind of element.
    """
    marked = pages.select(F.col(html_col).alias("html")).where(F.lower("html").rlike("<(article|main)[ >]"))

    def count(batches):
        for batch in batches:
            n: dict[str, list[int]] = {}
            for page in batch["html"]:
                for text, kind, inside, _ in segments(page.as_py()):
                    n.setdefault(kind, [0, 0])[inside] += len(text.split())
            yield pa.RecordBatch.from_arrays([pa.array(list(n), pa.string()), pa.array([v[0] for v in n.values()], pa.int64()),
                                              pa.array([v[1] for v in n.values()], pa.int64())], ["kind", "out", "inn"])

    sample = hashed_sample(marked, labelled_pages, "html")
    counts = (sample.mapInArrow(count, "kind string, out long, inn long").groupBy("kind")
              .agg(F.sum("out").alias("out"), F.sum("inn").alias("inn")).collect())
    return {r["kind"]: _weight(r["kind"], r["out"], r["inn"]) for r in counts}


def _weight(kind: str, outside: float = 0, inside: float = 0) -> float:
    if _is_furniture(kind):  # what a page marks as furniture inside its content is still no content
        outside, inside = outside + inside + PRIOR_WORDS, 0
    else:
        inside += PRIOR_WORDS
    return max(-0.5, min(1.0, math.log((inside + 1) / (outside + 1))))


def extract(page: str, weights: dict[str, float]) -> str:
    """The text of the best-scoring run, white space collapsed, blocks joined by one space."""
    parts = segments(page)
    best, total, start, span = 0.0, 0.0, 0, (0, 0)
    scores = [weights[k] if k in weights else _weight(k) for _, k, _, _ in parts]
    for i, (part, score) in enumerate(zip(parts, scores)):
        if total <= 0:
            total, start = 0.0, i
        total += score * len(part[0].split()) + TAG_COST
        if total > best:
            best, span = total, (start, i + 1)
    text = "".join((" " if fresh else "") + html.unescape(text)
                   for text, kind, _, fresh in parts[span[0]:span[1]] if not _is_furniture(kind))
    return " ".join(text.split())


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
              weights: dict[str, float] | None = None) -> DataFrame:
    """Extract the main text of every page.

    Returns one row for each input row: ``id_col``, ``url_col`` and ``text``. Null and empty
    pages and pages without content have an empty text; broken markup is read as far as it
    goes. Without ``weights`` they are learned from the labelled pages among ``pages``.
    """
    weights = learn_weights(pages, html_col) if weights is None else weights
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    kinds = dict(pages.dtypes)

    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                yield pa.RecordBatch.from_arrays(
                    [part["id"], part["url"], pa.array([extract(h.as_py() or "", weights) for h in part["html"]], pa.string())],
                    ["id", "url", "text"])

    return (pages.mapInArrow(run, f"id {kinds['id']}, url {kinds['url']}, text string")
            .withColumnsRenamed({"id": id_col, "url": url_col}))
