"""The main text of web pages, without what a site repeats on its pages.

A site's template shows up as element subtrees that recur on many of its pages.
Each page's containers are hashed, Spark counts the hashes per host, and subtrees
found on several of a host's pages are deleted before the text is read. Pages with
the same text count once, so copies of a page keep theirs.
Elements that HTML or their class names mark as something other than the article
are left out as well, which also covers hosts with few pages.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.llm.words import mixed
from staffline.session import stage

# A subtree belongs to the template from this many of a host's pages with different texts, however many the host has.
TEMPLATE_PAGES = 5

_TOKEN = re.compile(r"""<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/<>"']*+)((?:[^"'<>]|"[^"]*"|'[^']*')*+)>|<[!?][^>]*>""", re.S)
_RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that never hold the article's text.
_ASIDE = {"nav", "footer", "aside", "form", "script", "style", "noscript", "template", "iframe", "svg", "button", "select", "textarea", "menu", "dialog", "head", "title", "object", "canvas", "audio", "video"}
_BLOCK = {
    "address", "article", "aside", "blockquote", "body", "br", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form",
    "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr", "html", "legend", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
# Words in a class or id that mark something beside the article.
_MARKED = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|share|sharing|social|related|recommended|"
    r"sidebar|menu|nav|navbar|navigation|breadcrumbs?|pagination|pager|comments?|disqus|respond|replies|footer|masthead|toolbar|widget)(?:$|[\s_-])", re.I)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
# A page of which this share or less is left without them has such words on the article's own containers.
LEFT_OVER = 0.05
_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "form"}
# Containers whose recurrence tells a template; inside the article, paragraphs and headings are not among them.
_CONTAINERS = {"div", "section", "aside", "nav", "header", "footer", "ul", "ol", "dl", "table", "form", "figure", "details"}


class Element:
    """An open element; ``marks`` counts the elements around it, itself included, that a class or id marks as beside the article."""

    __slots__ = ("tag", "start", "aside", "article", "marks")

    def __init__(self, tag: str, start: int, aside: bool, article: bool, marks: int):
        self.tag, self.start, self.aside, self.article, self.marks = tag, start, aside, article, marks


def _beside(tag: str, attributes: str, in_article: bool) -> tuple[bool, bool]:
    """Whether an element is never part of the article, and whether its class or id speaks against it."""
    if tag in _ASIDE or tag == "header" and not in_article:
        return True, False
    marked = False
    if tag in ("html", "body", "article", "main") or not attributes.strip():
        return False, False
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "hidden" or name == "aria-hidden" and value.lower() == "true" or name == "role" and value.lower() in _ROLES:
            return True, False
        marked |= name in ("class", "id") and bool(_MARKED.search(value))
    return False, marked


def _unmarked(pieces: list[tuple[int, bool, str, int]]) -> list[tuple[int, bool, str]]:
    """The pieces with the fewest marks that make up more than ``LEFT_OVER`` of the text."""
    sizes = Counter()
    for _, _, piece, marks in pieces:
        sizes[marks] += len(piece.strip())
    so_far, most = 0, 0
    for marks in sorted(sizes):
        so_far, most = so_far + sizes[marks], marks
        if so_far > LEFT_OVER * sizes.total():
            break
    return [piece[:3] for piece in pieces if piece[3] <= most]


def parse(page: str) -> tuple[list[tuple[int, int, int, bool]], list[tuple[int, int, str]]]:
    """Reads a page in one pass.

    Returns the containers (start, end, hash, whether inside the article) and the
    pieces of text outside of elements beside the article (place, whether inside
    the article, text). Block elements show as a space between pieces. Unclosed
    elements end with their parent, and a paragraph ends where the next block
    begins.
    """
    stack = [Element("", 0, False, False, 0)]
    containers, pieces, at = [], [], 0

    def close(k: int, end: int) -> None:
        for element in stack[k:]:
            if element.tag in _CONTAINERS:
                containers.append((element.start, end, hash_of(page[element.start : end]), element.article))
        del stack[k:]

    def text(end: int) -> None:
        if end > at and not stack[-1].aside:
            pieces.append((at, stack[-1].article, page[at:end], stack[-1].marks))

    m = _TOKEN.search(page)
    while m:
        text(m.start())
        at, tag = m.end(), (m[2] or "").lower()
        top = stack[-1]
        if tag in _BLOCK and not top.aside:
            pieces.append((m.start(), top.article, " ", top.marks))
        if m[1]:
            k = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag), 0)
            if k:
                close(k, at)
        elif tag and tag not in _VOID and not m[3].endswith("/"):
            if tag in _BLOCK:
                for k in range(len(stack) - 1, 0, -1):
                    if stack[k].tag == "p":
                        close(k, m.start())
                        break
                    if stack[k].tag in _BLOCK:
                        break
            top = stack[-1]
            article = top.article or tag in ("article", "main")
            aside, marked = (True, False) if top.aside else _beside(tag, m[3], top.article)
            stack.append(Element(tag, m.start(), aside, article, top.marks + marked))
            if tag in _RAW:
                end = re.compile(f"</{tag}", re.I).search(page, at)
                at = end.start() if end else len(page)
        m = _TOKEN.search(page, at)
    text(len(page))
    close(1, len(page))
    return containers, _unmarked(pieces)


def hash_of(source: str) -> int:
    """A signed 64-bit hash of an element's source, the same in every process."""
    data = np.frombuffer(source.encode() + b"\0" * 8, np.uint8)
    cells = data[: len(data) // 8 * 8].view(np.uint64)
    at = np.arange(1, len(cells) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return int(mixed(mixed(cells ^ at).sum(keepdims=True) + np.uint64(len(source)))[0].astype(np.int64))


def of_article(pieces: list[tuple[int, bool, str]]) -> list[tuple[int, bool, str]]:
    """The pieces inside the article, or all of them if none there has text."""
    if any(article for _, article, piece in pieces if not piece.isspace()):
        return [p for p in pieces if p[1]]
    return pieces


def main_text(page: str, template: set[int]) -> str:
    """The article's text; without an ``article`` or ``main`` element, all text that is not beside it.

    Character references are decoded, and white space becomes single spaces.
    """
    containers, pieces = parse(page)
    dropped = sorted((start, end) for start, end, code, _ in containers if code in template)
    out, k = [], 0
    for at, _, piece in of_article(pieces):
        while k < len(dropped) and dropped[k][1] <= at:
            k += 1
        if k == len(dropped) or at < dropped[k][0]:
            out.append(piece)
    return " ".join(html.unescape("".join(out)).split())


def page_templates(pages: DataFrame) -> DataFrame:
    """For each ``host`` and ``page``, the hashes of its subtrees that are on at least ``TEMPLATE_PAGES`` of the host's pages.

    Only subtrees with some of the page's text are listed, and only pages that
    have any. Copies of an article on one host are content: pages whose texts are
    equal count as one, whatever surrounds the text, and a container that holds
    the article never belongs to a template.
    """

    @F.arrow_udf("content BIGINT, containers ARRAY<STRUCT<code: BIGINT, has_text: BOOLEAN>>")
    def hashed(sources: pa.Array) -> pa.Array:
        rows = []
        for source in sources:
            containers, pieces = parse(source.as_py() or "")
            whole = [at for at, article, piece in pieces if article and not piece.isspace()]
            pieces = of_article(pieces)
            places = [at for at, _, piece in pieces if not piece.isspace()]
            found = set()
            for start, end, code, article in containers:
                if article or not whole or not start <= whole[0] < end:
                    k = bisect_left(places, start)
                    found.add((code, k < len(places) and places[k] < end))
            content = hash_of(" ".join("".join(piece for _, _, piece in pieces).split()))
            rows.append({"content": content, "containers": [{"code": code, "has_text": has_text} for code, has_text in found]})
        kind = pa.struct([("code", pa.int64()), ("has_text", pa.bool_())])
        return pa.array(rows, pa.struct([("content", pa.int64()), ("containers", pa.list_(kind))]))

    found = pages.select("host", "page", hashed("html").alias("found")).select("host", "page", "found.content", F.inline("found.containers"))
    found = stage(found, "page-containers")
    different = found.select("host", "code", "content").distinct()
    recurring = different.groupBy("host", "code").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= TEMPLATE_PAGES)
    return found.filter("has_text").join(recurring, ["host", "code"]).groupBy("host", "page").agg(F.collect_set("code").alias("template"))


def extract_main_text(pages: DataFrame, url: str = "url", source: str = "html") -> DataFrame:
    """Adds ``text`` and ``n_chars``, its length in code points, to pages.

    Pages without html have an empty text. Pages without a host in their URL form
    one site. Repeated pages each get their text.
    """
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))
    page = F.xxhash64(source)
    # Staged, so that its size is known: while few pages have a template in their text, the pages need not be shuffled.
    found = stage(page_templates(pages.select(host.alias("host"), page.alias("page"), F.col(source).alias("html"))), "page-templates")
    found = found.select(F.struct("host", "page").alias("of"), "template")

    @F.arrow_udf("STRING")
    def extracted(sources: pa.Array, templates: pa.Array) -> pa.Array:
        return pa.array([main_text(s.as_py() or "", set(t.as_py() or ())) for s, t in zip(sources, templates)], pa.string())

    rows = pages.select(F.struct("*").alias("row"), F.struct(host.alias("host"), page.alias("page")).alias("at"))
    rows = rows.join(found, F.col("at") == F.col("of"), "left")
    rows = rows.select("row", extracted.asNondeterministic()(F.col(f"row.{source}"), "template").alias("text"))
    kept = [F.col(f"row.`{c}`") for c in pages.columns if c not in ("text", "n_chars")]
    return rows.select(*kept, "text", F.length("text").cast("bigint").alias("n_chars"))
