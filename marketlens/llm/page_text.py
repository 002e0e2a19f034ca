"""Main text of web pages: site templates are found by counting, and removed.

Every container element of a page is hashed with all that it holds. One that
recurs on a good share of a host's pages belongs to the site's template and is
deleted, unless it lies in an article element. So are elements whose tag or class
says that they are menus, notices, adverts, forms or comments. The article is what
remains. Pages with the same text count as one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import slices, stored

MIN_PAGES = 5  # pages of a host that hold a subtree before it counts as template
MIN_SHARE = 0.1  # and their share of the host's pages

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*)(>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

# Elements whose content is no markup, and those that hold no text to read.
RAW = {"script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements within a line of text; all others start and end a block.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
BOILERPLATE = set("nav footer aside form script style noscript template head menu dialog button select textarea iframe object svg canvas".split())
BOILERPLATE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert", "menu", "menubar"}
# Words of class names and ids that mark an element as boilerplate, if no other words but the neutral ones stand beside them.
BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner menu nav navbar navigation breadcrumb breadcrumbs sidebar footer "
    "header masthead cookie cookies consent notice newsletter subscribe signup popup modal overlay comment comments disqus reply replies share sharing "
    "social related recommended widget toolbar pagination pager skip".split()
)
NEUTRAL_WORDS = set("site page global main top bottom left right primary secondary box bar list block section wrapper container area links form item items banner js inner outer".split())
MAIN = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}  # never boilerplate by their class alone
# A start tag closes an open element of these kinds, unless a tag of the last set stands between.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"ul", "ol", "dl", "table", "article", "main", "section", "div", "body", "select", "nav", "footer", "aside", "form"}
# Containers that templates consist of; paragraphs and headings are never taken out on their own.
CONTAINERS = {"div", "section", "aside", "nav", "ul", "ol", "dl", "table", "header", "footer", "form", "figure"}


@dataclass
class Element:
    """An element, whether it is boilerplate by its own tag or class, lies in a main element or holds one, and its children: texts and elements."""

    tag: str
    boilerplate: bool = False
    within_main: bool = False
    holds_main: bool = False
    children: list = field(default_factory=list)


def _is_boilerplate(tag: str, attributes: str, within_main: bool) -> bool:
    if tag in BOILERPLATE or (tag == "header" and not within_main):
        return True
    if tag in MAIN or tag in HEADINGS or tag in ("html", "body") or "=" not in attributes:
        marks = {"comment", "comments"} if tag == "article" else set()
    else:
        marks = BOILERPLATE_WORDS
    for name, *values in ATTRIBUTE.findall(attributes):
        for value in "".join(values).lower().split():
            words = set(re.split(r"[^a-z0-9]+", value)) - {""}
            if (words & marks and words <= marks | NEUTRAL_WORDS) or (name.lower() == "role" and value in BOILERPLATE_ROLES):
                return True
    return False


def _skip(html: str, tag: str, at: int) -> int:
    """End of an element within a line that starts before ``at``, whatever elements of its kind it holds; ``at`` if it has no end."""
    depth, end = 1, at
    for found in re.finditer(rf"<(/?){tag}\b[^>]*>", html[at:], re.I):
        depth += -1 if found[1] else 1
        if not depth:
            return end + found.end()
    return at


def parse(html: str) -> Element:
    """The element tree of a page, forgiving of missing end tags."""
    root = Element("html")
    stack, at = [root], 0
    while found := TAG.search(html, at):
        if found.start() > at:
            stack[-1].children.append(html[at : found.start()])
        at = found.end()
        closing, tag, attributes, end = found.groups()
        if not tag or not end:  # a comment or declaration, or a tag that the page's end cuts off
            continue
        tag = tag.lower()
        if closing:
            if tag in INLINE:
                continue
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                del stack[depth:]
            continue
        if tag in INLINE and not (tag != "br" and "=" in attributes and _is_boilerplate(tag, attributes, True)):
            if tag == "br":
                stack[-1].children.append(" ")
            continue
        if tag in RAW:
            close = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            at = close.end() if close else len(html)
            continue
        if tag in INLINE:  # boilerplate within a line ends with its own end tag
            at = _skip(html, tag, at)
            continue
        if stack[-1].tag == "p":  # a block ends an open paragraph
            stack.pop()
        if tag in CLOSES:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag in CLOSES[tag]:
                    del stack[i:]
                    break
                if stack[i].tag in SCOPES:
                    break
        within_main = stack[-1].within_main or stack[-1].tag in MAIN
        element = Element(tag, _is_boilerplate(tag, attributes, within_main), within_main)
        stack[-1].children.append(element)
        if tag in ("main", "h1"):
            for around in reversed(stack):
                if around.holds_main:
                    break
                around.holds_main = True
        if tag not in VOID:
            stack.append(element)
    if at < len(html) and not re.match(r"</?[a-zA-Z]|<!", html[at:]):
        stack[-1].children.append(html[at:])
    return root


def digests(root: Element) -> dict[int, int]:
    """Hash of every container in a page with all that it holds, by identity."""
    elements = [root]
    for element in elements:
        elements.extend(c for c in element.children if isinstance(c, Element))
    found = {}
    for element in reversed(elements):  # children come before what holds them
        inner = "\0".join(f"{found[id(c)]}" if isinstance(c, Element) else " ".join(c.split()) for c in element.children)
        found[id(element)] = xxhash.xxh64_intdigest(f"{element.tag}\0{inner}") - 2**63
    return {id(e): found[id(e)] for e in elements if e.tag in CONTAINERS}


def article(html: str | None, template: set[int]) -> str:
    """Main text of a page without subtrees whose hash is in ``template``."""
    return text_of(parse(html or ""), template)


def _is_dropped(element: Element) -> bool:
    """Boilerplate goes, unless only its class says so and it holds the page's main element or title."""
    return element.boilerplate and (element.tag in BOILERPLATE or element.tag == "header" or not element.holds_main)


def text_of(root: Element, template: set[int]) -> str:
    """Main text of a parsed page; a template is not looked for within an article or main element."""
    found = digests(root) if template else {}

    def read(whole: bool) -> str:
        blocks: list[list[str]] = [[]]

        open_elements = [(root, iter(root.children))]
        while open_elements:
            element, children = open_elements[-1]
            child = next(children, None)
            within_main = element.within_main or element.tag in MAIN
            if child is None:
                open_elements.pop()
                blocks.append([])
            elif not isinstance(child, Element):
                if whole or within_main:
                    blocks[-1].append(child)
            elif not _is_dropped(child) and (within_main or found.get(id(child)) not in template):
                blocks.append([])
                open_elements.append((child, iter(child.children)))

        texts = (" ".join(unescape("".join(b)).split()) for b in blocks)
        return "\n\n".join(t for t in texts if t)

    return read(whole=False) or read(whole=True)


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        pages, hosts, texts, hashes = [], [], [], []
        for page, host, html in zip(*batch.columns, strict=True):
            root = parse(html.as_py() or "")
            found = digests(root)
            text = xxhash.xxh64_intdigest(text_of(root, set()).encode("utf-8", "surrogatepass")) - 2**63
            for digest in {None, *found.values()}:  # null stands for the page itself
                pages.append(page)
                hosts.append(host.as_py())
                texts.append(text)
                hashes.append(digest)
        columns = [pa.array([p.as_py() for p in pages], batch.column(0).type), pa.array(hosts, pa.string()), pa.array(texts, pa.int64()), pa.array(hashes, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["id", "host", "text", "subtree"])


def main_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Extract the main text of every page.

    Returns one row per input row: ``id_col``, ``url_col`` and ``text``, whose
    blocks are separated by an empty line. If article or main elements
    outside boilerplate hold text, the page's text comes from there. Null and empty pages have no text. Pages
    with a null address share one host; rows that repeat an id share their
    templates.
    """
    host = F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[a-zA-Z][^:/?#]*://(?:[^/?#@]*@)?([^/?#]*)", 1)
    id_type = pages.schema[id_col].dataType.simpleString()
    parts = pages.select(F.col(id_col).alias("id"), F.lower(host).alias("host"), F.col(html_col).cast("string").alias("html"))
    subtrees = stored(parts.mapInArrow(_subtrees, f"id {id_type}, host string, text long, subtree long"), "page_text/subtrees")
    held = subtrees.groupBy("host", "subtree").agg(F.count_distinct("text").alias("pages")).where(F.col("subtree").isNull() | (F.col("pages") >= min_pages))
    held = stored(held, "page_text/held")
    hosts = held.where("subtree is null").select("host", F.col("pages").alias("all_pages"))
    recurring = held.where("subtree is not null").join(hosts, "host").where(F.col("pages") >= min_share * F.col("all_pages"))
    recurring = stored(recurring.select("host", "subtree"), "page_text/templates")
    templates = subtrees.join(recurring, ["host", "subtree"]).groupBy("id").agg(F.collect_set("subtree").alias("template"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [article(html.as_py(), set(template.as_py() or ())) for html, template in zip(batch.column(2), batch.column(3), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], [id_col, url_col, "text"])

    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).cast("string").alias("html"))
    rows = rows.join(stored(templates, "page_text/by_page"), "id", "left").select("id", "url", "html", "template")
    return rows.mapInArrow(run, f"`{id_col}` {id_type}, `{url_col}` string, text string")
