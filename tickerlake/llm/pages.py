"""Main text of web pages, by wrappers inferred for every host.

Pages of a host come from few templates. Their element streams are aligned one
after the other into a wrapper, a regular expression without alternatives: equal
neighbours become a repeated group, elements that only some pages have become
optional, and text becomes a slot. Tasks align their own pages first, and only
their distinct wrappers meet, so a host with a third of all pages is one more
small group.

The wrapper then tells where the host keeps its articles: below ``article`` or
``main`` elements if any page has them, else below the innermost element that
repeats paragraphs. Menus, headers, footers, sidebars, notices, adverts, forms,
scripts and reader comments inside are known by their element or class names.

Defined results: a NULL or empty page has an empty text; a page that lacks its
host's article element, or that is broken, gives all text outside the parts named
above; repeated rows are returned as they are.
"""

from __future__ import annotations

import html as entities
import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerlake.llm.tables import read_table, slices
from tickerlake.session import work_folder
from tickerlake.sources import sinks

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>"
                   r"|<![^>]*>|<\?[^>]*>|([^<]+|<)", re.S)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
RAW = ("script", "style", "textarea", "title", "noscript", "template", "iframe")
VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd mark q s samp "
             "small span strong sub sup time tt u var wbr".split())
CLOSED_BY_PEERS = {"p", "li", "td", "th", "tr", "dt", "dd", "option"}
# Elements, and words of class and id names, that hold no article text.
ASIDE_TAGS = set("aside button dialog footer form head menu nav select svg".split()) | set(RAW)
ASIDE_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disqus footer form menu modal nav navbar "
    "navigation newsletter notice notices popup promo related search share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget".split())
ARTICLES = ("article", "main")


class Element:
    """An element of a page: its name, whether it is no part of an article, its content."""
    __slots__ = ("aside", "children", "name")

    def __init__(self, name: str, aside: bool = False):
        self.name, self.aside, self.children = name, aside, []


def parse(html: str | None) -> Element:
    """The element tree of a page; forgiving, every character ends up somewhere."""
    root = Element("page")
    open_, position, html = [root], 0, html or ""
    while position < len(html):
        token = TOKEN.match(html, position)
        if token is None:  # a tag that never ends
            break
        position = token.end()
        closing, name, attributes, text = token.groups()
        if text is not None:
            open_[-1].children.append(text)
        if not name:
            continue
        name = name.lower()
        if closing:
            depth = next((i for i in range(len(open_) - 1, 0, -1) if open_[i].name == name), 0)
            if depth:
                del open_[depth:]
            continue
        words = re.findall(r"[a-z]+", " ".join(NAMES.findall(attributes)).lower()) if (
            attributes) else ()
        aside = name in ASIDE_TAGS or not ASIDE_NAMES.isdisjoint(words) or (
            name == "header" and not any(e.name in ARTICLES for e in open_))
        if name not in INLINE:  # a new block ends an open paragraph, an item the one before it
            last = next((i for i in range(len(open_) - 1, 0, -1) if open_[i].name not in INLINE), 0)
            if open_[last].name == "p" or name in CLOSED_BY_PEERS and open_[last].name == name:
                del open_[last:]
        element = Element(name, aside)
        open_[-1].children.append(element)
        if name in RAW:
            end = re.compile(rf"</{name}\b[^>]*>", re.I).search(html, position)
            position = end.end() if end else len(html)
        elif name not in VOID:
            open_.append(element)
    return root


def wrapper(element: Element) -> list:
    """[name, how often, content] of an element; how often is "1", "?" or "+"."""
    content: list = []
    for child in element.children:
        if isinstance(child, str):
            fresh = ["#text", "1", []] if child.strip() else None
        else:
            fresh = None if child.aside or child.name in INLINE else wrapper(child)
        if fresh and content and content[-1][0] == fresh[0]:
            content[-1] = [fresh[0], "+", align(content[-1][2], fresh[2])]
        elif fresh:
            content.append(fresh)
    return [element.name, "1", content]


def align(one: list, two: list) -> list:
    """One content that covers both: what only one of them has becomes optional."""
    if one == two:
        return one
    merged: list = []
    names = [x[0] for x in one], [x[0] for x in two]
    for kind, a, b, c, d in SequenceMatcher(None, *names, autojunk=False).get_opcodes():
        if kind == "equal":
            merged += [[x[0], x[1] if x[1] == y[1] else "+" if "+" in (x[1], y[1]) else "?",
                        align(x[2], y[2])] for x, y in zip(one[a:b], two[c:d])]
        else:
            merged += [[x[0], "+" if x[1] == "+" else "?", x[2]] for x in one[a:b] + two[c:d]]
    return merged


def article_element(content: list, name: str = "page") -> str | None:
    """The name of the element that holds the articles of a host."""
    found = {x[0] for x in _elements(content)}
    for article in ARTICLES:
        if article in found:
            return article
    for child in content:
        if inner := article_element(child[2], child[0]):
            return inner
    return name if any(x[0] == "p" and x[1] == "+" for x in content) else None


def _elements(content: list) -> Iterator[list]:
    for child in content:
        yield child
        yield from _elements(child[2])


def main_text(root: Element, article: str | None) -> str:
    """The text blocks below ``article`` elements, or of the whole page if it has none."""
    blocks: list[list[str]] = [[]]

    def walk(element: Element, inside: bool) -> None:
        block = element.name not in INLINE
        if block:
            blocks.append([])
        for child in element.children:
            if isinstance(child, str):
                if inside:
                    blocks[-1].append(child)
            elif child.name == "br":
                blocks[-1].append(" ")
            elif not child.aside:
                walk(child, inside or child.name == article)
        if block:
            blocks.append([])

    walk(root, article is None)
    texts = (" ".join(entities.unescape("".join(b)).split()) for b in blocks)
    text = "\n".join(t for t in texts if t)
    return text if text or article is None else main_text(root, None)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """(host, article): the article element of every host of ``pages`` (host, html)."""
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str | None, list] = {}
        for batch in slices(batches, "html"):
            for host, html in zip(batch["host"].to_pylist(), batch["html"]):
                content = wrapper(parse(html.as_py()))[2]
                found[host] = align(found[host], content) if host in found else content
        yield pa.record_batch([pa.array(found, pa.string()),
                               pa.array(map(json.dumps, found.values()), pa.string())],
                              names=["host", "wrapper"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            articles = []
            for wrappers in batch["wrappers"].to_pylist():
                whole = json.loads(wrappers[0])
                for other in wrappers[1:]:
                    whole = align(whole, json.loads(other))
                articles.append(article_element(whole))
            yield pa.record_batch([batch["host"], pa.array(articles, pa.string())],
                                  names=["host", "article"])

    return (pages.select("host", "html").mapInArrow(fold, "host string, wrapper string")
            .groupBy("host").agg(F.sort_array(F.collect_set("wrapper")).alias("wrappers"))
            .mapInArrow(join, "host string, article string"))


def extract(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """``pages`` (url, html) with ``main_text`` in place of ``html``."""
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    hosted = pages.drop("main_text").withColumn("host", F.coalesce(host, F.lit("")))
    wrappers = sinks.materialize(spark, infer_wrappers(hosted), work_folder(spark, "wrappers"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [main_text(parse(h.as_py()), a) for h, a in zip(
                batch["html"], batch["article"].to_pylist())]
            yield batch.drop_columns(["html", "article"]).append_column(
                "main_text", pa.array(texts, pa.string()))

    joined = hosted.join(wrappers, "host", "left").drop("host")
    kept = [f for f in joined.schema if f.name not in ("html", "article")]
    return joined.mapInArrow(run, StructType([*kept, *StructType.fromDDL("main_text string")]))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract(spark, pages).select("page_id", "url", F.col("main_text").alias("text"),
                                        F.char_length("main_text").cast("long").alias("n_chars"))
