"""Main text of web pages: site templates are found by counting and removed.

Every block element of a page is hashed with all that it holds.  Spark counts
on how many different pages of a host each hash occurs; elements that recur on
many of them are the site's template and are deleted.  What is left of the
article is the page's text.  Elements that declare their role (navigation,
footers, forms, adverts, comments and the like) are left out even on hosts with
few pages, unless they hold the article.

Blocks are joined by an empty line; white space inside a block becomes one
space; character references are decoded.  Rows: a null or empty page has the
text ""; a null url is a host of its own; every repeated page gets its row, but
counts once for its host.  Malformed markup declarations count as comments.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubelens.session import stored

# An element is template if it is on so many pages of the host, and on this share of them.
TEMPLATE_PAGES = 5
TEMPLATE_SHARE = 0.3
# Up to so many hosts their templates go to every task; beyond, hosts are split in PARTS.
HOSTS, PARTS = 20_000, 64

SILENT = frozenset("head script style noscript template nav header footer aside form button select textarea "
                   "menu dialog iframe object svg math canvas video audio".split())
MAIN = frozenset(("article", "main"))
CONTAINERS = SILENT | MAIN | frozenset("html body div section ul ol dl table figure fieldset details center".split())
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th blockquote pre address figcaption caption hr "
                                "summary thead tbody tfoot".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Parts of class names, ids and roles; inside an article only whole names count.
ROLES = frozenset("ad ads advert adverts advertisement sponsored promo banner sidebar menu nav navbar navigation "
                  "breadcrumb breadcrumbs header footer cookie cookies consent notice notices newsletter subscribe popup "
                  "modal share social related comment comments disqus respond complementary contentinfo search".split())
# "with-sidebar" tells of a page's layout, not of the element's own role.
LAYOUT = re.compile(r"^(?:with|has|no|without)[_-]")
POSTS = frozenset("post entry hentry article story content main".split())


def names_of(attrs: list[tuple[str, str | None]]) -> list[str]:
    return [name for key, value in attrs if key in ("class", "id", "role") and value for name in value.lower().split()]


def has_role(names: list[str], whole: bool) -> bool:
    return any(name in ROLES or (not whole and not LAYOUT.match(name) and not ROLES.isdisjoint(re.split("[_-]", name)))
               for name in names)


class Element:
    __slots__ = ("tag", "hash", "post", "main", "number", "filled")

    def __init__(self, tag: str, post: bool, number: int):
        self.tag, self.post, self.main, self.number = tag, post, tag in MAIN, number
        self.hash, self.filled = xxhash.xxh64_intdigest(tag), False


class PageParser(HTMLParser):
    """Collects blocks of text, each with the containers around it, and the containers' hashes."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[Element] = []
        self.hashes: dict[int, int] = {}
        self.blocks: list[tuple[str, tuple[int, ...], bool]] = []
        self.pieces: list[str] = []
        self.count = 0
        self.silent: set[int] = set()  # elements left out for their role
        self.holders: set[int] = set()  # elements around an article
        self.muted = False  # inside a paragraph or the like that is left out

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        self.pieces.clear()
        if not text:
            return
        if self.open:
            self.fold(self.open[-1], xxhash.xxh64_intdigest(text))
        if self.muted:
            return
        self.blocks.append((text, tuple(e.number for e in self.open), any(e.main for e in self.open)))

    @staticmethod
    def fold(element: Element, inner: int) -> None:
        element.hash = xxhash.xxh64_intdigest(f"{element.hash} {inner}")
        element.filled = True

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.pieces.append(" ")
        if tag not in BLOCKS:
            return
        self.end_block()
        names = names_of(attrs)
        self.muted = tag not in CONTAINERS and has_role(names, whole=True)
        if tag not in CONTAINERS:
            return
        within = any(e.main for e in self.open)
        # A heading group inside the article or post belongs to it.
        heading = tag == "header" and (within or any(e.post for e in self.open))
        self.count += 1
        self.open.append(Element(tag, not POSTS.isdisjoint(names), self.count))
        if tag in MAIN:
            self.holders.update(e.number for e in self.open)
        elif (tag in SILENT and not heading) or (tag not in ("html", "body") and has_role(names, within)):
            self.silent.add(self.count)

    def handle_endtag(self, tag):
        if tag not in BLOCKS:
            return
        self.end_block()
        self.muted = False
        if tag in CONTAINERS and any(e.tag == tag for e in self.open):
            while self.close_last().tag != tag:
                pass

    def close_last(self) -> Element:
        element = self.open.pop()
        if element.filled:
            if element.tag not in MAIN and element.tag not in ("html", "body"):
                self.hashes[element.number] = element.hash - 2**63
            if self.open:
                self.fold(self.open[-1], element.hash)
        return element

    def handle_data(self, data):
        self.pieces.append(data)

    def parse_marked_section(self, i, report=1):
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else len(self.rawdata)

    def finish(self) -> None:
        self.close()
        self.end_block()
        while self.open:
            self.close_last()


def parse(html: str | None) -> PageParser:
    page = PageParser()
    page.feed(html or "")
    page.finish()
    return page


def text_without(page: PageParser, templates: set[int]) -> str:
    """The page's article (or all of it, if none is marked) without the template elements."""
    dropped = {number for number, found in page.hashes.items() if found in templates}
    blocks = [block for block in page.blocks if page.silent.isdisjoint(block[1])]
    main = any(inside for _, _, inside in blocks)
    if not main and page.holders:
        # The only article lies in an element with such a role, like a form around the page.
        inner = [block for block in page.blocks if block[2] and (page.silent - page.holders).isdisjoint(block[1])]
        blocks, main = inner or blocks, bool(inner)
    return "\n\n".join(text for text, around, inside in blocks
                       if (inside or not main) and dropped.isdisjoint(around))


def element_hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"host": batch["host"], "page": [xxhash.xxh64_intdigest(html or "") - 2**63 for html in batch["html"]],
                            "elements": [sorted(set(parse(html).hashes.values())) for html in batch["html"]]})


def page_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [text_without(parse(html), set() if found is None else set(found))
                 for html, found in zip(batch["html"], batch["templates"])]
        yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts})


def host_templates(pages: DataFrame) -> DataFrame:
    """Per host of ``pages`` (host, html): the hashes of its template elements."""
    counted = pages.select("host", "html").mapInPandas(element_hashes, "host string, page long, elements array<long>")
    # A null element counts the host's pages along with its elements.
    elements = counted.select("host", "page", F.explode(F.concat(F.array(F.lit(None).cast("long")), "elements")).alias("element"))
    seen = elements.distinct().groupBy("host", "element").agg(F.count("*").alias("pages")).where(
        (F.col("pages") >= TEMPLATE_PAGES) | F.col("element").isNull())
    sizes = seen.where("element is null").select(F.col("host").alias("of"), F.col("pages").alias("all_pages"))
    recurring = seen.where("element is not null").join(sizes, F.col("host") == F.col("of"))
    # At most 1 / TEMPLATE_SHARE times the elements of a page remain for a host.
    return (recurring.where(F.col("pages") >= TEMPLATE_SHARE * F.col("all_pages"))
            .groupBy(F.col("host").alias("of")).agg(F.collect_set("element").alias("templates")))


def main_text(pages: DataFrame) -> DataFrame:
    """Per page (page_id, url, html): page_id, url and text."""
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    hosted = pages.select("page_id", "url", "html", host.alias("host"))
    templates = stored(host_templates(hosted))
    if templates.count() <= HOSTS:
        joined = hosted.join(F.broadcast(templates), F.col("host") == F.col("of"), "left")
    else:
        part = F.pmod(F.xxhash64("page_id"), F.lit(PARTS)).cast("int")
        spread = templates.withColumn("of_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
        joined = hosted.withColumn("part", part).join(
            spread, (F.col("host") == F.col("of")) & (F.col("part") == F.col("of_part")), "left")
    return joined.select("page_id", "url", "html", "templates").mapInPandas(
        page_texts, "page_id long, url string, text string")
