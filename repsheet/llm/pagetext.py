"""Extract the main text of web pages by a style tree of each site.

The pages of a site share a layout: the same branches of elements return on page after page. The trees of all pages of a
host are merged branch by branch, and a branch matters as much as its layout or its content varies between pages,
measured as entropy: 1 if every page has its own, 0 if all have the same. What a branch is for, by its tag, role or
names, weighs in: menus, adverts or comments don't matter however much they vary. Branches of low importance are removed
from each page, and what is left of its article, or of the whole page where no article is marked, is its text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from repsheet.llm.tables import corpus_table
from repsheet.operators.ranges import checkpointed

IMPORTANT = 0.3  # importance from which on a branch stays
FEWEST = 10  # pages of a site from which on repetition tells something
SHARE = 100  # a branch belongs to the layout of a site if at least one page in so many has it
BROADCAST = 2_000_000  # branches of all sites that each task may hold

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNREAD = frozenset("script style title template iframe object svg canvas audio video textarea select datalist".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup html legend li main menu nav ol p pre search section summary table tbody td tfoot th "
    "thead tr ul".split())
# Elements that a start tag closes if they are open within the nearest of the elements after them
CLOSES = {"li": (("li",), ("ul", "ol", "menu", "dir")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
          "tr": (("tr",), ("table",)), "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table"))}
PLAIN = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre br a b i u s em strong small span sub sup code q cite abbr mark time font".split())

FURNITURE_TAGS = frozenset("nav footer aside form button noscript dialog menu search".split())
FURNITURE_ROLES = frozenset(
    "navigation banner contentinfo complementary search form dialog alertdialog alert menu menubar toolbar".split())
FURNITURE_NAMES = frozenset(
    "ad ads adsense advert adverts advertisement advertising banner sponsor sponsored promo promotion sidebar menu nav navbar "
    "navigation breadcrumb breadcrumbs pagination pager toolbar footer masthead copyright cookie cookies consent gdpr notice "
    "notices alert popup modal overlay newsletter subscribe subscription signup login share sharing social related recommended "
    "comment comments disqus respond reply replies widget".split())
COMMENT_NAMES = frozenset("comment comments disqus reply replies respond related recommended teaser ad ads sponsored".split())

_NAME = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_DIGITS = re.compile("[0-9]+")
_CUT = re.compile("<[A-Za-z/!?]")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


class Element:
    """An element of a page; its text is ``page.parts[first:end]``."""

    __slots__ = ("tag", "parent", "names", "branch", "weight", "first", "end", "children")

    def __init__(self, tag: str, parent: Element | None, attributes: dict[str, str | None], first: int) -> None:
        self.tag, self.parent, self.first, self.end = tag, parent, first, first
        self.children: list[str] = []
        label = f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
        role = (attributes.get("role") or "").lower()
        self.names = frozenset(word.lower() for word in _NAME.findall(label)) if label != " " else frozenset()
        style = tag
        if label != " " or role:
            style = f"{tag} {_DIGITS.sub('#', label)} {role}"
        elif tag not in PLAIN and parent:
            style = f"{tag} {parent.children.count(tag)}"
        # Elements without a style of their own belong to the branch around them.
        self.branch = None if style in PLAIN else xxh64_intdigest(style, parent.place() if parent else 0) >> 1
        if parent and (not parent.children or parent.children[-1] != tag or tag not in PLAIN):
            parent.children.append(tag)
        hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true" or _HIDDEN.search(attributes.get("style") or "")
        self.weight = float(not (hidden or tag in FURNITURE_TAGS or role in FURNITURE_ROLES or self.names & FURNITURE_NAMES))

    def place(self) -> int:
        element: Element | None = self
        while element and element.branch is None:
            element = element.parent
        return element.branch if element else 0

    def around(self) -> Iterator[Element]:
        element = self.parent
        while element:
            yield element
            element = element.parent


class Page(HTMLParser):
    """The elements of a page in order, and its text in parts; None stands between blocks."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.parts: list[str | None] = []
        self.elements = [Element("page", None, {}, 0)]
        self.open = self.elements[:]
        self.unread = 0
        self.feed(html)
        if _CUT.match(self.rawdata):  # the page ends within a tag or comment
            self.rawdata = ""
        self.close()
        self._leave(0)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag in ("br", "hr"):
                self.parts.append(" " if tag == "br" else None)
            return
        if tag in BLOCKS:
            self._close(("p",), ("article", "aside", "td", "th", "table", "div", "li", "section", "blockquote"))
            if tag in CLOSES:
                self._close(*CLOSES[tag])
            self.parts.append(None)
        element = Element(tag, self.open[-1], dict(attrs), len(self.parts))
        self.elements.append(element)
        self.open.append(element)
        self.unread += tag in UNREAD

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # the slash means nothing in HTML, except in drawings and formulas, whose elements hold no text then
        self.handle_starttag(tag, attrs)
        if tag not in BLOCKS and tag not in VOID:
            self._leave(len(self.open) - 1)

    def handle_endtag(self, tag: str) -> None:
        block = tag in BLOCKS or tag in UNREAD
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at].tag == tag:
                self._leave(at)
                return
            if not block and self.open[at].tag in BLOCKS:
                break
        if tag in BLOCKS:
            self.parts.append(None)

    def handle_data(self, data: str) -> None:
        if not self.unread:
            self.parts.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Marked sections are comments in HTML and end with the first ``>``."""
        return self.rawdata.find(">", i) + 1 or -1

    def _close(self, tags: tuple[str, ...], within: tuple[str, ...]) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at].tag in tags:
                self._leave(at)
                return
            if self.open[at].tag in within:
                return

    def _leave(self, depth: int) -> None:
        for element in reversed(self.open[depth:]):
            element.end = len(self.parts)
            self.unread -= element.tag in UNREAD
            if element.tag in BLOCKS:
                self.parts.append(None)
        del self.open[depth:]

    def text(self, element: Element) -> str:
        return " ".join("".join(part or " " for part in self.parts[element.first:element.end]).split())

    def articles(self) -> list[Element]:
        """The elements that hold the article, or none if the page marks none."""
        for tag in ("article", "main"):
            marked = [e for e in self.elements if e.tag == tag and not e.names & COMMENT_NAMES]
            marked = [e for e in marked if not any(outer.tag == tag for outer in e.around())]
            free = [e for e in marked if all(outer.weight for outer in e.around())]
            if marked:
                return free or marked
        return []

    def wholes(self, articles: list[Element]) -> set[int]:
        """Elements that are never judged: the whole page, the articles and what is around them."""
        return {id(e) for e in self.elements if e.tag in ("page", "html", "body")} | {
            id(outer) for article in articles for outer in (article, *article.around())}

    def main_text(self, low: frozenset[int]) -> str:
        """Text of the article without branches that are unimportant by themselves or on this site (``low``)."""
        articles = self.articles()
        whole = self.wholes(articles)
        keep = bytearray(len(self.parts))
        for element in articles or self.elements[:1]:
            keep[element.first:element.end] = b"\1" * (element.end - element.first)
        for element in self.elements:
            furniture = not element.weight or element.branch in low or element.tag == "header" and not articles
            if furniture and id(element) not in whole:
                keep[element.first:element.end] = bytes(element.end - element.first)
        blocks, block = [], []
        for part, kept in zip([*self.parts, None], [*keep, 1]):
            if part is None:
                text = " ".join("".join(block).split())
                if text:
                    blocks.append(text)
                block = []
            elif kept:
                block.append(part)
        return "\n\n".join(blocks)


def _branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows: list[tuple[str, int, int, float, int, int]] = []
        for site, html in zip(batch.column("site").to_pylist(), batch.column("html")):
            page = Page(html.as_py() or "")
            articles = page.articles()
            whole = page.wholes(articles)
            story = xxh64_intdigest(" ".join(map(page.text, articles or page.elements[:1]))) >> 1
            rows.append((site, story, 0, 1.0, 0, 0))
            rows += [(site, story, e.branch, e.weight, xxh64_intdigest(" ".join(e.children)) >> 1, xxh64_intdigest(page.text(e)) >> 1)
                     for e in page.elements if e.branch and id(e) not in whole and e.tag not in UNREAD]
        columns = list(zip(*rows)) or [()] * 6
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (
                pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()))],
            names=["site", "story", "branch", "weight", "layout", "content"])


def site_branches(pages: DataFrame) -> DataFrame:
    """The merged trees of all sites: ``site``, ``branch``, ``n`` (its elements), ``pages`` of the site, ``importance``.

    Pages with the same story count as one.
    ``pages`` has the columns ``site`` and ``html``. Branches that hold an article are left out.
    """
    found = pages.select("site", "html").mapInArrow(
        _branches, "site string, story long, branch long, weight double, layout long, content long")
    # copies of a story count once, or they would look like a part of the layout
    found = found.groupBy("site", "story", "branch", "layout", "content").agg(F.min("weight").alias("weight"))
    seen = found.select("site", "branch", "weight", F.posexplode(F.array("layout", "content")).alias("kind", "value")).groupBy(
        "site", "branch", "kind", "value").agg(F.count("*").alias("n"), F.min("weight").alias("weight"))
    # entropy of the values in units of that of all being different
    spread = 1 - F.sum(F.col("n") * F.log("n")) / (F.sum("n") * F.log(F.sum("n")))
    entropy = F.when(F.sum("n") >= FEWEST, spread).otherwise(1.0)
    branches = seen.groupBy("site", "branch", "kind").agg(F.sum("n").alias("n"), entropy.alias("entropy"), F.min("weight").alias(
        "weight")).groupBy("site", "branch").agg(F.max("n").alias("n"), (F.min("weight") * F.max("entropy")).alias("importance"))
    branches = checkpointed(branches)
    sizes = branches.filter("branch = 0").select("site", F.col("n").alias("pages"))
    return branches.filter("branch <> 0").join(sizes, "site")


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [Page(html.as_py() or "").main_text(frozenset(low or ()))
                 for html, low in zip(batch.column("html"), batch.column("low").to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            names=["page_id", "url", "text", "n_chars"])


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for each row of ``pages`` (``page_id``, ``url`` and ``html``).

    Character references are decoded, white space within a block becomes one space, and blocks are joined by an empty
    line. A null or empty page has an empty text. Repeated rows give one row each, and broken markup is read as browsers do
    where that matters for text. Pages without a host form one site.
    """
    site = F.lower(F.regexp_extract(F.coalesce(F.col("url").cast("string"), F.lit("")), r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1))
    pages = pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"),
                         site.alias("site"))
    # No site has more than SHARE times the branches of an average page here.
    low = checkpointed(site_branches(pages).filter((F.col("importance") < IMPORTANT) & (F.col("n") * SHARE >= F.col("pages"))).groupBy(
        "site").agg(F.collect_list("branch").alias("low")))
    held = low.agg(F.sum(F.size("low") + 1)).first()[0] or 0
    joined = pages.join(F.broadcast(low) if held <= BROADCAST else low, "site", "left")
    kind = pages.schema["page_id"].dataType.simpleString()
    return joined.select("page_id", "url", "html", "low").mapInArrow(
        _texts, f"page_id {kind}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """Main texts of the table ``pages``."""
    return main_texts(corpus_table(spark, location, "pages"))
