"""Main text of web pages by composite text density.

Menus, link lists and notices have many tags for few characters, and most of their
characters stand in links. Every element gets a density: characters per tag, lowered by
the share of link text. The element whose children's densities add up highest holds
the article. The lowest density on the way from it up to the body is the threshold
above which neighbouring blocks belong to the article too.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text stands in its own block; others run on in the line.
BLOCKS = frozenset(
    "address article aside blockquote body br caption dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main nav ol option p pre section summary table tbody td tfoot th thead tr ul".split())
# Elements that never hold the article's text.
LEFT_OUT = frozenset(
    "aside button canvas datalist dialog footer form head iframe input menu nav noscript object option script select style "
    "svg template textarea title video audio".split())
ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search".split())
# Words of class and id names that mark what stands around an article, but not where they name a layout, as in has-sidebar.
_WORD = r"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bwith[_-])(?<!\bwithout[_-])(?<!\bno[_-])(?:{})(?:$|[\s_-])"
MARKS = re.compile(_WORD.format(
    r"ads?|advert\w*|breadcrumbs?|comments?|disqus|newsletter|pagination|promo\w*|related|respond|share|sharing|social|sponsor\w*|"
    r"subscribe"), re.IGNORECASE)
# These may also name a frame around the whole page.
FRAMES = re.compile(_WORD.format(
    r"banner|cookies?|consent|footer|menu|modal|nav\w*|notice|popup|side-?bar|toolbar|widget"), re.IGNORECASE)
# Elements whose id is an anchor named for what the text says.
ANCHORS = frozenset("h1 h2 h3 h4 h5 h6 section p li dt dd".split())
UNSEEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# An open element of these ends where one of the others starts.
CLOSED_BY = {"p": BLOCKS - {"br"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"},
             "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
# Elements that may stand in the page's head; text or any other element ends a head left open.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
# The same by the element that starts.
CLOSES = {tag: [above for above, ends in CLOSED_BY.items() if tag in ends] for tag in frozenset().union(*CLOSED_BY.values())}
# Elements that an end tag or an implied end doesn't reach beyond.
WALLS = frozenset("html body table td th article section div main ul ol dl blockquote".split())


class Element:
    """An element with its parts in page order: texts and elements."""

    __slots__ = ("tag", "parts", "within", "left_out", "may_frame", "chars", "tags", "link_chars", "link_tags", "density", "sum")

    def __init__(self, tag: str, attrs: dict[str, str | None], above: Element | None = None):
        self.tag, self.parts = tag, []
        # Which of the two elements that hold articles this one stands in.
        self.within = above.within | {above.tag} & {"article", "main"} if above else frozenset()
        names = attrs.get("class") or ""
        if tag not in ANCHORS:
            names += f" {attrs.get('id') or ''}"
        # Page and article may be named for what they carry; an article in another is a comment or a teaser.
        named = tag not in ("html", "body", "article", "main") or tag == "article" and tag in self.within
        marked = (tag in LEFT_OUT - {"form"} or (attrs.get("role") or "").lower() in ROLES or "hidden" in attrs
                  or attrs.get("aria-hidden") == "true" or bool(UNSEEN.search(attrs.get("style") or ""))
                  # An article's own header holds its title; others are the site's.
                  or tag == "header" and not self.within
                  or named and bool(MARKS.search(names)))
        self.may_frame = not marked and (tag == "form" or named and bool(FRAMES.search(names)))
        self.left_out = marked or self.may_frame

    def is_in_article(self) -> bool:
        return self.tag == "article" or "article" in self.within

    def is_link_list(self) -> bool:
        """Whether this is a menu without a mark: a list of three or more links and nothing else."""
        return self.tag in ("ul", "ol") and self.link_tags >= 3 and self.chars == self.link_chars


class PageParser(HTMLParser):
    """Builds the element tree; missing and stray end tags are mended as browsers do, roughly.

    ``places`` holds where the open elements of each tag stand and ``walls`` where those of WALLS do, so that no tag takes a
    walk through all of them.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("html", {})
        self.open = [self.root]
        self.places: dict[str, list[int]] = {}
        self.walls = [0]

    def last_open(self, tags: Iterable[str]) -> int:
        """The innermost open element of these tags; 0 if there is none."""
        return max((self.places[t][-1] for t in tags if self.places.get(t)), default=0)

    def close_from(self, at: int) -> None:
        while len(self.open) > at:
            self.places[self.open.pop().tag].pop()
        while self.walls[-1] >= at:
            self.walls.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        ended = self.last_open(CLOSES.get(tag, ()) if tag in IN_HEAD else (*CLOSES.get(tag, ()), "head"))
        # What stands in a noscript or template belongs to it, in the head too; only the body ends one left open.
        if ended and ended >= max(self.walls[-1], 0 if tag == "body" else self.last_open(("noscript", "template"))):
            self.close_from(ended)
        element = Element(tag, dict(attrs), self.open[-1])
        self.open[-1].parts.append(element)
        if tag not in EMPTY:
            self.places.setdefault(tag, []).append(len(self.open))
            if tag in WALLS:
                self.walls.append(len(self.open))
            self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        at = self.last_open([tag])
        if at and (tag in WALLS or at > self.walls[-1]):
            self.close_from(at)

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self.close_from(len(self.open) - 1)
        self.open[-1].parts.append(data)


def keep_frames(root: Element) -> None:
    """Take back the mark of elements that hold most of the page's text outside links: they are frames around the page."""
    found = [(root, -1, False)]
    for at, (element, _, link) in enumerate(found):
        found += [(p, at, link or p.tag == "a") for p in element.parts
                  if not isinstance(p, str) and (p.may_frame or not p.left_out)]
    plain = [0 if link else sum(len(p.strip()) for p in element.parts if isinstance(p, str)) for element, _, link in found]
    for at in range(len(found) - 1, 0, -1):
        plain[found[at][1]] += plain[at]
    for (element, _, _), chars in zip(found, plain):
        if element.may_frame and 2 * chars > plain[0]:
            element.left_out = False


def in_order(root: Element) -> list[tuple[Element, int]]:
    """Elements below and including ``root`` that may hold article text, with the index of their parent, parents first."""
    found = [(root, -1)]
    for at, (element, _) in enumerate(found):
        found += [(p, at) for p in element.parts if not isinstance(p, str) and not p.left_out]
    return found


def measure(elements: list[tuple[Element, int]]) -> None:
    """Set each element's density and the sum of its children's densities."""
    for element, _ in elements:
        element.chars = sum(len(p.strip()) for p in element.parts if isinstance(p, str))
        element.tags = element.link_chars = element.link_tags = 0
        element.sum = 0.0
    for element, parent in reversed(elements):
        if element.tag == "a":
            element.link_chars, element.link_tags = element.chars, element.tags + 1
        if parent >= 0:
            above = elements[parent][0]
            above.chars += element.chars
            above.tags += element.tags + 1
            above.link_chars += element.link_chars
            above.link_tags += element.link_tags
    page = elements[0][0]
    page_links = page.link_chars / max(page.chars, 1)
    for element, parent in reversed(elements):
        chars, links = element.chars, element.link_chars
        per_tag = chars / max(element.tags, 1)
        # A logarithm whose base grows with the share of links: near 1 for plain text, small for link lists.
        base = math.log(chars / max(chars - links, 1) * links + page_links * chars + math.e)
        inner = chars / max(links, 1) * max(element.tags, 1) / max(element.link_tags, 1)
        element.density = per_tag * math.log(max(inner, 1.0)) / math.log(base + 1.0) if chars else 0.0
        if parent >= 0:
            elements[parent][0].sum += element.density


def article_parts(root: Element) -> list[Element]:
    """The elements that make up the article, in page order."""
    elements = in_order(root)
    measure(elements)
    rank = lambda i: (elements[i][0].sum, -i)
    best = max(range(len(elements)), key=rank)
    if not elements[best][0].sum:
        return [root]
    articles = [i for i, (e, _) in enumerate(elements) if e.tag == "article" and "article" not in e.within]
    if not elements[best][0].is_in_article() and 2 * sum(elements[i][0].chars for i in articles) > root.chars:
        # Several short articles side by side: their common parent adds them up, but one of them is the page's.
        best = max((i for i, (e, _) in enumerate(elements) if e.is_in_article()), key=rank)
    # The way up to the body; an article element on it holds the whole article.
    way = [best]
    while elements[way[-1]][1] >= 0:
        way.append(elements[way[-1]][1])
    marked = [i for i in way if elements[i][0].tag in ("article", "main")]
    if marked:
        inner = [i for i in marked if elements[i][0].tag == "article"]
        # Where several articles share the page's main element, only the one chosen counts.
        return [elements[(inner if len(articles) > 1 and inner else marked)[-1]][0]]
    for element, _ in elements:
        element.left_out |= element.is_link_list()
    # The page's own html element stands in the parser's; without a body the inner one takes the body's place.
    at = max((n for n, i in enumerate(way) if elements[i][0].tag == "body"),
             default=next((n for n, i in enumerate(way) if elements[i][0].tag == "html"), len(way) - 1))
    # A single element around the rest of the page is judged by what stands in it.
    while at and not any(isinstance(p, str) and p.strip() or not isinstance(p, str) and not p.left_out and p.chars
                         and p is not elements[way[at - 1]][0] for p in elements[way[at]][0].parts):
        at -= 1
    top = elements[way[at]][0]
    if not at:
        return [top]
    threshold = min(elements[i][0].density for i in way[:at + 1])
    inner = elements[way[at - 1]][0]
    # The article's title may stand outside the element that holds its text.
    return [p for p in top.parts if not isinstance(p, str) and not p.left_out
            and (p is inner or p.density >= threshold or p.tag == "h1")]


def block_text(parts: list[Element]) -> str:
    """Text of the elements: white space within a block as one space, blocks joined by one space."""
    pieces: list[str] = []
    waiting: list[Element | str] = list(reversed(parts))
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            pieces.append(part)
        elif not part.left_out:
            edge = [" "] if part.tag in BLOCKS else []
            waiting += [*edge, *reversed(part.parts), *edge]
    return " ".join("".join(pieces).split())


def main_text(html: str | None) -> str:
    """The article of one page; empty for a NULL page or one without text."""
    parser = PageParser()
    parser.feed(html or "")
    parser.close()
    keep_frames(parser.root)
    return block_text(article_parts(parser.root))


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """page_id, url, ``text`` (the page's main text) and ``n_chars`` of every page, one row per input row."""

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text)

    return pages.select("page_id", "url", run(F.coalesce(F.col(html), F.lit(""))).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
