"""Main text of web pages by text-to-tag ratio.

A streaming parser cuts a page into lines, one per block of text, and counts the
tags inside each.  Lines of running text have many characters per tag; menus,
link lists and buttons have few.  The ratios are smoothed with a Gaussian, so
that a short paragraph between long ones shares their lot, and the lines above
a threshold show where the content is.  The article around them is then kept as
a whole, without the parts whose markup says that they are something else.  On
pages that do not mark their article, it is what the element around the content
holds, and what stands before and after it up to the next menu.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import ship_package

# Elements that start a new line of text.
BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
                   "form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section select summary table tbody td tfoot th "
                   "thead tr ul".split())
# Elements whose text is never part of an article.
SKIPPED = frozenset("aside button canvas dialog footer form head iframe input menu nav noscript object option script select style svg "
                    "template textarea title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
REGIONS = ("article", "main")
# Words of a class, id or role that mark boilerplate, and words that only say what kind of box it is.
_MARKS = re.compile(r"ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|masthead|menu|modal|nav\w*|newsletter|notices?|"
                    r"pagination|popup|promo\w*|related|replies|reply|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget")
_BOXES = frozenset("area article articles bar block body bottom box button buttons card cards container content count entry form global group header "
                   "holder icon icons inner item items left link links list main middle outer page panel post posts primary right row secondary "
                   "section site slot stories thread top unit user wrap wrapper".split())
_READERS = re.compile(r"comments?|replies|reply|disqus")


def _marked(names: str, words: re.Pattern = _MARKS) -> bool:
    """Whether one of the names is made of boilerplate words and boxes only: ``related-posts`` is, ``related-work`` is not."""
    for name in names.split():
        parts = [part for part in re.split(r"[^a-z]+", name) if part]
        if any(map(words.fullmatch, parts)) and all(part in _BOXES or _MARKS.fullmatch(part) for part in parts):
            return True
    return False


# An open element is closed by a later sibling of these kinds, as browsers do.
_CLOSED_BY = {"p": BLOCKS - {"body", "html"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
              "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}

SIGMA = 1.0
THRESHOLD = 0.5  # of the mean smoothed ratio


@dataclass
class Line:
    text: str
    tags: int
    region: int  # the innermost article, main or other sectioning element around it
    links: int
    linked: int  # characters inside links

    @property
    def in_menu(self) -> bool:
        """Whether the line is mostly links, as those of menus are."""
        return 2 * self.linked > len(self.text)


class _Lines(HTMLParser):
    """Collects a page's lines of text outside skipped elements."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.open: list[tuple[str, bool, int, bool]] = []  # tag, whether it is skipped, its region, whether it is in a link
        self.parts: list[str] = []
        self.tags = self.regions = self.links = self.linked = 0
        self.kinds: dict[int, str] = {0: "page"}
        self.around: dict[int, int] = {}  # the region around each one but the page

    def end_line(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.lines.append(Line(text, self.tags, self.open[-1][2] if self.open else 0, self.links, self.linked))
        self.parts, self.tags, self.links, self.linked = [], 0, 0, 0

    def common(self, one: int, other: int) -> int:
        """The innermost region that holds both; a region's number is above that of the one around it."""
        while one != other:
            one, other = min(one, other), self.around[max(one, other)]
        return one

    def within(self, region: int) -> set[int]:
        """``region`` and all regions inside it."""
        inside = {region}
        for inner in range(region + 1, self.regions + 1):
            if self.around[inner] in inside:
                inside.add(inner)
        return inside

    def handle_starttag(self, tag, attrs):
        if self.open and tag in _CLOSED_BY.get(self.open[-1][0], ()):
            self.end_line()
            self.open.pop()
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        _, skipped, region, linked = self.open[-1] if self.open else ("", False, 0, False)
        names = " ".join(value for name, value in attrs if name in ("class", "id", "role") and value).lower()
        in_article = self.kinds[region] in REGIONS
        skipped |= tag in SKIPPED or tag == "header" and not in_article
        if tag not in ("main", "body", "html"):
            skipped |= _marked(names, _READERS if tag == "article" else _MARKS)
        if tag in REGIONS or tag in ("div", "section", "td") and not in_article:
            self.regions += 1
            self.around[self.regions] = region
            region = self.regions
            self.kinds[region] = tag
        if tag == "a" and not skipped:
            self.links += 1
        self.open.append((tag, skipped, region, linked or tag == "a"))

    def handle_endtag(self, tag):
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                break
            if self.open[at][0] in (*REGIONS, "body", "div", "section", "td") and tag not in BLOCKS:
                break  # a stray end tag of an inline element closes nothing outside its block

    def handle_data(self, data):
        if not (self.open and self.open[-1][1]):
            self.parts.append(data)
            if self.open and self.open[-1][3]:
                self.linked += len(" ".join(data.split()))


def smoothed(values: list[float], sigma: float = SIGMA) -> list[float]:
    """Gaussian smoothing over neighbouring lines."""
    reach = math.ceil(3 * sigma)
    weights = [math.exp(-d * d / (2 * sigma * sigma)) for d in range(reach + 1)]
    out = []
    for i in range(len(values)):
        near = range(max(0, i - reach), min(len(values), i + reach + 1))
        out.append(sum(weights[abs(i - j)] * values[j] for j in near) / sum(weights[abs(i - j)] for j in near))
    return out


def main_text(html: str | None) -> str:
    """The article's blocks, one per line; empty if the page has none."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    lines = parser.lines
    if not lines:
        return ""
    ratios = smoothed([len(line.text) / max(1, line.tags) for line in lines])
    floor = THRESHOLD * sum(ratios) / len(ratios)
    content: Counter[int] = Counter()
    for line, ratio in zip(lines, ratios):
        if ratio >= floor:
            content[line.region] += len(line.text)
    size: Counter[int] = Counter()
    for line in lines:
        size[line.region] += len(line.text)
    marked = [region for region in content if parser.kinds[region] in REGIONS]
    # An article that is content for the lesser part only, such as a list of links beside a text, is none.
    articles = {region for region in marked if 2 * content[region] >= size[region]} or set(marked)
    if articles:
        return "\n".join(line.text for line in lines if line.region in articles)
    first, last = _unmarked_article(parser, content)
    return "\n".join(line.text for line in lines[first:last + 1])


def _unmarked_article(parser: _Lines, content: Counter[int]) -> tuple[int, int]:
    """The first and last line of the article of a page without an article element.

    The regions with a fair share of the content show where it is.  All that
    the innermost region around them holds belongs to it, however short, and so
    do the lines before and after, up to a menu.  A single link is no menu.
    """
    lines = parser.lines
    most = max(content.values())
    cluster = {region for region, chars in content.items() if chars >= 0.2 * most}
    around = reduce(parser.common, sorted(cluster, reverse=True))
    within = parser.within(around) if around else cluster
    held = [i for i, line in enumerate(lines) if line.region in within]
    first, last = held[0], held[-1]

    def menu(i: int) -> bool:
        beside = lines[max(0, i - 1):i] + lines[i + 1:i + 2]
        return lines[i].in_menu and (lines[i].links > 1 or any(line.in_menu for line in beside))

    while first > 0 and not menu(first - 1):
        first -= 1
    while last < len(lines) - 1 and not menu(last + 1):
        last += 1
    return first, last


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``; a null page has an empty one.

    Character references are decoded and white space within a block is one
    space.  A column ``text`` of the input is replaced.
    """
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(html) for html in batch], dtype=object)

    return pages.withColumn("text", extracted("html"))
