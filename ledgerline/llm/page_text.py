"""The main text of web pages.

The standard library's parser streams the page's events.  Text is gathered in
lines, one for each block element, together with the number of tags met in
it.  Prose has much text for few tags, menus the reverse, so the ratio of text
to tags, smoothed with a Gaussian over neighbouring lines, separates content
from furniture: two clusters of smoothed ratios give the threshold, and the
region of lines above it is the article.

What a page itself declares is evidence.  Elements such as ``nav`` or
``footer`` are set aside.  So are forms, and elements whose class or id names
adverts, notices or comments, unless they hold nearly all prose of the page:
then they merely wrap the article.  Lines in an ``article`` or ``main`` count as having more
text, and where the ratios find most of such a region to be content, or most of
the page's content in it, its short lines belong to the article, too.  Regions
without much text, such as teasers, do not hide an article that stands elsewhere.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import read_table

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text stands in the middle of a line.
INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements whose text is never shown as text.
UNSHOWN = frozenset("button canvas datalist head iframe noscript object script select style svg template textarea title".split())
#: Elements and roles beside the article.
FURNITURE = frozenset("aside dialog footer header menu nav".split())
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog menu menubar navigation search toolbar".split())
#: First or last words of a class or id that name something beside the article, unless it says that it only has such a thing.
_BESIDE = (
    "ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|header|login|masthead|menu|modal|nav|navbar|navigation|"
    "newsletter|notice|pagination|popup|promo|related|replies|reply|respond|share|sharing|sidebar|signup|skip|social|sponsor(?:ed)?|subscribe|"
    "subscription|toolbar|widget"
)
NAMES = re.compile(rf"(?:^|\s)(?!(?:has|with|no|without|is)[_-])(?:(?:{_BESIDE})(?:[_-]\S*)?|\S*[_-](?:{_BESIDE}))(?=\s|$)", re.IGNORECASE)
CONTENT = frozenset(("article", "main"))
#: End tags that browsers imply: an opening tag closes an open element of these kinds.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
WHITE = re.compile(r"\s+")
SPREAD = 1.0
#: How many times its text a line in a declared region counts for.
DECLARED = 2.0
#: Characters for each tag from which a line is prose, and how many times the other prose a wrapper of the article holds.
PROSE, WRAPS = 30, 5
#: Marked elements inside each other that are told apart; browsers do not nest elements deeper either.
DEEPEST = 512
#: How many times denser than the rest content must be; otherwise all lines are content.
APART = 3.0


class Line(NamedTuple):
    """Text of a line, the tags met in it, its declared region and the innermost marked element around it (0: none)."""

    text: str
    tags: int
    region: int
    mark: int


class PageLines(HTMLParser):
    """Collects the lines of a page, and for each marked element the marked one around it, whether it may wrap the article, and its depth."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int, int]] = []
        self.lines: list[Line] = []
        self.parts: dict[int, list[str]] = {}
        self.marks: list[tuple[int, bool, int]] = [(0, True, 0)]
        self.tags = self.regions = 0

    def _end_line(self) -> None:
        for mark, parts in self.parts.items():
            text = WHITE.sub(" ", "".join(parts)).strip()
            if text:
                self.lines.append(Line(text, max(self.tags, 1), self.open[-1][2] if self.open else 0, mark))
                self.tags = 0
        self.parts = {}

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag not in INLINE:
            self._end_line()
        if tag in VOID:
            return
        if tag in CLOSES and self.open and self.open[-1][0] in CLOSES[tag]:
            self.open.pop()
        _, unshown, region, mark = self.open[-1] if self.open else ("", False, 0, 0)
        own = dict(attrs)
        unshown = unshown or tag in UNSHOWN or "hidden" in own or own.get("aria-hidden") == "true"
        if tag in CONTENT and not region and not unshown:
            self.regions += 1
            region = self.regions
        furniture = tag in FURNITURE or own.get("role") in ROLES
        named = tag not in ("html", "body", *CONTENT) and any(NAMES.search(own.get(name) or "") for name in ("class", "id"))
        if (furniture or named or tag == "form") and self.marks[mark][2] < DEEPEST:
            self.marks.append((mark, not furniture, self.marks[mark][2] + 1))
            mark = len(self.marks) - 1
        self.open.append((tag, unshown, region, mark))

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE:
            self._end_line()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                return
            if tag in INLINE and self.open[at][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not self.open or not self.open[-1][1]:
            self.parts.setdefault(self.open[-1][3] if self.open else 0, []).append(data)

    def finish(self) -> list[Line]:
        """The lines that are not set aside."""
        self.close()
        self._end_line()
        own = [0] * len(self.marks)
        for line in self.lines:
            own[line.mark] += len(line.text) * (len(line.text) >= PROSE * line.tags)
        shown = {0}
        while True:
            # the outermost element set aside around each mark, 0 for shown ones and None inside furniture
            tops: list[int | None] = [0]
            prose = [own[0]] + [0] * (len(own) - 1)
            for mark, (outer, may_wrap, _) in enumerate(self.marks[1:], 1):
                tops.append(0 if mark in shown else None if not may_wrap else mark if tops[outer] == 0 else tops[outer])
                if tops[mark] is not None:
                    prose[tops[mark]] += own[mark]
            most = max(range(len(prose)), key=lambda m: prose[m] * (m > 0))
            if prose[most] <= WRAPS * prose[0] or most == 0:
                return [line for line in self.lines if line.mark in shown]
            shown.add(most)


def smoothed(values: np.ndarray, spread: float = SPREAD) -> np.ndarray:
    """``values`` after a Gaussian blur over neighbours."""
    reach = int(3 * spread)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / spread) ** 2)
    around = np.convolve(np.ones(len(values)), weights, "full")[reach : reach + len(values)]
    return np.convolve(values, weights, "full")[reach : reach + len(values)] / around


def cluster_threshold(values: np.ndarray) -> float:
    """The middle between two clusters of ``values`` (logarithms), or their least if the clusters are not far apart."""
    low, high = float(values.min()), float(values.max())
    while high - low > 1e-9:
        upper = values >= (low + high) / 2
        moved = float(values[~upper].mean()), float(values[upper].mean())
        if moved == (low, high):
            break
        low, high = moved
    return (low + high) / 2 if high - low > np.log(APART) else float(values.min())


def main_text(html: str | None) -> str:
    """The article of a page as one line; empty if there is none."""
    page = PageLines()
    page.feed(html or "")
    lines = page.finish()
    if not lines:
        return ""
    sizes, tags, regions = np.array([(len(line.text), line.tags, line.region) for line in lines]).T
    ratios = smoothed(np.log1p(np.where(regions > 0, DECLARED, 1.0) * sizes / tags))
    dense = ratios >= cluster_threshold(ratios)
    found = np.bincount(regions, sizes * dense)
    whole = 2 * found >= np.minimum(np.bincount(regions, sizes), found.sum())
    content = np.flatnonzero(dense | (regions > 0) & whole[regions])
    return " ".join(line.text for line in lines[content[0] : content[-1] + 1])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``main_text``; every row and all other columns stay.

    ``pages`` has html.  NULL and empty pages have an empty text.
    """

    def read(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda x: main_text(x if isinstance(x, str) else None)).astype(object)

    return pages.drop("main_text").withColumn("main_text", F.pandas_udf(read, "string")("html"))


def page_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
