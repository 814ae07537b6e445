"""Extract the main text of web pages as the best-scoring stretch of the page.

A page is read as a sequence of words and tags.  Words score positive, tags negative, and
one linear scan finds the contiguous stretch with the highest sum.  Tag weights come from
labelled pages, those that mark their content with one ``article`` or ``main`` element:
tags that mostly stand outside it cost more.  Menus, scripts and the like are taken out
first, wherever they stand.  So are forms and elements that their class names as notices,
sidebars or comments, but not if the page marks no content and they hold most of its words.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import accumulate
from math import log
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.common import executors_ready, only

SAMPLE_PAGES = 2_000
"""About so many pages are read for the tag weights."""
MAX_TAGS = 5_000
"""So many of the most frequent tags get a weight of their own."""
TAG_COST = 0.1
UNKNOWN_COST = 1.0

CONTENT = frozenset({"article", "main"})
# Elements that hold no article text.
NEVER = frozenset(
    "script style noscript template head title nav aside footer button select textarea input iframe object svg canvas dialog menu".split()
)
# What may stand in a head; any other tag ends it.
IN_HEAD = frozenset("base basefont bgsound link meta title noscript noframes style script template head".split())
# Words in a class, id or role that name what surrounds an article.
AROUND = frozenset(
    "ad ads advert advertisement sponsor sponsored banner promo popup modal overlay nav navbar navigation menu breadcrumb breadcrumbs "
    "sidebar aside footer header masthead cookie cookies consent notice notices alert comment comments respond disqus share social "
    "related recommended newsletter subscribe signup login search pagination widget toolbar complementary contentinfo".split()
)
COMMENTS = frozenset("comment comments respond disqus".split())
# With one of these words a name tells how the page is laid out, as in "no-sidebar".
LAYOUT = frozenset("no not non has have with without is on off open opened closed enabled disabled active hidden visible".split())
# Words that mark a container of the content; its header holds the title.
INSIDE = frozenset("article content main body text story entry post page".split())
HEADERS = frozenset("header masthead banner".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time "
    "tt u var wbr".split()
)
# Start tags that end an open paragraph, and those that end an open element of the same kind.
AFTER_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p "
    "pre section table ul".split()
)
AFTER_ITEM = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "option": ("option",),
    "tr": ("tr",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tbody": ("thead", "tbody"),
}
ITEM_PARENTS = frozenset("ul ol menu dl select table article main".split())
_WORDS = re.compile(r"[a-z]+")


def _surrounds(names: list[str]) -> bool:
    """Whether one of an element's class names, ids and roles says that it surrounds the content."""
    found = False
    for name in names:
        words = frozenset(_WORDS.findall(name))
        if len(words) == 1 and words <= INSIDE:
            return False
        around = words & AROUND
        found |= bool(around) and not words & LAYOUT and not (around <= HEADERS and words & INSIDE)
    return found


class _Element(NamedTuple):
    """An open element.  If it is in doubt, its text goes unless the page has no other."""

    tag: str
    name: str
    around: bool = False
    comments: bool = False
    content: bool = False
    doubt: tuple[int, int] | None = None
    """The steps and words before it."""


class PageReader(HTMLParser):
    """Turns a page into steps: ("tag", name, in content) and ("text", text, in content)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.steps: list[tuple[str, str, bool]] = []
        self.open: list[_Element] = []
        self.count: Counter[str] = Counter()
        self.around = self.comments = self.content = self.contents = 0
        self.words = 0
        # Elements in doubt: first step, end, words.
        self.doubts: list[tuple[int, int, int]] = []

    def _settle(self, element: _Element):
        if element.doubt:
            start, before = element.doubt
            self.doubts.append((start, len(self.steps), self.words - before))

    def close(self):
        super().close()
        for element in self.open:
            self._settle(element)
        depth = [0] * (len(self.steps) + 1)
        for start, end, words in self.doubts:
            if self.contents or 2 * words <= self.words:
                depth[start] += 1
                depth[end] -= 1
        self.steps = [step for step, gone in zip(self.steps, accumulate(depth)) if not gone]

    def _end_before(self, tag: str):
        """End elements whose end tag may be left out before this start tag."""
        if tag == "body" or (self.open and self.open[-1].tag == "head" and tag not in IN_HEAD):
            self.handle_endtag("head")
        if tag in AFTER_PARAGRAPH and self.count["p"]:
            above = next((e.tag for e in reversed(self.open) if e.tag not in INLINE), None)
            if above == "p":
                self.handle_endtag("p")
        items = AFTER_ITEM.get(tag, ())
        if any(self.count[item] for item in items):
            above = next((e.tag for e in reversed(self.open) if e.tag in items or e.tag in ITEM_PARENTS), None)
            if above in items:
                self.handle_endtag(above)

    def handle_starttag(self, tag, attrs):
        self._end_before(tag)
        values = {k: (v or "").lower() for k, v in attrs if k in ("class", "id", "role", "style", "aria-hidden")}
        names = [name for k in ("class", "id", "role") for name in values.get(k, "").split()]
        kind = values.get("class", "").split()
        name = f"{tag}.{kind[0]}" if kind else tag
        comments = tag not in ("html", "body") and _surrounds(names) and any(COMMENTS & set(_WORDS.findall(n)) for n in names)
        comments = comments or self.comments > 0
        is_content = tag in CONTENT and not comments
        if is_content and not self.content:
            # Content never lies in a menu or notice; one that was not closed ends here.
            for element in self.open:
                self._settle(element)
            self.open = [_Element(e.tag, e.name) for e in self.open]
            self.around = 0
            self.contents += 1
        hidden = any(k == "hidden" for k, _ in attrs) or values.get("aria-hidden") == "true"
        hidden = hidden or "display:none" in values.get("style", "").replace(" ", "")
        # The page's header goes; an article's own header has its title.
        around = not is_content and (tag in NEVER or hidden or (tag == "header" and not self.content))
        doubt = not is_content and tag not in ("html", "body") and (tag == "form" or _surrounds(names))
        at = (len(self.steps), self.words) if doubt and not self.around and not around else None
        if not self.around and not around:
            self.steps.append(("tag", name, bool(self.content)))
        if tag not in VOID:
            self.open.append(_Element(tag, name, around, comments, is_content, at))
            self.count[tag] += 1
            self.around += around
            self.comments += comments
            self.content += is_content

    def handle_endtag(self, tag):
        if not self.count[tag]:
            return
        while True:
            element = self.open.pop()
            self.count[element.tag] -= 1
            self.around -= element.around
            self.comments -= element.comments
            self.content -= element.content
            if not self.around and not element.around:
                self.steps.append(("tag", element.name, bool(self.content)))
            self._settle(element)
            if element.tag == tag:
                return

    def handle_data(self, data):
        if not self.open or self.open[-1].tag not in ("script", "style"):
            self.words += len(data.split())
        if not self.around:
            self.steps.append(("text", data, bool(self.content)))


def read_page(html: str) -> PageReader:
    reader = PageReader()
    reader.feed(html)
    reader.close()
    return reader


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """(start, end) of the contiguous stretch with the highest positive sum; the first such one."""
    best = total = 0.0
    start = found_start = found_end = 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, found_start, found_end = total, start, i + 1
    return found_start, found_end


def extract(html: str, costs: dict[str, float]) -> str:
    """The main text: one line per block, white space inside a block as one space."""
    steps = read_page(html).steps
    scores = [float(len(value.split())) if kind == "text" else -costs.get(value, UNKNOWN_COST) for kind, value, _ in steps]
    start, end = best_stretch(scores)
    blocks, line = [], []
    for kind, value, _ in steps[start:end]:
        if kind == "text":
            line.append(value)
        elif value.split(".")[0] not in INLINE:
            blocks.append("".join(line))
            line = []
    blocks.append("".join(line))
    return "\n".join(filter(None, (" ".join(block.split()) for block in blocks)))


def _count_tags(batches):
    for batch in batches:
        rows = []
        for page in batch.column(0):
            reader = read_page(page.as_py())
            if reader.contents == 1:
                rows += [(value, inside) for kind, value, inside in reader.steps if kind == "tag"]
        if rows:
            names, inside = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(inside)], ["tag", "inside"])


def fit_tag_costs(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> dict[str, float]:
    """What each tag costs, from a bounded sample of the pages that mark their content.

    A tag that stands inside the content costs little; one seen o times outside and i times
    inside costs ln(1 + o / (i + 1)) more.  Without labelled pages the result is empty and all
    tags cost the same.
    """
    executors_ready(pages)
    known = only(pages, page_id=id_col, html=html_col).where("html is not null")
    every = max(1, known.count() // SAMPLE_PAGES)
    sample = known.where(F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0)
    seen = sample.select("html").mapInArrow(_count_tags, "tag string, inside boolean").groupBy("tag").agg(
        F.count_if("inside").alias("inside"), F.count_if(~F.col("inside")).alias("outside")
    )
    top = seen.orderBy((F.col("inside") + F.col("outside")).desc(), "tag").limit(MAX_TAGS).collect()
    return {r.tag: TAG_COST + log(1 + r.outside / (r.inside + 1)) for r in top}


def main_text(html: Column | str, costs: dict[str, float]) -> Column:
    """The main text of an HTML column; null and empty pages give an empty text."""

    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([extract(p.as_py() or "", costs) for p in pages], pa.string())

    return texts(F.col(html) if isinstance(html, str) else html)


def extract_pages(
    pages: DataFrame, costs: dict[str, float], id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """(page_id, url, text) for every row, repeated rows included; an empty table gives an empty result."""
    executors_ready(pages)
    rows = only(pages, page_id=id_col, url=url_col, html=html_col)
    return rows.select("page_id", "url", main_text("html", costs).alias("text"))
