"""Main text of web pages by a maximum-scoring run of words and tags.

A page is read as a sequence of words and tags. Words score by the element
they stand in, tags score below zero, and the contiguous run with the highest
sum is where the article stands. The scores are log-odds learnt from pages
that mark their own article (an ``article`` or ``main`` element), so pages
without such a mark profit from those that have it. Menus, forms, adverts,
reader comments and the like are left out by their element or class, and the
run is widened to the container it stands in, so that short first and last
paragraphs stay.
"""

from __future__ import annotations

import html
import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finlens.llm.text_spans import row_groups

_PART = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b(?:\"[^\"]*+\"|'[^']*+'|[^'\">])*+(?<=/)>"
    r"|<(script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:\"[^\"]*+\"|'[^']*+'|[^'\">])*+)>"
    r"|<[/!?a-z][^>]*+>",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = frozenset("article main section div td body html center".split())
#: Elements that never hold an article's own text.
LEFT_OUT = frozenset("head nav footer aside form menu button select dialog".split())
#: Words of a class, id or role that mark the same.
LEFT_OUT_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus footer"
    " masthead menu modal nav navbar navigation newsletter notice pagination popup promo related reply respond search share sharing sidebar social sponsor"
    " sponsored subscribe toolbar widget".split()
)
#: Words that may stand beside those in one name, as in ``comment-list``; ``no-sidebar`` marks nothing.
PLAIN_NAMES = frozenset("area bar block body box item items link links list posts section site slot".split())
#: Words that say the named part lies elsewhere, as in ``no-sidebar``.
ELSEWHERE = frozenset("has no with without".split())
#: Elements that are never left out themselves.
KEPT = frozenset("html body main article".split())
#: Elements and names whose text can outgrow a short article.
OFTEN_LONG = frozenset("comment comments consent contentinfo cookie cookies disqus footer notice reply respond".split())
#: Elements whose words do not count as a page's running text.
LINKS = frozenset("a nav select button".split())
WORD, TAG = 1.0, -2.0  # scores of what the labelled pages never showed


class Page:
    """A page's texts and tags in order; ``texts[k]`` follows tag ``k - 1``."""

    def __init__(self, source: str):
        self.texts: list[str] = []
        self.tags: list[tuple[str, bool]] = []  # name, whether it closes
        self.close: dict[int, int] = {}  # opening tag: its closing tag
        named: dict[int, str] = {}
        open_: dict[str, list[int]] = {}
        at = 0
        for part in _PART.finditer(source):
            self.texts.append(source[at : part.start()])
            at, name, k = part.end(), (part[3] or "").lower(), len(self.tags)
            self.tags.append((name, bool(part[2])))
            if part[2]:
                if open_.get(name):
                    self.close[open_[name].pop()] = k
            elif name and name not in VOID:
                open_.setdefault(name, []).append(k)
                if part[4]:
                    named[k] = part[4]
        self.texts.append(source[at:])
        self.words = [len(text.split()) for text in self.texts]
        self.articles = [(a, b) for a, b in self.close.items() if (name := self.tags[a][0]) == "main" or name == "article" and not self._marks(named.get(a, ""))]
        self.skip = self._left_out(named)

    @staticmethod
    def _marks(attributes: str, partly: bool = False) -> set[str]:
        """Words of LEFT_OUT_NAMES in those classes, ids and roles that say nothing else, or with ``partly`` in any, as in ``main-menu``."""
        found = set()
        for m in _NAMES.findall(attributes):
            for name in "".join(m).lower().split():
                parts = {p for p in re.split(r"[\d_-]+", name) if p}
                if parts <= LEFT_OUT_NAMES | PLAIN_NAMES or partly and not parts & ELSEWHERE:
                    found |= parts & LEFT_OUT_NAMES
        return found

    def _depths(self, elements: Iterable[tuple[int, int]]) -> Iterator[int]:
        """Per text, how many of the elements it stands in."""
        edges = [0] * (len(self.texts) + 1)
        for a, b in elements:
            edges[a + 1] += 1
            edges[b + 1] -= 1
        return accumulate(edges[:-1])

    def _left_out(self, named: dict[int, str]) -> list[bool]:
        """Per text, whether it stands in an element that is left out.

        An element stays if it holds most of the page's running text, or an
        article that is no mere teaser beside the page's longest one. One whose
        name only partly marks it goes if it is a block with little of that text.
        """
        linked = self._depths((a, b) for a, b in self.close.items() if self.tags[a][0] in LINKS)
        upto = [0, *accumulate(0 if depth else n for n, depth in zip(self.words, linked))]
        size = lambda a, b: upto[b + 1] - upto[a + 1]
        longest = max((size(*x) for x in self.articles if self.tags[x[0]][0] == "article"), default=0)
        articles = sorted((a, b) for a, b in self.close.items() if self.tags[a][0] in ("article", "main"))
        starts = [x for x, _ in articles]
        last_end = list(accumulate((y for _, y in articles), max))  # of the articles up to this one
        stories = [(x, y) for x, y in sorted(self.articles) if self.tags[x][0] == "main" or size(x, y) * 2 >= longest]
        story_starts = [x for x, _ in stories]
        first_end = list(accumulate((y for _, y in reversed(stories)), min))[::-1]  # of this story and those after it

        def leaves(a: int, b: int) -> bool:
            name = self.tags[a][0]
            if name in KEPT:
                return False
            marks = self._marks(named[a]) if a in named else set()
            partly = not marks and a in named and name not in INLINE and bool(self._marks(named[a], partly=True))
            before = bisect_left(starts, a)
            in_article = before > 0 and last_end[before - 1] > b
            certain = marks or name in LEFT_OUT or name == "header" and not in_article
            if not (certain or partly):
                return False
            after = bisect_right(story_starts, a)
            if after < len(stories) and first_end[after] < b:
                return False
            share = 0.25 if not certain else 0.9 if name in OFTEN_LONG or marks & OFTEN_LONG else 0.5
            return size(a, b) <= share * upto[-1]

        return [depth > 0 for depth in self._depths((a, b) for a, b in self.close.items() if leaves(a, b))]

    def features(self) -> Iterator[tuple[int, str, int]]:
        """(place, feature, how often) of the words and tags that are not left out."""
        around = [""]
        for k in range(len(self.texts)):
            if k:
                name, closes = self.tags[k - 1]
                if name and name not in VOID:
                    if not closes:
                        around.append(name)
                    elif name in around[-20:]:
                        while around.pop() != name:
                            pass
                if name and not self.skip[k]:
                    yield k, f"<{name}>", 1
            if not self.skip[k] and self.words[k]:
                yield k, around[-1] if around else "", self.words[k]

    def region(self, weights: dict[str, float]) -> tuple[int, int] | None:
        """First and last text of the article, or None if no word scores above zero."""
        best, total, begin, found = 0.0, 0.0, 0, None
        for k, feature, n in self.features():
            if total <= 0:
                total, begin = 0.0, k
            total += n * weights.get(feature, TAG if feature[:1] == "<" else WORD)
            if total > best:
                best, found = total, (begin, k)
        if found is None:
            return None
        around = [(b - a, a + 1, b) for a, b in self.close.items() if a < found[0] and b >= found[1] and self.tags[a][0] in CONTAINERS]
        size, first, last = min(around, default=(0, *found))
        return found if size and self.tags[first - 1][0] in ("body", "html") else (first, last)

    def text(self, first: int, last: int) -> str:
        """Text between two places with one space for white space and between blocks."""
        parts = []
        for k in range(first, last + 1):
            if k > first and self.tags[k - 1][0] and self.tags[k - 1][0] not in INLINE:
                parts.append(" ")
            if not self.skip[k]:
                parts.append(html.unescape(self.texts[k]))
        return " ".join("".join(parts).split())


def main_text(source: str | None, weights: dict[str, float]) -> str:
    """The article of one page; empty for null, empty and wordless pages."""
    if not source:
        return ""
    page = Page(source)
    found = page.region(weights)
    return page.text(*found) if found else ""


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: Counter = Counter()
    for batch in batches:
        for source in batch.column("html").to_pylist():
            page = Page(source or "")
            if len(page.articles) == 1:
                first, last = page.articles[0]
                for k, feature, n in page.features():
                    seen[feature[:40], first < k <= last] += n
    rows = [(f, n if inside else 0, 0 if inside else n) for (f, inside), n in seen.items()]
    yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*rows) if rows else ([], [], []), (pa.string(), pa.int64(), pa.int64()))], names=["feature", "inside", "outside"])


def fit_weights(pages: DataFrame, max_pages: int = 5_000) -> dict[str, float]:
    """Scores of words by their element and of tags, from at most ``max_pages`` pages chosen by a hash of the id."""
    chosen = pages.select("page_id").orderBy(F.xxhash64("page_id")).limit(max_pages)
    # At most max_pages ids.
    counts = pages.select("page_id", "html").join(F.broadcast(chosen), "page_id").select("html").mapInArrow(_count, "feature string, inside long, outside long")
    top = counts.groupBy("feature").agg(F.sum("inside").alias("i"), F.sum("outside").alias("o")).orderBy(F.desc(F.col("i") + F.col("o")), "feature").limit(1000).collect()
    weights = {}
    for r in top:
        odds = math.log((r.i + 1) / (r.o + 1))
        weights[r.feature] = min(odds - 2, -0.1) if r.feature.startswith("<") else max(min(odds, 3.0), -3.0)
    return weights


def extract_main_text(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Main text of every page: ``page_id``, ``url`` and ``text`` (empty if there is none). Other columns are ignored."""
    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_groups(batches, "html"):
            texts = [main_text(source, weights) for source in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
