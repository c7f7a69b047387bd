"""Main text of web pages by smoothed text-to-tag ratios.

The standard library's parser streams through a page; every block element starts a new line, and
each line notes its text, how many tags it has and how much of its text is links.  The lines'
text-to-tag ratios are smoothed with a Gaussian, and lines above the threshold form the content
clusters.  The smallest container with nearly all of the clustered text leads to the main text: it
is widened to the article or main element around it, or else as long as that adds mostly content.
Every line of that region is kept, however short; parts that a page marks as something else (menus,
asides, forms, adverts, comments) are never lines at all.  A name that only partly says so, like
``related-work``, leaves out an element only if no line in it belongs to the content.

Defined results: null and empty pages, and pages without text, give an empty text; broken and
cut-off markup is read as far as it goes; no text is cut at any length.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.session import ship_package

#: Elements that never hold main text.
DROPPED = frozenset("nav header footer aside form script style noscript template iframe object svg canvas select button textarea dialog menu head title".split())
#: Elements that start and end a line.
BLOCKS = frozenset("address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html legend li main ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements that can be the region of the main text.
REGIONS = frozenset("article body div main section td".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Words in class, id and role that mark other parts of a page, and words that say nothing beside them.
OTHER_PARTS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "gdpr header login menu modal nav navbar navigation newsletter notice notification pagination popup promo promoted related "
    "reply replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
PLAIN_WORDS = frozenset("area bar block body box container content form group holder inner item items label link links list main outer panel section slot title top bottom left right unit wrap wrapper".split())
#: Elements that can stand in a page's head; any other one ends it.
HEAD_PARTS = frozenset("title base link meta style script noscript template".split())
#: Elements that end an open paragraph, and those that end an open sibling: which, and where to stop looking.
ENDS_PARAGRAPH = BLOCKS | frozenset("nav header footer aside form menu dialog".split())
ENDS_SIBLING = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Standard deviation of the smoothing in lines, and share of the clustered text a region must hold.
SMOOTH, MOST = 1.0, 0.9
_WORD = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")


class _Lines(HTMLParser):
    """Collects lines: text, tags, characters in links, and the regions and doubtful elements around them."""

    def __init__(self, names: bool = True) -> None:
        super().__init__(convert_charrefs=True)
        self.names = names
        self.stack: list[tuple[str, bool, bool]] = []
        self.dropped = 0
        self.regions: list[int] = []
        self.articles: set[int] = set()
        self.doubtful: list[int] = []
        self.lines: list[tuple[str, int, int, tuple[int, ...], tuple[int, ...]]] = []
        self.count, self.inside_link = 0, 0
        self._fresh()

    def _fresh(self) -> None:
        self.parts: list[str] = []
        self.tags = self.linked = 0

    def flush(self) -> None:
        text = _SPACE.sub(" ", "".join(self.parts)).strip()
        if text:
            self.lines.append((text, self.tags, self.linked, tuple(self.regions), tuple(self.doubtful)))
        self._fresh()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in EMPTY:
            if not self.dropped:
                self.tags += 1
                if tag == "hr":
                    self.flush()
                elif tag == "br":
                    self.parts.append(" ")
            return
        if tag not in HEAD_PARTS:
            self._end_open({"head"}, {"body"})
        if tag in ENDS_PARAGRAPH:
            self._end_open({"p"}, {"td", "th", "button", "article", "main", "body"})
        if tag in ENDS_SIBLING:
            self._end_open(*ENDS_SIBLING[tag])
        other = self._other_part(tag, attrs)
        drop = tag in DROPPED or other == "surely"
        doubt = other == "perhaps" and tag in BLOCKS and not drop and not self.dropped
        self.stack.append((tag, drop, doubt))
        if drop:
            if not self.dropped and tag in BLOCKS | DROPPED:
                self.flush()
            self.dropped += 1
            return
        if self.dropped:
            return
        if tag in BLOCKS:
            self.flush()
            if tag in REGIONS:
                self.count += 1
                self.regions.append(self.count)
                if tag in ("article", "main"):
                    self.articles.add(self.count)
            if doubt:
                self.count += 1
                self.doubtful.append(self.count)
        self.tags += 1
        self.inside_link += tag == "a"

    def _end_open(self, tags: set[str], within: set[str]) -> None:
        """Close the innermost open element of ``tags``, as browsers do where its end tag is left out."""
        for name, *_ in reversed(self.stack):
            if name in tags:
                self._close(name)
            if name in tags or name in within:
                return

    def _other_part(self, tag: str, attrs: list[tuple[str, str | None]]) -> str:
        """Whether an element is another part of the page: ``surely``, ``perhaps`` or neither (empty)."""
        if tag in ("html", "body", "article", "main") or not attrs:
            return "surely" if any(k == "hidden" for k, _ in attrs) else ""
        found = ""
        for name, value in attrs:
            if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and value and "display:none" in value.replace(" ", "").lower():
                return "surely"
            # A heading's names are often made from its text.
            if name in ("class", "id", "role") and value and self.names and tag not in HEADINGS:
                for words in map(_WORD.findall, value.lower().split()):
                    if not OTHER_PARTS.isdisjoint(words):
                        if OTHER_PARTS.union(PLAIN_WORDS).issuperset(words):
                            return "surely"
                        found = "perhaps"
        return found

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.stack) - 1, -1, -1):
            if self.stack[depth][0] == tag:
                break
            # A closing tag doesn't reach out of the part of the page it stands in.
            if self.stack[depth][0] in ("article", "main", "body", "td") and tag not in ("html", "body", "article", "main", "table"):
                return
        else:
            return
        self._close(tag)

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and all that is open inside it."""
        depth = max(i for i, (name, *_) in enumerate(self.stack) if name == tag)
        while len(self.stack) > depth:
            name, drop, doubt = self.stack.pop()
            if drop:
                self.dropped -= 1
            elif not self.dropped:
                if name in BLOCKS:
                    self.flush()
                    if name in REGIONS:
                        self.regions.pop()
                    if doubt:
                        self.doubtful.pop()
                self.inside_link -= name == "a"

    def handle_data(self, data: str) -> None:
        if not self.dropped:
            self.parts.append(data)
            if self.inside_link:
                self.linked += len(data.strip())


def main_text(html: str) -> str:
    """The main text of a page, its blocks in order, one per line."""
    # Where all text stands in parts named as something else, the names are wrong.
    return _main_text(html, True) or _main_text(html, False)


def _main_text(html: str, names: bool) -> str:
    page = _Lines(names)
    page.feed(html)
    page.close()
    page.flush()
    if not page.lines:
        return ""
    own = np.array([max(0, len(text) - linked) for text, _, linked, _, _ in page.lines], float)
    ratio = own / np.maximum(1, [tags for _, tags, _, _, _ in page.lines])
    reach = np.arange(-3, 4)
    bell = np.exp(-(reach**2) / (2 * SMOOTH**2))
    smooth = np.convolve(np.pad(ratio, 3, mode="edge"), bell / bell.sum(), "valid")
    content = smooth >= max(min(smooth.mean(), smooth.max()), 1e-9) * 0.5
    mass = np.where(content, own, 0)
    if not mass.sum():
        return ""
    held: dict[int, float] = {}
    around: dict[int, tuple[int, ...]] = {}
    for (_, _, _, regions, doubtful), weight in zip(page.lines, mass, strict=True):
        for depth, region in enumerate(regions):
            held[region] = held.get(region, 0) + weight
            around[region] = regions[: depth + 1]
        for element in doubtful:
            held[element] = held.get(element, 0) + weight
    best = max((r for r in around if held[r] >= MOST * mass.sum()), default=None)
    if best is not None:
        articles = [r for r in around[best] if r in page.articles]
        if articles:
            best = max(r for r in articles if held[r] >= held[articles[0]])
        else:
            # A container around it is taken as long as what it adds is mostly content.
            inside = {r: np.array([r in regions for _, _, _, regions, _ in page.lines]) for r in around[best]}
            for outer in reversed(around[best][:-1]):
                added = inside[outer] & ~inside[best]
                if 2 * mass[added].sum() < own[added].sum():
                    break
                best = outer
    return "\n".join(text for text, _, _, regions, doubtful in page.lines if (best is None or best in regions) and all(held[e] for e in doubtful))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every page."""
    ship_package(pages.sparkSession)
    extract = F.pandas_udf(lambda html: pd.Series([main_text(h) if h else "" for h in html], dtype=object), "string")
    return pages.select("page_id", "url", extract("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
