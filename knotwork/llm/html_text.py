"""The main text of a web page, found by scoring the page's tree.

Each block of running text earns points for its length and commas, less the share of it that is links, and passes
them to the elements around it. The element with the most points holds the article. Siblings that earned
a good part of its points belong to it, and so do paragraphs of running text beside it and the headings above. Menus, forms, notices, comments and other surroundings are recognised by
element, role or class, and have no part in this. A class or id doesn't count on an element that wraps the article itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.llm.words import text_slices

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter q ruby rp rt s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
LEFT_OUT = frozenset("script style noscript template head title svg math iframe object canvas audio video form button select textarea "
                     "input nav footer aside menu dialog".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu menubar form".split())
NAMES = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                  "disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo related "
                  "replies share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
REPLIES = frozenset("comment comments disqus replies".split())
ARTICLE = frozenset({"article", "main"})
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup header".split())
PARAGRAPHS = frozenset("p blockquote pre".split())
# An opening tag on the left ends an open element on the right, up to the nearest table, list or section.
ENDS = {tag: frozenset({tag}) for tag in ("li", "option")} | {
    "dt": frozenset({"dt", "dd"}), "dd": frozenset({"dt", "dd"}), "td": frozenset({"td", "th"}), "th": frozenset({"td", "th"}),
    "tr": frozenset({"tr", "td", "th"})}
SCOPES = frozenset("table ul ol dl select article main section div body html".split())
SHORTEST_BLOCK = 25
SIBLING_SHARE = 0.2
LINK_SHARE = 0.25
SENTENCE_ENDS = frozenset(".!?…。！？")
CLOSING = "\"')]»”’"  # may follow the end of a sentence


class _Page(HTMLParser):
    """Elements in page order with their parents, and the pieces of text that may count."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.ending = False
        self.tags, self.parents, self.ends = ["#page"], [0], [0]
        self.out, self.linked, self.heading, self.blocks = [False], [False], [False], [0]
        self.named, self.reply, self.articles = [False], [False], [0]
        self.open = [0]
        self.texts: list[tuple[int, str]] = []

    def _surrounding(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in LEFT_OUT or tag == "header" and not any(self.tags[i] in ARTICLE for i in self.open):
            return True
        if tag in ("html", "body") or tag in ARTICLE:
            return False
        for name, value in attrs:
            value = (value or "").lower()
            if (name == "hidden" or name == "aria-hidden" and value == "true" or name == "role" and value in ROLES
                    or name == "style" and "display:none" in value.replace(" ", "")):
                return True
        return False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.texts.append((self.open[-1], " "))
        if tag in VOID:
            return
        if tag not in INLINE:
            self._close({"p"}, SCOPES)
        if tag in ENDS:
            self._close(ENDS[tag], SCOPES)
        parent, i = self.open[-1], len(self.tags)
        self.tags.append(tag)
        self.parents.append(parent)
        self.ends.append(i)
        self.out.append(self.out[parent] or self._surrounding(tag, attrs))
        names = {part for name, value in attrs if name in ("class", "id") for part in re.split(r"[\s_-]+", (value or "").lower())}
        self.named.append(tag not in ("html", "body") and tag not in ARTICLE and not NAMES.isdisjoint(names))
        self.reply.append(self.reply[parent] or not REPLIES.isdisjoint(names))
        self.articles.append(i if tag in ARTICLE else self.articles[parent])
        self.linked.append(self.linked[parent] or tag == "a")
        self.heading.append(self.heading[parent] or tag in HEADINGS)
        self.blocks.append(self.blocks[parent] if tag in INLINE else i)
        self.open.append(i)

    def _close(self, tags: frozenset[str] | set[str], scopes: frozenset[str] = frozenset()) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in tags:
                for i in self.open[depth:]:
                    self.ends[i] = len(self.tags) - 1
                del self.open[depth:]
                return
            if tag in scopes:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.texts.append((self.open[-1], " "))
        self._close({tag})

    def handle_data(self, data: str) -> None:
        if not self.out[self.open[-1]]:
            self.texts.append((self.open[-1], data))

    def parse_comment(self, i: int, report: bool = True) -> int:
        end = super().parse_comment(i, report)
        return len(self.rawdata) if end < 0 and self.ending else end  # one that is never closed takes the rest of the page

    def finish(self) -> None:
        self.ending = True
        self.close()
        for i in self.open:
            self.ends[i] = len(self.tags) - 1
        if any(self.named):
            self._leave_out_named()

    def _leave_out_named(self) -> None:
        """Leave out what a class or id names as surroundings, unless it holds the main article or most of the running text.

        The main article is the ``article`` or ``main`` with the most running text of its own. Readers' replies
        can be longer than what they reply to, so they count only on a page without other running text.
        """
        n = len(self.tags)
        length, sizes = [0] * n, [0] * n
        for i, text in self.texts:
            size = len(text.strip())
            sizes[i] += size
            length[self.blocks[i]] += size
        running = [size * (length[block] >= SHORTEST_BLOCK and not link) for size, block, link in zip(sizes, self.blocks, self.linked)]
        own = [size * (not reply) for size, reply in zip(running, self.reply)]
        weights = own if any(own) else running if any(running) else sizes
        articles: dict[int, list[int]] = {}
        for i in range(n):
            if sizes[i] and self.articles[i]:
                of = articles.setdefault(self.articles[i], [0, 0])
                of[0] += weights[i]
                of[1] += sizes[i]
        main = max(articles, key=articles.__getitem__, default=0)
        until = list(accumulate(weights, initial=0))
        half = (until[self.ends[main] + 1] - until[main]) / 2
        for i in range(1, n):
            if self.named[i] and not self.out[i]:
                stop = self.ends[i] + 1
                if not (i < main < stop or main < i <= self.ends[main] and until[stop] - until[i] > half):
                    self.out[i:stop] = [True] * (stop - i)
        self.texts = [(i, text) for i, text in self.texts if text == " " or not self.out[i]]


def _points(page: _Page) -> list[float]:
    """The points of each element, from the blocks of text in it."""
    n = len(page.tags)
    length, links, commas, points = [0] * n, [0] * n, [0] * n, [0.0] * n
    for i, text in page.texts:
        if size := len(text.strip()):
            block = page.blocks[i]
            length[block] += size
            links[block] += size * page.linked[i]
            commas[block] += text.count(",")
    for i in range(n):
        if length[i] >= SHORTEST_BLOCK:
            earned = (1 + commas[i] + length[i] / 100) * (1 - links[i] / length[i])
            holder = i if page.tags[i] in ("div", "section", "article", "main", "body", "#page") else page.parents[i]
            points[holder] += earned
            points[page.parents[holder]] += earned / 2 * (holder != 0)
    return points


def _article_parts(page: _Page, points: list[float], best: int) -> list[int]:
    """The element ``best`` and those of its siblings that belong to the article.

    Paragraphs and headings pass their points on, so their own length and share of links decide. A heading may be
    short, but must stand above another part. So may the last words of an article, if they end as a sentence does.
    """
    if not best:
        return [best]
    siblings = [i for i in range(page.parents[best] + 1, page.ends[page.parents[best]] + 1)
                if page.parents[i] == page.parents[best] and not page.out[i]]
    sizes, sibling, last = [0] * len(points), [0] * len(points), [""] * len(points)
    for i in siblings:
        sibling[i:page.ends[i] + 1] = [i] * (page.ends[i] + 1 - i)
    for i, text in page.texts:
        if text := text.strip():
            sizes[i] += len(text)
            last[sibling[i]] = text.rstrip(CLOSING)[-1:] or last[sibling[i]]
    total, linked, heading = (list(accumulate(x, initial=0)) for x in (
        sizes, map(int.__mul__, sizes, page.linked), map(int.__mul__, sizes, page.heading)))
    parts: list[int] = []
    for i in reversed(siblings):
        size, links, titles = (x[page.ends[i] + 1] - x[i] for x in (total, linked, heading))
        if i == best or points[i] >= SIBLING_SHARE * points[best] > 0:
            parts.append(i)
        elif size and links <= LINK_SHARE * size and (
                parts if titles == size else
                page.tags[i] in PARAGRAPHS and size >= SHORTEST_BLOCK or i > best and last[i] in SENTENCE_ENDS):
            parts.append(i)
    return parts


def main_text(html: str | None) -> str:
    """The text of the page's article, with white space and breaks between blocks turned into single spaces.

    A page without any block of running text gives all of its text outside its surroundings.
    """
    page = _Page()
    page.feed(html or "")
    page.finish()
    points = _points(page)
    best = max(range(len(points)), key=points.__getitem__)
    if points[best] <= 0:
        best = next((i for i, tag in enumerate(page.tags) if tag in ARTICLE and not page.out[i]), 0)
    around = best
    while around and page.tags[around] not in ARTICLE:
        around = page.parents[around]
    best = around or best  # the page itself says where its article begins and ends
    wanted = bytearray(len(points))
    for i in _article_parts(page, points, best):  # the elements inside another follow it in page order
        wanted[i:page.ends[i] + 1] = b"\1" * (page.ends[i] + 1 - i)
    return " ".join("".join(text for i, text in page.texts if wanted[i]).split())


def extract(df: DataFrame, html: str = "html", output: str = "text") -> DataFrame:
    """Add the main text of each whole page; null, empty and textless pages give an empty text.

    A column already named ``output`` is replaced; all others are kept.
    """
    @F.arrow_udf("string")
    def texts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in (some for column in columns for some in text_slices(column)):
            yield pa.array(list(map(main_text, pages)), pa.string())

    return df.withColumn(output, texts(F.col(f"`{html}`")))
