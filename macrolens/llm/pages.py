"""The main text of web pages.

The standard library's parser streams a page's tags and text, from which blocks
of text are built. Each block has a ratio of text to tags. Smoothed by a Gaussian
over neighbouring blocks and split at a threshold, the ratios show where running
text lies. The element that holds most of that text is the article, and all its
blocks belong to the result, short ones too. Menus, adverts, forms, comments and the
like are left out by their element or by the names in class, id and role, unless
what is named so encloses the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrolens.llm.tables import slices

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
#: Elements that never hold article text.
LEFT_OUT = frozenset("head script style noscript template nav footer aside button select textarea option iframe object svg canvas menu dialog audio video".split())
#: Words in class, id or role of elements that hold no article text, unless they enclose the article.
NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner menu nav navbar navigation sidebar footer masthead breadcrumb "
    "breadcrumbs cookie cookies consent notice notices alert popup modal overlay newsletter subscribe subscription signup login search share sharing social "
    "comment comments disqus replies related recommended widget toolbar pagination pager skip".split())
#: Those of texts by readers or about other pages, which are often longer than the article.
OTHER_TEXTS = frozenset("comment comments disqus replies related recommended".split())
#: Elements and names of what frames a page's article.
FRAME = frozenset("nav footer header menu navbar navigation sidebar masthead breadcrumb breadcrumbs".split())
ARTICLE = frozenset(("article", "main"))
#: A start tag of a block ends an open element of these kinds.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
_NAME = re.compile(r"[a-z0-9]+")
#: Width of the Gaussian in blocks, and the share of the page's mean ratio that running text exceeds.
SIGMA, THRESHOLD = 1.0, 0.5
#: Share of the running text that the chosen element must hold.
MOST = 0.8


class Blocks(HTMLParser):
    """Collects blocks as (text, tags inside, open elements); left-out elements give none."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, tuple[int, ...]]] = []
        self.tags: dict[int, str] = {0: "page"}
        self.open: list[tuple[str, int, bool]] = [("page", 0, False)]
        #: Elements that are left out unless they enclose the article, and whether they hold other texts.
        self.doubtful: dict[int, bool] = {}
        #: Elements around each part of the page's frame.
        self.frames: list[tuple[int, ...]] = []
        self.parts: list[str] = []
        self.inside = 0
        #: Inline elements with doubtful names, and whether the block has text outside them.
        self.named: set[int] = set()
        self.plain = False

    def end_block(self) -> None:
        if self.plain and (text := " ".join("".join(self.parts).split())):
            self.blocks.append((text, self.inside, tuple(n for tag, n, _ in self.open if tag not in INLINE)))
        self.parts, self.inside, self.plain = [], 0, False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.inside += 1
        if tag in VOID:
            self.parts.append(" ")
            return
        if tag not in INLINE:
            self.end_block()
            # A new block ends an open paragraph, and formatting that was never closed with it.
            while len(self.open) > 1 and not self.open[-1][2] and self.open[-1][0] in INLINE:
                self.open.pop()
            if self.open[-1][0] == "p" or self.open[-1][0] == tag and tag in SELF_CLOSING:
                self.open.pop()
        out = self.open[-1][2] or tag in LEFT_OUT or tag == "header" and not any(t in ARTICLE for t, _, _ in self.open)
        number, doubtful = len(self.tags), tag == "form"
        given, names = {}, []
        if not out and tag not in ("html", "body", "article", "main"):
            given = {k: (v or "").lower() for k, v in attrs if k in ("class", "id", "role", "hidden", "aria-hidden", "style")}
            if given:
                names = _NAME.findall(" ".join(given.get(k, "") for k in ("class", "id", "role")))
                doubtful = doubtful or bool(NAMES.intersection(names))
                out = "hidden" in given or given.get("aria-hidden") == "true" or "display:none" in given.get("style", "").replace(" ", "")
        if out and not self.open[-1][2]:
            self.end_block()
        if not self.open[-1][2] and FRAME.intersection((tag, *names)):
            self.frames.append(tuple(n for _, n, _ in self.open))
        if doubtful and not out and tag in INLINE:
            self.named.add(number)
        elif doubtful and not out:
            self.doubtful[number] = bool(given) and bool(OTHER_TEXTS.intersection(names))
        self.tags[number] = tag
        self.open.append((tag, number, out))

    def handle_endtag(self, tag: str) -> None:
        self.inside += 1
        if tag in VOID:
            self.parts.append(" ")
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                if tag not in INLINE or self.open[i][2] and not self.open[i - 1][2]:
                    self.end_block()
                del self.open[i:]
                return
            if tag in INLINE and self.open[i][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.parts.append(data)
            self.plain = self.plain or not data.isspace() and not (self.named and any(n in self.named for _, n, _ in self.open))


def running_text(ratios: list[float]) -> list[bool]:
    """Which blocks lie in running text: Gaussian smoothing of their ratios, then a threshold."""
    from math import exp

    reach = int(3 * SIGMA)
    weights = [exp(-(k * k) / (2 * SIGMA * SIGMA)) for k in range(-reach, reach + 1)]
    smooth = []
    for i in range(len(ratios)):
        near = [(w, ratios[i + k]) for k, w in zip(range(-reach, reach + 1), weights) if 0 <= i + k < len(ratios)]
        smooth.append(sum(w * r for w, r in near) / sum(w for w, _ in near))
    limit = THRESHOLD * sum(smooth) / max(1, len(smooth))
    return [r >= limit for r in smooth]


def without_doubtful(parser: Blocks) -> list[tuple[str, int, tuple[int, ...]]]:
    """The blocks outside doubtful elements; one that encloses the article counts as any other element."""
    blocks, doubtful = parser.blocks, dict(parser.doubtful)
    running = None
    while True:
        outer = [next((n for n in path if n in doubtful), None) for _, _, path in blocks]
        outside = [block for block, n in zip(blocks, outer) if n is None]
        if len(outside) == len(blocks):
            return outside
        if running is None:
            if 2 * sum(len(text) for text, _, _ in outside) > sum(len(text) for text, _, _ in blocks):
                return outside
            running = [len(b[0]) * r for b, r in zip(blocks, running_text([len(text) / (1 + tags) for text, tags, _ in blocks]))]
        held: dict[int | None, int] = {None: 0}
        for n, size in zip(outer, running):
            held[n] = held.get(n, 0) + size
        articles = {n for _, _, path in outside for n in path if parser.tags[n] in ARTICLE}
        enclosing = None
        for n in held.keys() - {None}:
            paths = [path for _, _, path in blocks if n in path]
            if doubtful[n] and outside or articles.difference(paths[0]):
                continue
            has_article = any(parser.tags[k] in ARTICLE for path in paths for k in path[path.index(n) :])
            if held[n] >= MOST * sum(running) or has_article and held[n] > held[None]:
                enclosing = n if enclosing is None or held[n] > held[enclosing] else enclosing
        if enclosing is None:
            return outside
        del doubtful[enclosing]


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in order, one per line; empty if there is none."""
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    blocks = without_doubtful(parser)
    chosen = running_text([len(text) / (1 + tags) for text, tags, _ in blocks])
    held: dict[int, int] = {}
    for (text, _, path), running in zip(blocks, chosen):
        if running:
            for number in path:
                held[number] = held.get(number, 0) + len(text)
    if not held:
        return ""
    # Numbers grow inwards, so the largest is the innermost element that holds enough; an article around it is preferred.
    best = max(n for n, size in held.items() if size >= MOST * held[0])
    path = next(p for _, _, p in blocks if best in p)
    outer = [n for n in path[: path.index(best) + 1] if parser.tags[n] in ARTICLE]
    if outer:
        best = outer[-1]
    else:
        if parser.tags[best] in SELF_CLOSING or re.fullmatch("h[1-6]|pre|blockquote", parser.tags[best]):
            best = path[path.index(best) - 1]
        # The outermost element around it that adds no part of the page's frame.
        framed = [sum(n in around for around in parser.frames) for n in path]
        best = path[framed.index(framed[path.index(best)])]
    return "\n".join(text for text, _, path in blocks if best in path)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page; null and empty pages have an empty text."""
    def scan(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in slices(batches):
            texts = [main_text(html) for html in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    rows = pages.select("page_id", F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(scan, f"page_id {rows.schema['page_id'].dataType.simpleString()}, url string, text string")
