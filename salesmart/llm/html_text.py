"""Main text of web pages by minimum cut.

A page is read into text blocks. A linear classifier over a block's tags, class names,
links and length gives each block a cost for being left out and a cost for being kept; these are the
capacities to the source and to the sink. Blocks next to each other, and blocks of the
same parent, are tied by smoothness edges, stronger the closer they are in the document
tree. Class names of a wrapper around the main article describe the page's layout ("right-sidebar"), so
they do not count against what is inside; nor does a name such as "share-prices" around a whole
paragraph of an article. A page without an article or main element is taken for text where nothing speaks
against it. The maximum flow finds the cheapest labelling: blocks on the source side are the text.

A block is the text between two tags that are not inline; its white space becomes single
spaces. Blocks are joined by line feeds in page order. A null or textless page has an empty text.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Tags that do not end a block, and tags without an end tag.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp"
    " small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Tags whose text is never shown as text.
HIDDEN = frozenset("head script style noscript template textarea select option button svg iframe object canvas title".split())

# Weights of the classifier: for (above 0) or against a block being main text.
TAG_WEIGHTS = {
    "article": 4.0, "main": 4.0, "p": 1.0, "h1": 1.0, "h2": 0.5, "h3": 0.5, "pre": 1.0, "blockquote": 1.0, "figcaption": 0.5,
    "li": 0.5, "td": 0.5, "th": 0.5, "dt": 0.5, "dd": 0.5, "caption": 0.5,
    "nav": -9.0, "footer": -9.0, "aside": -9.0, "form": -9.0, "header": -4.0, "menu": -9.0, "dialog": -9.0, "address": -2.0,
}
NAME_WEIGHTS = {
    "article": 2.0, "content": 2.0, "post": 1.0, "entry": 1.0, "story": 2.0, "body": 1.0, "main": 2.0, "text": 1.0,
    "ad": -9.0, "ads": -9.0, "adbox": -9.0, "advert": -9.0, "advertisement": -9.0, "adverts": -9.0, "sponsor": -9.0,
    "sponsored": -9.0, "banner": -9.0, "promo": -9.0, "menu": -9.0, "nav": -9.0, "navbar": -9.0, "navigation": -9.0,
    "breadcrumb": -9.0, "breadcrumbs": -9.0, "sidebar": -9.0, "side": -4.0, "widget": -9.0, "footer": -9.0, "header": -4.0,
    "masthead": -9.0, "cookie": -9.0, "cookies": -9.0, "consent": -9.0, "gdpr": -9.0, "notice": -9.0, "alert": -9.0,
    "popup": -9.0, "modal": -9.0, "newsletter": -9.0, "subscribe": -9.0, "signup": -9.0, "login": -9.0, "search": -9.0,
    "comment": -9.0, "comments": -9.0, "disqus": -9.0, "replies": -9.0, "reply": -9.0, "respond": -9.0, "share": -9.0,
    "social": -9.0, "related": -9.0, "recommended": -9.0, "pagination": -9.0, "copyright": -9.0, "legal": -6.0, "disclaimer": -9.0,
}
ROLE_WEIGHTS = {
    "main": 4.0, "article": 4.0, "navigation": -9.0, "banner": -9.0, "contentinfo": -9.0, "complementary": -9.0,
    "search": -9.0, "alert": -9.0, "dialog": -9.0, "form": -9.0, "menu": -9.0,
}
PRIOR, PLAIN_PRIOR, LINKED, LONG = -0.5, 0.1, -4.0, 1.5
NEXT, SIBLING = 0.3, 0.6
LEAST_FLOW = 1e-9
# Names of small tools; an element with this much unlinked text in one block is not one.
TOOL_NAMES, TOOL_TEXT = frozenset(("share", "social", "search")), 60
NAME_PARTS = re.compile(r"[a-z]+")
# Names that say what else a page has or lacks, such as "no-sidebar".
LAYOUT_NAMES = re.compile(r"(?<!\S)(?:no|without|has|with|hide)[-_]\S+")


@dataclass
class Block:
    text: str
    linked: float
    parent: int
    depth: int
    tags: float
    around: tuple[int, ...]  # numbers of the open elements


class PageBlocks(HTMLParser):
    """Collects the blocks of a page; open tags are closed as browsers do for paragraphs and items."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, float, int, bool]] = [("", 0.0, 0, False)]  # tag, weight so far, number, hidden
        self.made = 0
        self.parts: list[str] = []
        self.links = self.anchors = 0
        self.against: dict[int, float] = {}  # weights below 0 of elements' names
        self.articles: dict[int, tuple[int, ...]] = {}  # what is around each article
        self.wrappers: set[int] = set()  # what is around a main element
        self.tools: set[int] = set()  # elements inside articles that only a tool's name counts against

    def flush(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                _, weight, number, _ = next(x for x in reversed(self.open) if x[0] not in INLINE)
                self.blocks.append(Block(text, min(1.0, self.links / len(text)), self._parent(), len(self.open), weight, self._around()))
            self.parts, self.links = [], 0

    def _parent(self) -> int:
        """The closest element around the block's own, so that paragraphs in a row share it."""
        outer = [number for tag, _, number, _ in self.open if tag not in INLINE]
        return outer[-2] if len(outer) > 1 else outer[-1]

    def _around(self) -> tuple[int, ...]:
        return tuple(number for _, _, number, _ in self.open)

    def close_tag(self, at: int) -> None:
        self.anchors -= sum(tag == "a" for tag, *_ in self.open[at:])
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.flush()
            for i in range(len(self.open) - 1, 0, -1):  # a new block element ends an open paragraph or item
                above = self.open[i][0]
                if above == "p" or above == tag and tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
                    self.close_tag(i)
                    break
                if above not in INLINE:
                    break
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        _, weight, _, hidden = self.open[-1]
        own = TAG_WEIGHTS.get(tag, 0.0)
        if tag == "header" and (weight > 0 or any(above in ("article", "main") for above, *_ in self.open)):
            own = 0.0  # the heading of an article, not of the site
        names, unwanted = 0.0, set()
        for name, value in attrs:
            if name in ("class", "id") and value:
                words = NAME_PARTS.findall(LAYOUT_NAMES.sub(" ", value.lower()))
                parts = [NAME_WEIGHTS.get(x, 0.0) for x in words]
                unwanted.update(x for x, part in zip(words, parts) if part < 0)
                names += min([0.0, *parts]) or max([0.0, *parts])
            elif name == "role":
                own += ROLE_WEIGHTS.get((value or "").lower(), 0.0)
            elif name == "hidden" or name == "aria-hidden" and value == "true":
                hidden = True
        self.made += 1
        if tag in ("html", "body"):
            names = 0.0
        elif names < 0:
            self.against[self.made] = names
            if unwanted <= TOOL_NAMES and any(above in ("article", "main") for above, *_ in self.open):
                self.tools.add(self.made)
        if tag == "article":
            self.articles[self.made] = self._around()
        elif tag == "main":
            self.wrappers.update(self._around())
        self.anchors += tag == "a"
        self.open.append((tag, weight + own + names, self.made, hidden or tag in HIDDEN))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                self.close_tag(i)
                break
            if tag in INLINE and self.open[i][0] not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        if not self.open[-1][3]:
            self.parts.append(data)
            if self.anchors:
                self.links += len(data.strip())

    def close(self) -> None:
        super().close()
        self.flush()


def margin(block: Block, prior: float = PRIOR) -> float:
    """Above 0 if the classifier holds the block, on its own, for main text."""
    return prior + block.tags + LINKED * block.linked + LONG * min(1.0, len(block.text) / 200)


def free_wrapped_text(page: PageBlocks) -> None:
    """Take back what the names of wrappers count against the main text.

    Wrappers are around a main element or around the longest article, unless more text
    outside of articles passes as main text; the articles are then comments or teasers.
    """
    def free(wrappers: set[int]) -> None:
        for block in page.blocks:
            block.tags -= sum(page.against.get(number, 0.0) for number in wrappers.intersection(block.around))

    free(page.wrappers)
    written = [b.around for b in page.blocks if len(b.text) * (1 - b.linked) >= TOOL_TEXT] if page.tools else []
    free(page.tools.intersection(set().union(*written)) - page.wrappers)
    lengths = Counter()
    for block in page.blocks:
        for number in page.articles.keys() & set(block.around):
            lengths[number] += len(block.text)
    if lengths:
        article, length = max(lengths.items(), key=lambda x: (x[1], -x[0]))
        outside = sum(len(b.text) for b in page.blocks if margin(b) > 0 and page.articles.keys().isdisjoint(b.around))
        if length > outside:
            free(set(page.articles[article]) - page.wrappers)


def source_side(margins: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source in a minimum cut.

    ``margins`` are the capacities to the source (above 0) or to the sink (below 0);
    ``edges`` (a, b, capacity) hold in both directions. Each pass fills all shortest ways from
    the source to the sink, so the time grows with the number of nodes, not with its square.
    """
    room: list[dict[int, float]] = [{} for _ in margins]
    for a, b, capacity in edges:
        room[a][b] = room[a].get(b, 0.0) + capacity
        room[b][a] = room[b].get(a, 0.0) + capacity
    left = list(margins)
    while True:
        distance = {i: 0 for i, m in enumerate(left) if m > LEAST_FLOW}
        starts, queue = list(distance), deque(distance)
        while queue:
            a = queue.popleft()
            for b, capacity in room[a].items():
                if capacity > LEAST_FLOW and b not in distance:
                    distance[b] = distance[a] + 1
                    queue.append(b)
        if not any(left[i] < -LEAST_FLOW for i in distance):
            return [i in distance for i in range(len(margins))]
        onward = {i: list(room[i]) for i in distance}
        for start in starts:
            path = [start]
            while path and left[start] > LEAST_FLOW:
                a = path[-1]
                if left[a] < -LEAST_FLOW:
                    steps = list(zip(path, path[1:]))
                    flow = min(left[start], -left[a], *(room[x][y] for x, y in steps))
                    left[start] -= flow
                    left[a] += flow
                    for x, y in steps:
                        room[x][y] -= flow
                        room[y][x] += flow
                    full = next((i for i, (x, y) in enumerate(steps) if room[x][y] <= LEAST_FLOW), len(steps))
                    del path[full + 1 :]
                    continue
                ways = onward[a]
                while ways and not (room[a][ways[-1]] > LEAST_FLOW and distance[ways[-1]] == distance[a] + 1):
                    ways.pop()
                if ways:
                    path.append(ways[-1])
                else:
                    path.pop()
                    if path:
                        onward[path[-1]].pop()  # it led nowhere


def main_text(html: str | None) -> str:
    page = PageBlocks()
    page.feed(html or "")
    page.close()
    if page.against:
        free_wrapped_text(page)
    blocks, edges, last = page.blocks, [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, NEXT / (1 + abs(block.depth - blocks[i - 1].depth))))
        if block.parent in last:
            edges.append((last[block.parent], i, SIBLING))
        last[block.parent] = i
    prior = PRIOR if page.articles or page.wrappers else PLAIN_PRIOR
    keep = source_side([margin(b, prior) for b in blocks], edges)
    return "\n".join(b.text for b, kept in zip(blocks, keep) if kept)


def extract(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each in ``text_col``."""
    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text)

    return pages.withColumn(text_col, texts(F.col(html_col)))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page, with its length in code points."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return extract(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
