"""Main text of web pages, by minimum-cut labelling of their blocks.

A page is cut into blocks of text at its block-level elements. For each block, what
speaks for content and what speaks for boilerplate become its capacities to the two
terminals of a graph. Where a page marks no article, text that isn't marked as
surroundings speaks for content by itself. Blocks that follow each other, and blocks of the same element,
are joined by edges whose capacity falls with their distance in the page's tree. The
minimum cut then labels all blocks at once: a doubtful block goes with its
neighbours, unless its own evidence is stronger.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp small span "
    "strike strong sub sup time tt u var wbr br".split()
)
#: Elements whose text is never shown as part of a page's text.
UNSEEN = frozenset("head title script style noscript template svg canvas iframe object select textarea button datalist".split())
#: Elements, and names in an element's class, id or role, that mark what surrounds an article.
SURROUND_TAGS = frozenset("nav header footer aside form menu dialog".split())
SURROUND_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer header login masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "related replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Elements and words that mark the article itself.
ARTICLE_TAGS = frozenset(["article", "main"])
ARTICLE_WORDS = frozenset("article content entry main post story text".split())
#: A name with one of these, such as has-sidebar or comments-open, describes an element that holds or lacks such a part.
DESCRIBING_WORDS = frozenset("has have with without no not layout open closed enabled disabled".split())

#: Words of a class name that say where a part stands or how it is wrapped, not what it is.
PLACING_WORDS = frozenset(
    "area bar block bottom box container group inner item items left link links list outer panel right section slot title top "
    "unit wrap wrapper".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

#: Capacities: evidence of markup, of a paragraph's length in steps of 80 characters, and of links.
MARKED, PER_LENGTH, MOST_LENGTH, LINKED, SENTENCE = 24, 2, 6, 8, 2
#: What speaks for the content of any block in a page that marks no article.
NO_ARTICLE = 5
#: Capacity between neighbouring blocks of one element; it is divided by their distance in the tree.
TOGETHER = 4

_WORD = re.compile(r"[a-z]+")


class Block(NamedTuple):
    text: str
    linked: int
    #: Evidence of the nearest marked element around the block: above 0 article, -1 surroundings, 0 none.
    marked: int
    #: Block-level elements around the block, and how many of them also hold the block before.
    depth: int
    shared: int
    #: The element around the block's own.
    parent: int


class _Element(NamedTuple):
    tag: str
    marked: int
    unseen: bool
    #: The nearest block-level element (itself, if it is one), the one around that, and their number.
    number: int
    parent: int
    depth: int


def names_surroundings(words: list[str]) -> bool:
    """Whether a name is that of surroundings: site-footer and ad-slot-top are, section-search-engines isn't."""
    said = [word for word in words if word not in PLACING_WORDS]
    return bool(said) and (said[-1] in SURROUND_WORDS or len(said) < 3 and said[0] == words[0] and said[0] in SURROUND_WORDS)


def name_mark(name: str, single: bool) -> int:
    """The mark of a whole class name, or of an id or role, which a page has for a single element.

    Names such as entry-content and article-body, and the ids content and main, are 2:
    they hold within marked surroundings too, where a plain class content may be a widget's.
    """
    words = _WORD.findall(name)
    if DESCRIBING_WORDS.intersection(words):
        return 0
    if names_surroundings(words):
        return -1
    if not ARTICLE_WORDS.intersection(words):
        return 0
    return 2 if words[-1] in ARTICLE_WORDS | {"body"} and (single or len(words) > 1 and words[-2] in ARTICLE_WORDS) else 1


class BlockParser(HTMLParser):
    """Cuts a page into blocks; missing end tags are allowed."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [_Element("", 0, False, 0, -1, 1)]
        self.open_tags = Counter()
        self.elements = 0
        self.lowest = 0
        self.parts: list[str] = []
        self.linked = 0
        self.blocks: list[Block] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            here = self.open[-1]
            self.blocks.append(Block(text, self.linked, here.marked, here.depth, self.lowest, here.parent))
            self.lowest = here.depth
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.parts.append(" ")
            return
        if tag not in INLINE:
            self.end_block()
            if tag in ("p", "li"):
                self.end_previous(tag)
        above = self.open[-1]
        self.elements += 1
        self.open_tags[tag] += 1
        marked = self.mark(tag, attrs) or above.marked
        if above.marked < 0 and marked == 1:
            marked = above.marked
        inside = (above.number, above.parent, above.depth) if tag in INLINE else (self.elements, above.number, above.depth + 1)
        self.open.append(_Element(tag, marked, above.unseen or tag in UNSEEN, *inside))

    @staticmethod
    def mark(tag: str, attrs: list[tuple[str, str | None]]) -> int:
        """-1 for surroundings, 1 for a name of content, 2 for what is content wherever it stands, else 0."""
        if tag in ("html", "body"):  # their names describe the whole page
            return 0
        if tag in HEADINGS:  # post-header is a title, and a heading's id is made from its text
            return 0
        names = [(key, name) for key, value in attrs if key in ("class", "id", "role") for name in (value or "").lower().split()]
        marks = [name_mark(name, key != "class") for key, name in names]
        if tag in SURROUND_TAGS or -1 in marks:
            return -1
        return 2 if tag in ARTICLE_TAGS else max(marks, default=0)

    def end_previous(self, tag: str) -> None:
        """Ends an open paragraph or list item that a new one follows, its end tag missing."""
        if not self.open_tags[tag]:
            return None
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                return self.cut(at)
            if self.open[at].tag not in INLINE and self.open[at].tag != "p":
                return None
        return None

    def cut(self, at: int) -> None:
        self.open_tags.subtract(e.tag for e in self.open[at:])
        del self.open[at:]
        self.lowest = min(self.lowest, self.open[-1].depth)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if self.open_tags[tag]:
            self.cut(next(i for i in range(len(self.open) - 1, 0, -1) if self.open[i].tag == tag))

    def handle_data(self, data: str) -> None:
        if not self.open[-1].unseen:
            self.parts.append(data)
            self.linked += len(data) * (self.open_tags["a"] > 0)


def page_blocks(html: str) -> list[Block]:
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


def block_costs(block: Block, article: bool) -> tuple[int, int]:
    """What speaks for content and for boilerplate; ``article`` says whether the page marks one."""
    content = min(len(block.text) // 80, MOST_LENGTH) * PER_LENGTH + SENTENCE * block.text.endswith((".", "!", "?"))
    boilerplate = SENTENCE + LINKED * block.linked // len(block.text)
    content += MARKED * (block.marked > 0) + NO_ARTICLE * (not article)
    return content, boilerplate + MARKED * (block.marked < 0)


def smoothness(blocks: list[Block]) -> list[tuple[int, int, int]]:
    """Edges (block, block, capacity): each block with the next one, and with the last of the same element.

    Markup that says where surroundings begin is a border, which no edge crosses.
    """
    edges, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, TOGETHER // max(1, blocks[i - 1].depth + block.depth - 2 * block.shared - 1)))
        if last.get(block.parent, i - 1) != i - 1:
            edges.append((last[block.parent], i, TOGETHER))
        last[block.parent] = i
    surrounding = [block.marked < 0 for block in blocks]
    return [(a, b, capacity) for a, b, capacity in edges if capacity and surrounding[a] == surrounding[b]]


def source_side(costs: list[tuple[int, int]], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes stay with the source in a minimum cut, found by maximum flow.

    costs: each node's capacity from the source and to the sink. Edges hold both ways.
    Flow is pushed along shortest paths, all paths of one length in a single pass.
    """
    n = len(costs)
    supply = [max(0, a - b) for a, b in costs]
    demand = [max(0, b - a) for a, b in costs]
    around: list[list[int]] = [[] for _ in range(n)]
    to, room = [], []
    for a, b, capacity in edges:
        for x, y in ((a, b), (b, a)):
            around[x].append(len(to))
            to.append(y)
            room.append(capacity)
    while True:
        level = [0 if s else -1 for s in supply]
        queue = [i for i in range(n) if supply[i]]
        for x in queue:
            for e in around[x]:
                if room[e] and level[to[e]] < 0:
                    level[to[e]] = level[x] + 1
                    queue.append(to[e])
        if not any(demand[x] for x in queue):
            return [x >= 0 for x in level]
        tried = [0] * n
        for start in [x for x in queue if supply[x]]:
            path: list[int] = []
            x = start
            while supply[start]:
                if demand[x]:
                    amount = min(supply[start], demand[x], *(room[e] for e in path))
                    supply[start] -= amount
                    demand[x] -= amount
                    for e in path:
                        room[e] -= amount
                        room[e ^ 1] += amount
                    path, x = [], start
                    continue
                while tried[x] < len(around[x]):
                    e = around[x][tried[x]]
                    if room[e] and level[to[e]] == level[x] + 1:
                        break
                    tried[x] += 1
                else:
                    if not path:
                        break
                    x = to[path.pop() ^ 1]
                    tried[x] += 1
                    continue
                path.append(e)
                x = to[e]


def main_text(html: str) -> str:
    """The blocks labelled content, in page order, one to a line."""
    blocks = page_blocks(html)
    article = any(block.marked > 0 for block in blocks)
    content = source_side([block_costs(b, article) for b in blocks], smoothness(blocks))
    return "\n".join(block.text for block, keep in zip(blocks, content) if keep)


def extracted(pages: DataFrame) -> DataFrame:
    """page_id, url and the main text of each page; a null page counts as empty."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in pc.fill_null(batch.column("html"), "")]
            columns = {name: batch.column(name) for name in ("page_id", "url")}
            yield pa.RecordBatch.from_pydict(columns | {"text": pa.array(texts, pa.string())})

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id bigint, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text and its length in characters for every row of the pages table."""
    return extracted(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
