"""Main text of web pages by minimum-cut labelling of their text blocks.

A page becomes a row of text blocks.  A linear classifier over each block's
tags, class names, links, length and place on the page gives the cost of
calling it content and of calling it boilerplate.  Blocks that stand next to each other, and the more
so those that are close in the document tree, should get the same label.  The
labelling with the least total cost is a minimum cut between "content" and
"boilerplate", found by maximum flow.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements that start and end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 "
    "h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements without readable text, or with controls only.
SILENT_TAGS = frozenset(
    "audio button canvas datalist head iframe math noscript object option script select style svg template textarea title video"
    .split())

#: What an enclosing element tells: positive for content.
TAG_WEIGHTS = {"article": 4.0, "main": 3.0, "nav": -9.0, "footer": -9.0, "aside": -9.0, "form": -9.0, "menu": -9.0, "dialog": -9.0,
               "header": -6.0}
GOOD_NAMES = re.compile(r"\b(article|content|entry|main|post|story|text)s?\b")
#: Names for boilerplate, in English, French, German and Spanish.
BAD_NAMES = re.compile(
    r"\b(ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|copyright|disclaimer|disqus|footer|header|login|"
    r"masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|notification|pager|pagination|popup|promo|promotion|recommended|"
    r"related|replies|reply|search|share|sharing|sidebar|signup|social|sponsor|sponsored|subscribe|toolbar|widget|"
    r"publicit[eé]s?|commentaires?|partage|pied de page|"
    r"werbung|anzeigen?|kommentare?|fu(?:ss|ß)zeile|seitenleiste|"
    r"publicidad|anuncios?|comentarios?|compartir|pie de p[aá]gina)\b")
#: Names that tell what an element has around or inside it, not what it is: "has-sidebar", "comments-open".
OTHERS_NAMES = re.compile(r"(?m)\b(?:has|have|with|without|no|show|hide) .*$|^.* (?:open|closed|enabled|disabled|layout)$")
#: What an article is about: "category-social", "tag-search".
TOPIC_NAMES = re.compile(r"(?m)^(?:category|tag|topic) .*$")
#: The header of an article, which holds its title.
ARTICLE_HEADER = re.compile(r"\b(?:article|entry|post|story) header\b")
GOOD_NAME_WEIGHT, BAD_NAME_WEIGHT = 2.0, -9.0
#: Weights of the block itself: constant, text in paragraphs or headings, length (log of words), share of linked text.
BIAS, PROSE_WEIGHT, LENGTH_WEIGHT, LINK_WEIGHT = -1.0, 1.0, 0.6, -3.5
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
#: Weights of a block's place: outside the page's region, in an article within the article.
OUTSIDE_WEIGHT, NESTED_WEIGHT = -2.5, -9.0
#: Cost of different labels for neighbours, shared out by their closeness in the tree.
ADJACENT_COST, SIBLING_COST = 0.4, 0.8
#: Less room than this counts as none.
OPEN = 1e-12


class _Element:
    """An element with the innermost ``article`` around it and the ``words`` of running text in it.

    ``is_marked``: it is, or stands in, an article or main element.
    """

    __slots__ = ("tag", "parent", "article", "is_marked", "words", "evidence", "silent")

    def __init__(self, tag: str, names: str, parent: _Element | None):
        self.tag, self.parent = tag, parent
        self.silent = tag in SILENT_TAGS or (parent is not None and parent.silent)
        above = parent.evidence if parent else 0.0
        self.article: _Element | None = self if tag == "article" else parent.article if parent is not None else None
        self.is_marked = tag in ("article", "main") or (parent is not None and parent.is_marked)
        self.words = 0
        if tag == "main":
            # It holds the page's own text, whatever stands around it.
            above = 0.0
        own = TAG_WEIGHTS.get(tag, 0.0)
        names = OTHERS_NAMES.sub("", names)
        if tag == "article":
            names = TOPIC_NAMES.sub("", names)
        if self.is_marked or ARTICLE_HEADER.search(names):
            names = re.sub(r"\bheader\b", "", names)
            if tag == "header":
                own = 0.0
        if tag not in ("html", "body") and names:
            if BAD_NAMES.search(names):
                own += BAD_NAME_WEIGHT
            elif GOOD_NAMES.search(names):
                own += GOOD_NAME_WEIGHT
        # Good signs count once however deep they nest; bad ones add up.
        self.evidence = min(above, 0.0) + max(above, own) if own > 0 else above + own


class PageBlocks(HTMLParser):
    """Collects ``elements`` and ``blocks``: text, evidence for content, and the element that holds it."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, float, _Element]] = []
        self.at = _Element("", "", None)
        self.elements = [self.at]
        self.links, self.parts, self.linked = 0, [], 0
        self.feed(html)
        self.close()
        self.end_block()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            score = BIAS + self.at.evidence + LENGTH_WEIGHT * math.log1p(text.count(" ") + 1)
            score += PROSE_WEIGHT * (self.at.tag in PROSE_TAGS) + LINK_WEIGHT * min(1.0, self.linked / len(text))
            self.blocks.append((text, score, self.at))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag == "a":
            self.links += 1
        if tag in BLOCK_TAGS:
            self.end_block()
            if self.at.tag == "p" or (self.at.tag == tag == "li"):
                self.at = self.at.parent
        if tag in VOID_TAGS or (tag not in BLOCK_TAGS and tag not in SILENT_TAGS):
            return
        # One name per line.  A heading's id is an anchor made of its text, an article's label is its title.
        names = "\n".join(
            "\n".join(v.split()) if k != "aria-label" else " ".join(v.split()) for k, v in attrs
            if v and (k in ("class", "role") or (k == "id" and tag not in HEADINGS) or (k == "aria-label" and tag != "article")))
        names = re.sub(r"(?<=[a-z])(?=[A-Z])|[_-]+", " ", names).lower()
        self.at = _Element(tag, names, self.at)
        self.elements.append(self.at)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in BLOCK_TAGS:
            self.end_block()
        above = self.at
        while above.parent is not None and above.tag != tag:
            above = above.parent
        if above.parent is not None:
            self.at = above.parent

    def handle_data(self, data: str) -> None:
        if not self.at.silent:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def label_by_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """The cheapest labelling: True where content.

    A block that goes against its score's sign costs the score's size; an edge
    costs its weight if its ends differ.  Blocks with positive scores hang on
    the source, the others on the sink.  Each round finds how far every block
    is from the source and fills all shortest open paths, so that long pages
    need few rounds.
    """
    source, sink = len(scores), len(scores) + 1
    arcs: list[list[int]] = [[] for _ in range(sink + 1)]
    ends: list[int] = []
    room: list[float] = []

    def connect(a: int, b: int, there: float, back: float) -> None:
        # The arcs of a pair differ in their last bit.
        for here, end, free in ((a, b, there), (b, a, back)):
            arcs[here].append(len(ends))
            ends.append(end)
            room.append(free)

    for i, score in enumerate(scores):
        if score > 0:
            connect(source, i, score, 0.0)
        else:
            connect(i, sink, -score, 0.0)
    for a, b, weight in edges:
        connect(a, b, weight, weight)
    while True:
        distance = [-1] * len(arcs)
        distance[source] = 0
        reached = [source]
        for here in reached:
            for arc in arcs[here]:
                if room[arc] > OPEN and distance[ends[arc]] < 0:
                    distance[ends[arc]] = distance[here] + 1
                    reached.append(ends[arc])
        if distance[sink] < 0:
            return [d >= 0 for d in distance[:source]]
        _fill_shortest_paths(arcs, ends, room, distance, source, sink)


def _fill_shortest_paths(arcs: list[list[int]], ends: list[int], room: list[float], distance: list[int], source: int,
                         sink: int) -> None:
    tried = [0] * len(arcs)
    path: list[int] = []
    here = source
    while True:
        if here == sink:
            pushed = min(room[arc] for arc in path)
            for arc in path:
                room[arc] -= pushed
                room[arc ^ 1] += pushed
            full = next(i for i, arc in enumerate(path) if room[arc] <= OPEN)
            here = ends[path[full] ^ 1]
            del path[full:]
        for arc in arcs[here][tried[here]:]:
            if room[arc] > OPEN and distance[ends[arc]] == distance[here] + 1:
                path.append(arc)
                here = ends[arc]
                break
            tried[here] += 1
        else:
            if here == source:
                return
            here = ends[path.pop() ^ 1]
            tried[here] += 1


def place_evidence(page: PageBlocks) -> list[float]:
    """What each block's place on the page tells, whatever the language of its names.

    Text outside the page's own region is less likely content.  The region is
    made up of the article and main elements if they hold at least half of the
    running text; otherwise it is the innermost element with nine tenths of it.
    An article inside another is a reader's comment on it, unless it holds most
    of the text itself.
    """
    total = marked = 0
    for text, score, element in page.blocks:
        if score > 0:
            n = text.count(" ") + 1
            element.words += n
            total += n
            marked += n * element.is_marked
    # Elements are in the order of their start tags: parents come first.
    for element in reversed(page.elements):
        if element.parent is not None:
            element.parent.words += element.words
    region = None
    if total and 2 * marked < total:
        region = [element for element in page.elements if 10 * element.words >= 9 * total][-1]
    places: dict[_Element, tuple[bool, bool]] = {}
    for element in page.elements:
        inside, nested = places.get(element.parent, (False, False))
        outer = element.parent.article if element.parent is not None else None
        inside = inside or (element is region if region is not None else element.is_marked or not total)
        nested = nested or (element.article is element and outer is not None and 2 * element.words < outer.words)
        places[element] = inside, nested
    return [OUTSIDE_WEIGHT * (not places[element][0]) + NESTED_WEIGHT * places[element][1] for _, _, element in page.blocks]


def main_text(html: str | None) -> str:
    """The blocks of ``html`` that are content, one per line."""
    page = PageBlocks(html or "")
    blocks = page.blocks
    edges = []
    last_child: dict[int, int] = {}
    for i, (_, _, element) in enumerate(blocks):
        if i:
            edges.append((i - 1, i, ADJACENT_COST))
        parent = id(element.parent)
        if parent in last_child:
            edges.append((last_child[parent], i, SIBLING_COST))
        last_child[parent] = i
    places = place_evidence(page)
    content = label_by_cut([score + place for (_, score, _), place in zip(blocks, places, strict=True)], edges)
    return "\n".join(text for (text, _, _), good in zip(blocks, content, strict=True) if good)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages`` (page_id, url, html).

    The whole page is read and nothing is cut off.  Null, empty and contentless
    pages get an empty text; other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return pages.selectExpr("CAST(page_id AS BIGINT) AS page_id", "url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")
