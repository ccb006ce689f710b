"""Main text of web pages, with templates learned per host.

A page becomes a tree of its elements.  Trees of the same host, and of the same
layout on it, are aligned with one of them by simple tree matching.  Text that
stays the same at an aligned place on nearly all differing pages belongs to the
template and is dropped; slots that vary are content.  Elements that by their tag or name hold
menus, adverts, comments and the like are never content.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskforge.session import materialize

#: Text is template if it is equal on this share of the differing pages: on all of them if they are fewer than ten.
TEMPLATE_SHARE = 0.9
#: Templates up to this number of characters are sent to every executor; more are joined by host.
BROADCAST_CHARS = 50_000_000

#: Deeper elements are flattened for the alignment; their text is kept.
MAX_DEPTH = 60

#: Levels of the tree that tell layouts apart, and elements that come and go with the article's text.
LAYOUT_DEPTH = 4
FLOW = set("h1 h2 h3 h4 h5 h6 p ul ol li dl dt dd blockquote pre figure figcaption picture video audio table address details "
           "summary hr br img".split())
#: Stands for all layouts of a host.
ANY_LAYOUT = -1

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style noscript template svg math iframe object canvas title head".split())
#: Elements that hold something other than the article.
ASIDE = RAW | set("nav header footer aside form button select textarea dialog menu".split())
#: Elements inside a line of text: nothing separates them from the words around them.
INLINE = set("a abbr acronym area audio b bdi bdo big button canvas cite code data del dfn em embed font i iframe img input ins kbd "
             "label link map mark math meta noscript object param picture q rp rt ruby s samp script select small source span strike "
             "strong style sub sup svg template textarea time track tt u var video wbr".split())
#: Names in class, id or role that mark elements without article text.
ASIDE_WORDS = set("ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
                  "complementary contentinfo consent cookie cookies disqus footer gdpr header login masthead menu modal nav "
                  "navbar navigation newsletter notice notices notification popup promo promoted related replies reply "
                  "search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split())
#: Words that may stand beside them in a name, as in ``main-nav`` or ``comment-list``; any other word makes it a name of its own.
PART_WORDS = set("area bar body bottom box button buttons container form global inner item left links list main outer overlay page "
                 "panel primary right secondary section site top unit wrap wrapper".split())
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_CLOSES_P = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre "
                "section table ul".split())


class Node:
    """An element with its children; texts are children without a tag."""

    __slots__ = ("tag", "aside", "named", "children", "text")

    def __init__(self, tag: str, aside: bool = False, named: bool = False, text: str = ""):
        self.tag, self.aside, self.named, self.text, self.children = tag, aside, named, text, []


def _names_aside(names: str) -> bool:
    """Whether one of the names says, as a whole, that its element holds no article text."""
    for name in names.split():
        words = {w.lower() for w in _NAME.findall(name)}
        if words & ASIDE_WORDS and words <= ASIDE_WORDS | PART_WORDS:
            return True
    return False


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("root")
        self.open = [self.root]
        self.places = defaultdict(list)  # per tag, where in ``open`` its elements are

    def handle_starttag(self, tag, attrs):
        if tag in _CLOSES_P:
            self._close("p", stop=("article", "section", "div", "td", "li", "blockquote", "body"))
        elif tag == "li":
            self._close("li", stop=("ul", "ol"))
        elif tag == "body":
            self._close("head", stop=())
        named = tag not in ("html", "body", "main") and _names_aside(" ".join(v for k, v in attrs if k in ("class", "id", "role") and v))
        node = Node(tag, tag in ASIDE or any(k == "hidden" for k, _ in attrs), named)
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.places[tag].append(len(self.open))
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "path", "iframe"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self._close(tag, stop=() if tag not in INLINE and tag != "p" else ("article", "main", "body"))

    def _close(self, tag, stop):
        place = self.places[tag][-1] if self.places[tag] else 0
        if place and all(not self.places[s] or self.places[s][-1] <= place for s in stop):
            while len(self.open) > place:
                self.places[self.open.pop().tag].pop()

    def handle_data(self, data):
        self.open[-1].children.append(Node("", text=data))


def parse(html: str | None) -> Node:
    """The tree of a page; malformed markup gives the tree that its tags allow."""
    builder = _Builder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def _find(node: Node, tag: str, inside_named: bool) -> list[Node]:
    """The outermost elements of a tag that hold article text, in page order."""
    found, stack = [], [node]
    while stack:
        n = stack.pop()
        if n.tag == tag and not n.named and not n.aside:
            found.append(n)
        elif not n.aside and (inside_named or not n.named):
            stack += reversed(n.children)
    return found


def _size(nodes: list[Node], skip: str | None = None) -> int:
    """Characters of text other than white space, without that in elements tagged ``skip``."""
    size, stack = 0, [*nodes]
    while stack:
        n = stack.pop()
        size += sum(map(len, n.text.split()))
        stack += [c for c in n.children if not c.aside and not c.named and c.tag != skip]
    return size


def _content(page: Node) -> list[Node]:
    """Where the article is: the main element, the articles in it if they hold most of its text, or else the whole page.

    An article counts even inside an element whose name speaks of something
    else, if there is none outside.
    """
    for inside_named in (False, True):
        for main in [_find(page, "main", inside_named), [page]]:
            articles = [a for m in main for a in _find(m, "article", inside_named)]
            if _size(articles) > (_size(main, skip="article") if main != [page] else 0):
                return articles
            if main != [page] and _size(main):
                return main
    return [page]


def content_tree(html: str | None) -> tuple[list, list[str]]:
    """The content's blocks in page order, and the tree that they hang in.

    A block is all text up to the next block element, with white space turned
    into one space.  The tree is ``[tag, children]``; a child that is a number is
    that block.  Elements deeper than :data:`MAX_DEPTH` hang on their ancestor.
    """
    texts: list[str] = []
    parts: list[str] = []
    tree: list = ["root", []]
    nest = [tree]

    def flush() -> None:
        if text := " ".join("".join(parts).split()):
            nest[min(len(nest), MAX_DEPTH) - 1][1].append(len(texts))
            texts.append(text)
        parts.clear()

    stack: list = [*reversed(_content(parse(html)))]
    while stack:
        node = stack.pop()
        if node is None:
            flush()
            nest.pop()
        elif not node.tag:
            parts.append(node.text)
        elif node.tag in INLINE:
            stack += () if node.aside or node.named else reversed(node.children)
        elif node.aside or node.named:
            flush()
        else:
            flush()
            nest.append([node.tag, []])
            if len(nest) <= MAX_DEPTH:
                nest[-2][1].append(nest[-1])
            stack.append(None)
            stack += reversed(node.children)
    flush()
    return tree, texts


class _Aligner:
    """Simple tree matching of two content trees.

    Every subtree gets a number for its shape, the same in both trees, so equal
    subtrees are matched at once and each pair of shapes is scored once.
    """

    def __init__(self):
        self.shapes: dict[tuple, int] = {(): 0}  # a block has shape 0
        self.parts: list[tuple] = [()]  # tag and the children's shapes
        self.sizes = [1]
        self.scores: dict[tuple[int, int], int] = {}

    def shaped(self, node: list | int) -> tuple:
        """Shape, the node's first block or the node itself if it is one, and shaped children."""
        if isinstance(node, int):
            return 0, [node], ()
        children = [self.shaped(c) for c in node[1]]
        key = (node[0], *[c[0] for c in children])
        if key not in self.shapes:
            self.shapes[key] = len(self.parts)
            self.parts.append(key)
            self.sizes.append(1 + sum(self.sizes[c[0]] for c in children))
        return self.shapes[key], [b for c in children for b in c[1]], children

    def score(self, a: int, b: int) -> int:
        """How many nodes of two shapes can be matched."""
        if a == b:
            return self.sizes[a]
        if not a or not b or self.parts[a][0] != self.parts[b][0]:
            return 0
        if (a, b) not in self.scores:
            left, right = self.parts[a][1:], self.parts[b][1:]
            start, end = _equal_ends(left, right)
            same = sum(self.sizes[c] for c in (*left[:start], *left[len(left) - end:]))
            self.scores[a, b] = 1 + same + int(self.last_row(left[start:len(left) - end], right[start:len(right) - end])[-1])
        return self.scores[a, b]

    def last_row(self, left: tuple, right: tuple) -> np.ndarray:
        """Best score of all of ``left`` with every beginning of ``right``, in order."""
        best = np.zeros(len(right) + 1, np.int64)
        kinds, place = np.unique(np.array(right, np.int64), return_inverse=True)
        gains = {x: np.array([self.score(x, int(y)) for y in kinds], np.int64)[place] for x in set(left)} if len(right) else {}
        for x in left if gains else ():
            best[1:] = np.maximum(best[1:], best[:-1] + gains[x])
            best = np.maximum.accumulate(best)
        return best

    def pairs(self, left: list, right: list) -> Iterator[tuple[int, int]]:
        """Matched blocks of two lists of nodes; halves are solved in turn, so space grows only with their length."""
        start, end = _equal_ends([x[0] for x in left], [y[0] for y in right])
        for x, y in [*zip(left[:start], right[:start]), *zip(left[len(left) - end:], right[len(right) - end:])]:
            yield from zip(x[1], y[1])
        left, right = left[start:len(left) - end], right[start:len(right) - end]
        if not left or not right:
            return
        shapes, others = tuple(x[0] for x in left), tuple(y[0] for y in right)
        if len(left) == 1:
            gains = [self.score(shapes[0], y) for y in others]
            if max(gains):
                match = right[gains.index(max(gains))]
                yield from zip(left[0][1], match[1]) if match[0] == shapes[0] else self.pairs(left[0][2], match[2])
            return
        half = len(left) // 2
        cut = int(np.argmax(self.last_row(shapes[:half], others) + self.last_row(shapes[half:][::-1], others[::-1])[::-1]))
        yield from self.pairs(left[:half], right[:cut])
        yield from self.pairs(left[half:], right[cut:])


def _equal_ends(left: list | tuple, right: list | tuple) -> tuple[int, int]:
    """How many values are equal from the start, and then from the end; equal ends match each other in a best alignment."""
    shorter = min(len(left), len(right))
    start = next((i for i in range(shorter) if left[i] != right[i]), shorter)
    return start, next((i for i in range(shorter - start) if left[-1 - i] != right[-1 - i]), shorter - start)


def align(a: list | int, b: list | int) -> list[tuple[int, int]]:
    """Blocks of two trees that lie at the same place, by simple tree matching.

    Two nodes match if their tags agree; their children are then matched in
    order so that most nodes match.
    """
    aligner = _Aligner()
    return sorted(aligner.pairs([aligner.shaped(a)], [aligner.shaped(b)]))


def _mark(text: str) -> int:
    return crc32(text.encode("utf-8", "replace"))


def layout(tree: list) -> int:
    """A number for the containers in the upper levels of a content tree, whatever text they hold."""
    paths, stack = set(), [(tree, "", 0)]
    while stack:
        node, above, depth = stack.pop()
        path = f"{above}/{node[0]}"
        paths.add(path)
        if depth < LAYOUT_DEPTH:
            stack += [(c, path, depth + 1) for c in node[1] if not isinstance(c, int) and c[0] not in FLOW]
    return _mark(" ".join(sorted(paths)))


def _headline(node: list, marks: list[int]) -> int | None:
    """The mark of the first block in an h1, if there is one."""
    stack = [(node, False)]
    while stack:
        n, inside = stack.pop()
        if isinstance(n, int):
            if inside:
                return marks[n]
        else:
            stack += [(c, inside or n[0] == "h1") for c in reversed(n[1])]
    return None


def _with_host(pages: DataFrame) -> DataFrame:
    return pages.select("page_id", "url", "html", F.lower(F.regexp_extract("url", r"://([^/?#]*)", 1)).alias("host"))


def _sent(table: DataFrame, column: str) -> DataFrame:
    """The table, marked to be sent to every executor if the texts in ``column`` are short enough together."""
    size = table.agg(F.coalesce(F.sum(F.length(column)), F.lit(0))).first()[0]
    return F.broadcast(table) if size <= BROADCAST_CHARS else table


def induce_templates(pages: DataFrame) -> DataFrame:
    """Per host and layout with constant text: ``host``, ``layout`` and ``template``, a tree with its constant blocks as JSON.

    Each host has a template of all its pages, under :data:`ANY_LAYOUT`, and one
    for each of several layouts.  Of the pages with content, that with the
    smallest id serves as the tree that the others are aligned with.  Pages of
    equal content count once, and so do pages with its headline and most of its
    blocks, so copies and versions of one article don't turn it into a template.  Votes are summed per block, so a host with very many pages is
    spread over all tasks.
    """
    def outline(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [content_tree(h) for h in b["html"]]
            yield pd.DataFrame({"host": b["host"], "page_id": b["page_id"], "layout": [layout(tree) for tree, _ in found],
                                "outline": [json.dumps([tree, [*map(_mark, texts)]]) if texts else None for tree, texts in found]})

    def votes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for host, kind, own, other in zip(b["host"], b["layout"], b["outline"], b["reference"]):
                (tree, marks), (reference, expected) = json.loads(own), json.loads(other)
                same = [y for x, y in align(tree, reference) if marks[x] == expected[y]]
                version = 2 * len(same) > max(len(marks), len(expected)) and _headline(tree, marks) == _headline(reference, expected)
                if own == other or not version:
                    rows += [(host, kind, y) for y in [-1, *same]]  # -1 counts the page itself
            yield pd.DataFrame(rows, columns=["host", "layout", "block"])

    outlines = materialize(_with_host(pages).where("host <> ''")
                .mapInPandas(outline, "host string, page_id long, layout long, outline string").where("outline is not null")
                .groupBy("host", "layout", "outline").agg(F.min("page_id").alias("page_id")), "templates")
    grouped = outlines.withColumn("layout", F.explode(F.array(F.lit(ANY_LAYOUT).cast("long"), "layout")))
    references = (grouped.groupBy("host", "layout").agg(F.min_by("outline", "page_id").alias("reference"), F.count("*").alias("pages"))
                  .where("pages > 1"))
    # A host's only layout is the same as all of them.
    hosts = outlines.groupBy("host").agg(F.count("*").alias("all_pages"))
    references = materialize(references.join(hosts, "host").where((F.col("layout") == ANY_LAYOUT) | (F.col("pages") < F.col("all_pages")))
                             .select("host", "layout", "reference"), "templates")
    counted = (grouped.join(_sent(references, "reference"), ["host", "layout"]).select("host", "layout", "outline", "reference")
               .mapInPandas(votes, "host string, layout long, block int").groupBy("host", "layout", "block").count())
    voted = counted.groupBy("host", "layout").agg(F.max(F.when(F.col("block") == -1, F.col("count"))).alias("voters"),
                                                  F.collect_list(F.struct("block", "count")).alias("votes"))
    constant = F.filter("votes", lambda v: (v["block"] >= 0) & (v["count"] >= TEMPLATE_SHARE * F.col("voters")))["block"]
    return (voted.where("voters > 1").select("host", "layout", constant.alias("blocks")).where(F.size("blocks") > 0)
            .join(references, ["host", "layout"])
            .select("host", "layout", F.to_json(F.struct("blocks", "reference")).alias("template")))


def _without_templates(tree: list, texts: list[str], templates: list[str | None]) -> str:
    dropped = set()
    for template in filter(None, templates):
        found = json.loads(template)
        constant, (reference, expected) = set(found["blocks"]), json.loads(found["reference"])
        dropped |= {x for x, y in align(tree, reference) if y in constant and _mark(texts[x]) == expected[y]}
    return " ".join(t for i, t in enumerate(texts) if i not in dropped)


def extract_text(pages: DataFrame) -> DataFrame:
    """Columns page_id, url and ``text``, the main text of each page's whole html.

    Character references are decoded, blocks are trimmed and joined by one
    space.  Null, empty and textless pages give an empty text; pages without a
    host use no template.  Each row is returned once, repeated rows repeatedly.
    """
    templates = materialize(induce_templates(pages), "templates")

    def content(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [content_tree(h) for h in b["html"]]
            yield pd.DataFrame({"page_id": b["page_id"], "url": b["url"], "host": b["host"], "layout": [layout(tree) for tree, _ in found],
                                "content": [json.dumps(f) for f in found]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            texts = [_without_templates(*json.loads(c), t) for c, *t in zip(b["content"], b["of_host"], b["of_layout"])]
            yield pd.DataFrame({"page_id": b["page_id"], "url": b["url"], "text": texts})

    of_host = templates.where(F.col("layout") == ANY_LAYOUT).select("host", F.col("template").alias("of_host"))
    of_layout = templates.where(F.col("layout") != ANY_LAYOUT).select("host", "layout", F.col("template").alias("of_layout"))
    return (_with_host(pages).mapInPandas(content, "page_id long, url string, host string, layout long, content string")
            .join(_sent(of_host, "of_host"), "host", "left").join(_sent(of_layout, "of_layout"), ["host", "layout"], "left")
            .select("page_id", "url", "content", "of_host", "of_layout").mapInPandas(run, "page_id long, url string, text string"))
