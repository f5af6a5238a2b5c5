"""The main text of web pages, by boosted trees over the nodes of the page.

Every block element of a page is described by numbers: how much text its subtree
holds, how dense that is in tags and links, how deep it lies, what stands
beside it, and what its own and its ancestors' names and attributes hint at.
Gradient-boosted trees, trained by Spark on pages with known main text, turn
these into the probability that the element belongs to the main text.

Inline elements, like bold words and links, go with the block they stand in.
Blocks are not judged alone: one inside a dropped block is dropped. The
choice for a whole page is the most likely one under that rule, found from the
leaves up.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from mosaico.llm.layouts import Page
from mosaico.llm.text import cut_lineage

TRAINING_PAGES = 1000
TREES = 20
DEPTH = 5

VOID = set("area base br col embed hr img input link meta source track wbr".split())
NEVER_TEXT = set("head title script style template noscript svg iframe object select textarea button".split())
IN_HEAD = set("title script style template noscript base link meta".split())
BLANK = " \t\n\f\r\ufeff"
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
             "span strike strong sub sup time tt u var wbr".split())
CLOSES_ITSELF = {"li": {"ul", "ol", "menu"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"},
                 "dt": {"dl"}, "dd": {"dl"}, "option": {"select"}}
# What the words in class, id and role hint at, together with the tag.
HINTS = {
    "main": "article content post entry story main body text blog",
    "menu": "nav menu navbar breadcrumb breadcrumbs tabs pagination toolbar",
    "edge": "header footer masthead copyright legal top bottom contentinfo banner",
    "side": "aside sidebar related widget recommended more complementary share social",
    "notice": "cookie consent notice alert newsletter popup modal gdpr subscribe",
    "advert": "ad ads advert advertisement sponsored sponsor promo promoted",
    "reply": "comment comments reply replies discussion responses respond disqus",
    "form": "form search login signup contact",
}
HINT_OF = {word: i for i, words in enumerate(HINTS.values()) for word in words.split()}
TAGS = ("p", "div", "ul", "li", "a", "table", "section", "h1", "h2", "h3")


@dataclass(slots=True)
class Node:
    tag: str
    parent: int
    depth: int
    order: int  # among the elements of its parent
    hints: list[int]
    main: bool = False
    children: int = 0
    chars: int = 0  # of the subtree, as the next three
    link_chars: int = 0
    tags: int = 0
    words: int = 0
    height: int = 0


@dataclass(slots=True)
class Parsed:
    nodes: list[Node] = field(default_factory=list)
    texts: list[tuple[int, str]] = field(default_factory=list)  # node, text; node -1: a block ends

    def judged(self) -> list[int]:
        """The nodes that are blocks."""
        return [i for i, n in enumerate(self.nodes) if i and n.tag not in INLINE]


class PageParser(HTMLParser):
    """Builds the nodes of a page and its runs of text, in page order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.page = Parsed([Node("", -1, 0, 0, [0] * len(HINTS))])
        self.open = [0]
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # in ``open``, by tag
        self.silent = 0  # open elements whose text is never shown
        self.seen: set[str] = set()  # of html, head and body

    def close_to(self, at: int) -> None:
        for i in self.open[at:]:
            tag = self.page.nodes[i].tag
            self.silent -= tag in NEVER_TEXT
            self.places[tag].pop()
            if tag not in INLINE:
                self.page.texts.append((-1, ""))
        del self.open[at:]

    def find_open(self, tag: str, within: set[str]) -> int | None:
        """Where the innermost open ``tag`` is, unless a tag of ``within`` is open inside it."""
        if not self.places[tag]:
            return None
        at = self.places[tag][-1]
        return None if any(self.places[w] and self.places[w][-1] > at for w in within) else at

    def enter_body(self) -> None:
        """Content starts: end an open head, and open a body if the page left it out."""
        if "body" not in self.seen and self.page.nodes[self.open[-1]].tag in ("", "html", "head"):
            self.handle_starttag("body", [])

    def starts_again(self, tag: str) -> bool:
        """Whether ``html``, ``head`` or ``body`` comes too late to count. If not, what
        HTML lets a page leave out before it is opened or closed."""
        if tag in self.seen or "body" in self.seen:
            return True
        if tag != "html" and "html" not in self.seen:
            self.handle_starttag("html", [])
        self.seen.add(tag)
        if tag == "body":
            at = self.find_open("head", set())
            if at is not None:
                self.close_to(at)
        return False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        nodes = self.page.nodes
        if tag in ("html", "head", "body"):
            if self.starts_again(tag):
                return
        elif tag not in IN_HEAD and tag not in VOID:
            self.enter_body()
        if tag in VOID:
            if tag == "br":
                self.handle_data(" ")
            elif tag == "hr":
                self.page.texts.append((-1, ""))
            return
        if tag not in INLINE:
            at = self.find_open("p", {"button", "td", "th", "table"})
            if at is not None:
                self.close_to(at)
            self.page.texts.append((-1, ""))
        if tag in CLOSES_ITSELF:
            at = self.find_open(tag, CLOSES_ITSELF[tag])
            if at is not None:
                self.close_to(at)
        up = nodes[self.open[-1]]
        hints = [0] * len(HINTS)
        named = [tag] + [v for k, v in attrs if v and k in ("class", "id", "role")]
        for word in re.findall("[a-z]+", " ".join(named).lower()):
            if word in HINT_OF:
                hints[HINT_OF[word]] = 1
        nodes.append(Node(tag, self.open[-1], len(self.open), up.children, hints,
                          any(k == "data-main" for k, _ in attrs)))
        up.children += 1
        self.places[tag].append(len(self.open))
        self.open.append(len(nodes) - 1)
        self.silent += tag in NEVER_TEXT

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # browsers ignore the closing slash

    def handle_endtag(self, tag: str) -> None:
        if tag in ("html", "body"):
            return  # what follows still belongs to the body
        at = self.find_open(tag, set())
        if at is not None:
            self.close_to(at)

    def handle_data(self, data: str) -> None:
        if data.strip(BLANK):
            self.enter_body()
        if not self.silent:
            self.page.texts.append((self.open[-1], data))


def parse(html: str | None) -> Parsed:
    parser = PageParser()
    parser.feed(html or "")
    parser.close()
    parser.close_to(1)
    page = parser.page
    for i, text in page.texts:
        if i >= 0:
            node = page.nodes[i]
            n = len(text)
            node.chars += n
            node.words += text.count(" ") + 1 if n and not text.isspace() else 0
            node.link_chars += n if node.tag == "a" else 0
    for node in reversed(page.nodes[1:]):  # children come after their parents
        up = page.nodes[node.parent]
        up.chars += node.chars
        up.words += node.words
        up.link_chars += node.chars if node.tag == "a" else node.link_chars
        up.tags += node.tags + 1
        up.height = max(up.height, node.height + 1)
        up.main |= node.main
    return page


def features(page: Parsed) -> list[list[float]]:
    """One row of numbers for each judged node."""
    nodes, rows = page.nodes, []
    above: list[list[int]] = [nodes[0].hints]
    total = max(1, nodes[0].chars)
    for node in nodes[1:]:
        up = nodes[node.parent]
        inherited = above[node.parent]
        above.append([a | b for a, b in zip(inherited, node.hints)])
        if node.tag in INLINE:
            continue
        chars = max(1, node.chars)
        rows.append([
            node.chars, node.words, node.chars / total, node.chars / max(1, up.chars),
            node.chars / (node.tags + 1), node.link_chars / chars, up.link_chars / max(1, up.chars),
            node.depth, node.height, node.tags, node.children, node.order, up.children,
            node.order / up.children, *node.hints, *inherited, *(node.tag == t for t in TAGS)])
    return rows


class Trees:
    """A trained forest as arrays, to score many nodes at once in any process."""

    def __init__(self, model: GBTClassificationModel):
        split, low, high, value, self.roots = [], [], [], [], []

        def add(node, weight: float) -> int:
            at = len(value)
            leaf = node.numDescendants() == 0
            split.append((0, 0.0) if leaf else (node.split().featureIndex(), node.split().threshold()))
            value.append(weight * node.prediction())
            low.append(at)
            high.append(at)
            if not leaf:
                low[at], high[at] = add(node.leftChild(), weight), add(node.rightChild(), weight)
            return at

        for tree, weight in zip(model.trees, model.treeWeights):
            self.roots.append(add(tree._call_java("rootNode"), weight))
        self.feature, self.threshold = np.array([s[0] for s in split]), np.array([s[1] for s in split])
        self.low, self.high, self.value = np.array(low), np.array(high), np.array(value)

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        every, out = np.arange(len(rows)), np.zeros(len(rows))
        for root in self.roots:
            at = np.full(len(rows), root)
            for _ in range(DEPTH):
                at = np.where(rows[every, self.feature[at]] <= self.threshold[at], self.low[at], self.high[at])
            out += self.value[at]
        return 2 * out


def train(spark: SparkSession, pages: int = TRAINING_PAGES) -> Trees:
    """Boosted trees trained by Spark on ``pages`` made-up pages."""
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for seed in batch["id"]:
                page = parse(Page(int(seed)).html())
                yield pd.DataFrame({"row": features(page), "label": [float(page.nodes[i].main) for i in page.judged()]})

    rows = spark.range(0, pages, 1, 4).mapInPandas(describe, "row array<double>, label double")
    rows = cut_lineage(rows.select(array_to_vector("row").alias("features"), "label"))
    return Trees(GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1).fit(rows))


def main_text(page: Parsed, log_odds: np.ndarray) -> str:
    """The text of the nodes kept by the most likely consistent choice."""
    nodes = page.nodes
    keep, drop = [0.0] * len(nodes), [0.0] * len(nodes)  # log of the probabilities
    for i, yes, no in zip(page.judged(), -np.logaddexp(0, -log_odds), -np.logaddexp(0, log_odds)):
        keep[i], drop[i] = float(yes), float(no)
    kept = [True] * len(nodes)
    for i in range(len(nodes) - 1, 0, -1):  # children before parents
        kept[i] = keep[i] >= drop[i]
        up = nodes[i].parent
        keep[up] += max(keep[i], drop[i])
        drop[up] += drop[i]
    for i in range(1, len(nodes)):
        kept[i] &= kept[nodes[i].parent]
    blocks, block = [], []
    for i, text in [*page.texts, (-1, "")]:
        if i >= 0:
            if i and kept[i]:
                block.append(text)
        elif block:
            joined = " ".join("".join(block).split())
            if joined:
                blocks.append(joined)
            block = []
    return "\n".join(blocks)


def extract(html: Column, trees: Trees) -> Column:
    """The main text of a page: its blocks in page order, one per line, white
    space within a block turned into single spaces. Empty for null, for an empty
    page, and for text outside of any element."""
    @F.pandas_udf("string")
    def of(pages: pd.Series) -> pd.Series:
        out = []
        for at in range(0, len(pages), 200):
            parsed = [parse(h) for h in pages.iloc[at:at + 200]]
            rows = [features(p) for p in parsed]
            flat = np.array([r for page in rows for r in page], dtype=float)
            scores = trees.log_odds(flat) if len(flat) else np.zeros(0)
            ends = np.cumsum([len(r) for r in rows])
            out.extend(main_text(p, scores[end - len(r):end]) for p, r, end in zip(parsed, rows, ends))
        return pd.Series(out, dtype=object)
    return of(html)
