"""The main text of web pages, found with a tree-structured graphical model.

Every element of a page is a node that either belongs to the article or does not.  Two kinds
of potential tell how likely that is: one for each parent and child, by what the mark-up
calls them, and one for each block of text, by its length, its links and how it ends.
Sum-product messages run from the leaves to the root and back, and give every node its exact
marginal probability.  A page's text is that of the nodes that more likely belong to the article.

The potentials are estimated from pages that mark their article.  These are counted as they
are, and again with the mark or all marks overlooked, which teaches the model to find
articles that are not marked.  Pages are counted by Spark; the model has some hundred numbers.
"""

from __future__ import annotations

import math
import re
import sys
from ast import literal_eval
from collections import Counter, defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SILENT = frozenset("head script style template noscript textarea select option svg math iframe object canvas audio video".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rt s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
CUT_OFF = re.compile(r"<[A-Za-z/!][^<>]*\Z")  # a tag or comment that the page's end cuts off
ENDED_BY_SAME = frozenset("li dt dd tr td th".split())

# What elements and the words in their class, id and role say about them.
FURNITURE_TAGS = frozenset("nav footer aside form button dialog menu fieldset".split())
FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement sponsored promo banner cookie cookies consent gdpr notice popup modal overlay newsletter "
    "subscribe signup login search nav navbar navigation menu breadcrumb breadcrumbs pagination pager sidebar complementary "
    "widget related recommended share sharing social follow footer contentinfo comment comments reply replies respond "
    "disqus discussion".split())
HEADER_WORDS = frozenset("header masthead".split())
ARTICLE_TAGS = frozenset("article main".split())
ARTICLE_WORDS = frozenset("article articlebody main story".split())

PAGE, BLOCK, SPAN, ARTICLE, FURNITURE = "page", "block", "span", "article", "furniture"
STAY = 50.0  # earlier belief, in counts, that a child is what its parent is
NAMED = 20_000.0  # the same, that menus, adverts and the like are no article
MISLEADING = 0.05  # so often a block looks like one of the other side
LOOSE = math.log(0.1)  # log odds that a page without a marked article is one itself
EVIDENCE = 2.0  # the blocks of a page count together as at most so many independent ones


class Model(NamedTuple):
    """``follows``: P(child in article) if the parent is not, and if it is, by marked, parent's and child's kind.

    ``shapes``: how the logarithm of the odds changes with a block's shape.
    """
    follows: dict
    shapes: dict


class PageTree(HTMLParser):
    """Elements as lists of parents and kinds, in page order, and the pieces of text they hold."""

    def __init__(self, html: str):
        super().__init__()
        self.parents, self.kinds = [-1], [PAGE]
        self.blocks, self.pieces = [0], []  # each block's element; (element, block, text, linked)
        self._open, self._counts, self._within = [("", 0)], Counter(), Counter()
        self.feed(CUT_OFF.sub("", html))
        self.close()

    def _kind(self, tag: str, attributes: list) -> str:
        if tag in ("html", "body"):
            return PAGE
        named = dict(attributes)
        words = set(re.findall("[a-z]+", " ".join(named.get(a) or "" for a in ("class", "id", "role", "itemprop")).lower()))
        header = (tag == "header" or words & HEADER_WORDS) and not self._within[ARTICLE]
        if tag in FURNITURE_TAGS or words & FURNITURE_WORDS or header or "hidden" in named:
            return FURNITURE
        if tag in ARTICLE_TAGS or words & ARTICLE_WORDS:
            return ARTICLE
        return SPAN if tag in INLINE else BLOCK

    def _leave(self, tag: str) -> None:
        """Close the innermost open element of this name and all within it."""
        while True:
            name, node = self._open.pop()
            self._counts[name] -= 1
            self._within[self.kinds[node]] -= 1
            self._counts["silent"] -= name in SILENT
            if name == tag:
                break
        if tag not in INLINE:
            self._new_block()

    def _new_block(self) -> None:
        self.blocks.append(next(node for name, node in reversed(self._open) if name not in INLINE))

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag in VOID:
            if tag == "hr":
                self._new_block()
            return self.handle_data(" ")
        if tag not in INLINE and self._counts["p"]:
            self._leave("p")
        if tag == "body" and self._counts["head"]:
            self._leave("head")
        if tag in ENDED_BY_SAME and self._open[-1][0] == tag:
            self._leave(tag)
        kind = self._kind(tag, attributes)
        self.parents.append(self._open[-1][1])
        self.kinds.append(kind)
        self._open.append((tag, len(self.kinds) - 1))
        self._counts[tag] += 1
        self._within[kind] += 1
        self._counts["silent"] += tag in SILENT
        if tag not in INLINE:
            self._new_block()

    def handle_startendtag(self, tag: str, attributes: list) -> None:
        self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if not self._counts[tag]:
            return
        if tag in INLINE:  # an inline end tag does not close the blocks around it
            within = next(name for name, _ in reversed(self._open) if name == tag or name not in INLINE)
            if within != tag:
                return
        self._leave(tag)

    def handle_data(self, text: str) -> None:
        if not self._counts["silent"]:
            self.pieces.append((self._open[-1][1], len(self.blocks) - 1, text, self._counts["a"] > 0))

    def shapes(self) -> list[tuple[int, tuple]]:
        """Each block of text: its element, and its length, whether it is mostly links, and whether it ends a sentence."""
        letters, linked, ends = Counter(), Counter(), {}
        for _, block, text, in_link in self.pieces:
            text = text.strip()
            if text:
                letters[block] += len(text)
                linked[block] += len(text) * in_link
                ends[block] = text[-1] in ".!?…:;\"”"
        return [(self.blocks[b], (min(4, n.bit_length() // 2), 2 * linked[b] > n, ends[b])) for b, n in letters.items()]

    def text(self, wanted: list[bool]) -> str:
        """The text of the wanted elements: white space made one space, a line for each block."""
        lines = defaultdict(list)
        for node, block, text, _ in self.pieces:
            if wanted[node]:
                lines[block].append(text)
        return "\n".join(filter(None, (" ".join("".join(parts).split()) for parts in lines.values())))


def _inside_article(tree: PageTree) -> list[bool]:
    inside = []
    for parent, kind in zip(tree.parents, tree.kinds):
        around = parent >= 0 and inside[parent]
        barred = parent >= 0 and tree.kinds[parent] == FURNITURE
        inside.append(kind != FURNITURE and (around or kind == ARTICLE and not barred))
    return inside


def _examples(batches):
    """Count the potentials' cases on pages that mark their article."""
    counts = Counter()
    for batch in batches:
        for html in batch.column(0):
            tree = PageTree(html.as_py() or "")
            inside = _inside_article(tree)
            if not any(inside):
                continue
            for overlooked in ((), (ARTICLE,), (ARTICLE, FURNITURE)):
                kinds = [BLOCK if kind in overlooked else kind for kind in tree.kinds]
                for node, parent in enumerate(tree.parents):
                    if kinds[node] != PAGE:
                        counts["follows", not overlooked, kinds[parent], kinds[node], inside[parent], inside[node]] += 1
            for node, shape in tree.shapes():
                counts["shape", *shape, "", inside[node]] += 1
    yield pa.record_batch([pa.array([repr(case) for case in counts], pa.string()), pa.array(counts.values(), pa.int64())],
                          ["case", "n"])


def _earlier_belief(parent: str, kind: str, inside: bool) -> tuple[float, float]:
    """Counts for and against a child in the article, before any page is seen."""
    if kind == FURNITURE:
        return 1.0, NAMED
    if kind == PAGE:
        return (NAMED, 1.0) if inside else (1.0, NAMED)
    if parent == FURNITURE and not inside:
        return 1.0, NAMED
    if inside or kind == ARTICLE:
        return STAY, 1.0
    return (1.0, STAY) if kind == SPAN or parent == ARTICLE else (1.0, 1.0)


def train_text_model(pages: DataFrame, html_column: str = "html") -> Model:
    """Estimate the potentials from all pages that mark their article with an element or its name.

    Without such pages the model holds its earlier beliefs alone.
    """
    rows = (pages.select(html_column).mapInArrow(_examples, "case string, n long")
            .groupBy("case").agg(F.sum("n").alias("n")).collect())
    counts = Counter({literal_eval(row["case"]): row["n"] for row in rows})
    kinds = (PAGE, BLOCK, SPAN, ARTICLE, FURNITURE)
    follows = {}
    for marked in (False, True):
        for parent in kinds:
            for kind in kinds:
                chances = []
                for inside in (False, True):
                    yes, no = (earlier + counts["follows", marked, parent, kind, inside, member]
                               for earlier, member in zip(_earlier_belief(parent, kind, inside), (True, False)))
                    chances.append(yes / (yes + no))
                follows[marked, parent, kind] = tuple(chances)
    shapes = {case[1:4] for case in counts if case[0] == "shape"}
    shares = [{shape: (1 + counts["shape", *shape, "", member]) for shape in shapes} for member in (False, True)]
    outside, inside = ({shape: n / sum(share.values()) for shape, n in share.items()} for share in shares)
    return Model(follows, {shape: math.log((inside[shape] + MISLEADING * outside[shape])
                                           / (outside[shape] + MISLEADING * inside[shape])) for shape in shapes})


def _chance(log_odds: float) -> float:
    return 1 / (1 + math.exp(-max(-500.0, min(500.0, log_odds))))


def article_log_odds(tree: PageTree, model: Model) -> list[float]:
    """The marginal of every element, as the logarithm of its odds to belong to the article.

    Elements come after their parents, so one pass from the end carries the messages to the
    root, and one from the start carries them back.
    """
    marked = any(_inside_article(tree))
    shapes, beliefs = tree.shapes(), [0.0] * len(tree.kinds)
    beliefs[0] = -math.log(NAMED) if marked else LOOSE
    weight = min(1.0, EVIDENCE / max(1, len(shapes)))
    for node, shape in shapes:
        beliefs[node] += weight * model.shapes.get(shape, 0.0)
    follows = [model.follows[marked, tree.kinds[parent], kind] for parent, kind in zip(tree.parents, tree.kinds)]
    messages = [0.0] * len(beliefs)
    for node in range(len(beliefs) - 1, 0, -1):
        member, (outside, inside) = _chance(beliefs[node]), follows[node]
        messages[node] = (math.log(inside * member + (1 - inside) * (1 - member))
                          - math.log(outside * member + (1 - outside) * (1 - member)))
        beliefs[tree.parents[node]] += messages[node]
    for node in range(1, len(beliefs)):
        parent, (outside, inside) = _chance(beliefs[tree.parents[node]] - messages[node]), follows[node]
        member = parent * inside + (1 - parent) * outside
        beliefs[node] += math.log(member) - math.log(1 - member)
    return beliefs


def main_text(html: str | None, model: Model) -> str:
    tree = PageTree(html or "")
    return tree.text([odds > 0 for odds in article_log_odds(tree, model)])


def extract_main_text(pages: DataFrame, model: Model, html_column: str = "html") -> DataFrame:
    """Every page with ``text``, its main text, and ``n_chars``, the code points in it.

    The html itself and columns named ``text`` or ``n_chars`` are left out; other columns are
    kept.  A page that is null, empty or without an article has an empty text.  Repeated rows
    give repeated results.
    """
    kept = [c for c in pages.columns if c not in (html_column, "text", "n_chars")]

    def extract(batches):
        for batch in batches:
            texts = [main_text(html.as_py(), model) for html in batch.column(html_column)]
            yield pa.record_batch([*(batch.column(c) for c in kept), pa.array(texts, pa.string())], [*kept, "text"])

    found = pages.select(*kept, html_column)
    schema = found.drop(html_column).withColumn("text", F.lit("")).schema
    return found.mapInArrow(extract, schema).withColumn("n_chars", F.length("text").cast("long"))
