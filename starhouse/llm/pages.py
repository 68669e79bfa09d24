"""Main text of web pages: boosted trees over DOM nodes.

A page is parsed into its element tree. Gradient-boosted trees score every node from its
own tag and attributes, its subtree's density, its depth and its siblings. Decoding finds
the best choice for the whole tree, in which a node departs from its parent only where
the scores of its subtree outweigh the cost of a change. The trees learn from layouts laid
out anew around the text of sampled pages, so where the article is, is known."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm.common import pieces

# A quote opens a value only right after ``=``.
TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>?", re.DOTALL
)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style noscript template textarea title iframe svg".split())
#: Elements whose own text is never part of an article; blocks inside a form may be.
HIDDEN = RAW | frozenset("head select option button form label legend fieldset".split())
BLOCK = frozenset(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that end when another of these starts, if they are still open.
CLOSES = {
    "p": frozenset(["p"]), "li": frozenset(["li", "p"]), "dt": frozenset(["dt", "dd", "p"]), "dd": frozenset(["dt", "dd", "p"]),
    "tr": frozenset(["tr", "td", "th", "p"]), "td": frozenset(["td", "th", "p"]), "th": frozenset(["td", "th", "p"]),
    "option": frozenset(["option"]),
}
CHANGE = 1.0
TRAINING_PAGES = 150
TAGS = ("article", "main", "section", "div", "nav", "header", "footer", "aside", "form", "ul", "ol", "table", "p", "h1", "h2", "blockquote", "pre", "figure", "body", "dialog")
#: Words of class, id and role attributes, by what they usually mark.
ATTRIBUTE_WORDS = {
    "content": "article body content entry main post prose story text",
    "navigation": "breadcrumb breadcrumbs links menu nav navbar navigation pager pagination toc",
    "frame": "banner bottom copyright foot footer head header masthead top",
    "side": "aside complementary rail related sidebar side widget recommended trending",
    "advert": "ad ads advert advertisement promo promotion sponsor sponsored",
    "notice": "alert consent cookie cookies gdpr modal newsletter notice overlay popup subscribe toast",
    "comments": "comment comments disqus discussion replies reply respond reviews",
    "form": "form login search signup share social",
}
WORD_KIND = {word: i for i, words in enumerate(ATTRIBUTE_WORDS.values()) for word in words.split()}


@dataclass
class Node:
    tag: str
    parent: int
    depth: int
    words: tuple[int, ...] = ()
    attributes: str = ""
    edge: int = 0  # nearest block or option around the node's text, itself included
    parts: list[tuple[int, str]] = field(default_factory=list)  # position on the page, text


def parse(page: str) -> list[Node]:
    """Element nodes in page order, parents first. Text belongs to its nearest element."""
    nodes, at, position = [Node("#page", -1, 0)], 0, 0
    current = 0
    opened: dict[str, list[int]] = {}  # elements around the current place, by tag

    def leave(outer: int) -> None:
        nonlocal current
        while current != outer:
            opened[nodes[current].tag].pop()
            current = nodes[current].parent

    def text(raw: str) -> None:
        nonlocal position
        position += 1
        if raw and nodes[current].tag not in RAW:
            nodes[current].parts.append((position, html.unescape(raw)))

    while (found := TOKEN.search(page, at)) is not None:
        text(page[at : found.start()])
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            around = opened.get(tag)
            # The closing tag of an inline element never ends the block around it.
            if around and (tag in BLOCK or around[-1] >= nodes[current].edge):
                leave(nodes[around[-1]].parent)
            continue
        if tag == "wbr":  # only a place where a long word may be broken
            continue
        if tag in VOID:
            position += 1
            nodes[current].parts.append((position, " "))
            continue
        if tag in BLOCK or tag in CLOSES:
            ends = CLOSES.get(tag, frozenset(["p"]))
            while nodes[edge := nodes[current].edge].tag in ends:
                leave(nodes[edge].parent)
        words = []
        for attribute in ATTRIBUTE.finditer(found[3]):
            value = attribute[2] or attribute[3] or attribute[4] or ""
            words += [WORD_KIND[w.lower()] for w in PART.findall(value) if w.lower() in WORD_KIND]
        nodes.append(Node(tag, current, nodes[current].depth + 1, tuple(words), found[3]))
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>?", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        else:
            opened.setdefault(tag, []).append(len(nodes) - 1)
            nodes[-1].edge = len(nodes) - 1 if tag in BLOCK or tag == "option" else nodes[current].edge
            current = len(nodes) - 1
    text(page[at:])
    return nodes


def bits(marks: list[int], size: int) -> np.ndarray:
    """Rows of ``size`` flags from the bits of numbers."""
    return (np.array(marks, np.int64)[:, None] >> np.arange(size)) & 1


TAG_MARK = {tag: 1 << i for i, tag in enumerate(TAGS)}


def node_features(nodes: list[Node]) -> np.ndarray:
    """One row per node: subtree text, link and tag density, depth, place among its
    siblings, and the tag and attribute words of the node and of its ancestors."""
    n = len(nodes)
    parent = [max(0, x.parent) for x in nodes]
    chars = [sum(len(t) for _, t in x.parts) for x in nodes]
    links = [c if x.tag == "a" else 0 for c, x in zip(chars, nodes)]
    tags, index, siblings = [1] * n, [0] * n, [0] * n
    own = [TAG_MARK.get(x.tag, 0) | sum(1 << (len(TAGS) + w) for w in set(x.words)) for x in nodes]
    above = [0] * n
    for i in range(1, n):
        p = parent[i]
        above[i] = above[p] | own[p]
        index[i] = siblings[p]
        siblings[p] += 1
    for i in range(n - 1, 0, -1):
        p = parent[i]
        chars[p] += chars[i]
        links[p] += links[i]
        tags[p] += tags[i]
    size, up = np.array(chars, float), np.array(parent)
    count = np.array(siblings)[up]
    size_or_one = np.maximum(1, size)
    plain = np.column_stack(
        [
            np.log1p(size), size / size_or_one[0], links / size_or_one, size / tags, [x.depth for x in nodes],
            index / np.maximum(1, count), np.log1p(count), size / size_or_one[up],
        ]
    )
    width = len(TAGS) + len(ATTRIBUTE_WORDS)
    return np.hstack([plain, bits(own, width), bits(above, width)]).astype(np.float32)


@dataclass
class Stump:
    """A regression tree of depth three in level order: seven tests and eight leaves."""

    column: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        at = np.zeros(len(features), np.int64)
        rows = np.arange(len(features))
        for _ in range(3):
            at = 2 * at + 1 + (features[rows, self.column[at]] > self.cut[at])
        return self.leaf[at - 7]


def best_cut(features: np.ndarray, slope: np.ndarray, weight: np.ndarray) -> tuple[int, float]:
    """The test with the largest gain of second-order boosting, over up to 16 cuts a column."""
    best, choice = 1e-6, (0, np.inf)
    whole = slope.sum() ** 2 / (weight.sum() + 1)
    for column in range(features.shape[1]):
        values = features[:, column]
        for cut in np.unique(np.quantile(values, np.linspace(0, 1, 17)[:-1])) if len(values) else []:
            right = values > cut
            g, h = slope[right].sum(), weight[right].sum()
            gain = g**2 / (h + 1) + (slope.sum() - g) ** 2 / (weight.sum() - h + 1) - whole
            if gain > best:
                best, choice = gain, (column, float(cut))
    return choice


def boost(features: np.ndarray, label: np.ndarray, trees: int = 60, rate: float = 0.3) -> list[Stump]:
    """Gradient-boosted trees for the log-odds of ``label``."""
    model, score = [], np.zeros(len(label))
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, weight = label - chance, chance * (1 - chance)
        tree = Stump(np.zeros(7, np.int64), np.full(7, np.inf), np.zeros(8))
        members = {0: np.arange(len(label))}
        for node in range(15):
            rows = members[node]
            if node >= 7:
                tree.leaf[node - 7] = rate * slope[rows].sum() / (weight[rows].sum() + 1)
                continue
            tree.column[node], tree.cut[node] = best_cut(features[rows], slope[rows], weight[rows])
            right = features[rows, tree.column[node]] > tree.cut[node]
            members[2 * node + 1], members[2 * node + 2] = rows[~right], rows[right]
        model.append(tree)
        score += tree.predict(features)
    return model


def decode(nodes: list[Node], odds: list[float]) -> list[bool]:
    """Which nodes' own text is kept: the choice with the largest sum of log-odds over the
    nodes that have text, less ``CHANGE`` for every node that departs from its parent."""
    worth = [o if any(not t.isspace() for _, t in x.parts) else 0.0 for o, x in zip(odds, nodes)]
    keep, drop = worth, [-w for w in worth]
    for i in range(len(nodes) - 1, 0, -1):
        p = nodes[i].parent
        keep[p] += max(keep[i], drop[i] - CHANGE)
        drop[p] += max(drop[i], keep[i] - CHANGE)
    side = [keep[0] > drop[0]]
    for i in range(1, len(nodes)):
        above = side[nodes[i].parent]
        side.append(keep[i] - CHANGE * (not above) > drop[i] - CHANGE * above)
    return [s and x.tag not in HIDDEN for s, x in zip(side, nodes)]


def kept_text(nodes: list[Node], side: list[bool]) -> str:
    """Text of the kept nodes, block by block in page order."""
    parts: list[tuple[int, int, str]] = []
    block = np.zeros(len(nodes), np.int64)
    for i, node in enumerate(nodes):
        block[i] = i if node.tag in BLOCK or i == 0 else block[node.parent]
        if side[i]:
            parts += [(position, int(block[i]), text) for position, text in node.parts]
    blocks: list[str] = []
    last = None
    for _, owner, text in sorted(parts):
        if owner == last:
            blocks[-1] += text
        else:
            blocks.append(text)
        last = owner
    return " ".join(t for t in (" ".join(b.split()) for b in blocks) if t)


#: Wrappers of articles and of the other parts of a page, for training layouts.
ARTICLES = (
    "article", "article class=post", "main", "div class=content", "div id=main-content", "div class='post-body entry'",
    "section class=article-text", "div role=main",
)
OTHERS = (
    "nav", "header", "footer", "aside", "form", "ul class=menu", "div class=ad", "div class=advertisement", "div class=promo",
    "div class=sponsored", "div class=sidebar", "aside class=related", "div id=cookie-notice", "div class='alert notice'",
    "div class=newsletter", "div class=breadcrumbs", "section class=comments", "div id=comments", "div class=comment",
    "div class=footer", "div id=header", "div class=navbar", "div class=share", "dialog class=modal", "section id=respond",
)


def training_page(paragraphs: list[str], rng: np.random.Generator) -> str:
    """A layout around known text. Main parts carry the attribute ``main``."""
    pick = lambda options: options[int(rng.integers(len(options)))]

    some = lambda text: text[: int(rng.integers(5, 90))] if rng.random() < 0.3 else text  # short lines occur anywhere

    def block(opening: str, inner: str, main: bool) -> str:
        return f"<{opening}{' main' if main else ''}>{inner}</{opening.split()[0]}>"

    def other() -> str:
        kind, texts = int(rng.integers(4)), [pick(paragraphs) for _ in range(int(rng.integers(1, 4)))]
        if kind == 0:
            inner = "<ul>" + "".join(f"<li><a href=x>{t[:20]}</a></li>" for t in texts * 2) + "</ul>"
        elif kind == 1:
            inner = some(texts[0])
        else:
            inner = "".join(f"<p>{t if kind == 2 else t[:60]}</p>" for t in texts)
        return block(pick(OTHERS), inner, False)

    inner = [block("h1", pick(paragraphs)[:60], True)] if rng.random() < 0.8 else []
    for _ in range(int(rng.integers(1, 12))):
        tag = pick(("p", "p", "p", "p", "p", "p", "h2", "blockquote", "div", "pre"))
        text = some(pick(paragraphs))
        inner.append(block(tag, block("b", text, True) if rng.random() < 0.1 else text, True))
        if rng.random() < 0.08:
            inner.append(other())
        if rng.random() < 0.08:
            inner.append(block("ul", "".join(block("li", pick(paragraphs)[:90], True) for _ in range(3)), True))
    body = [other() for _ in range(int(rng.integers(0, 4)))] + [block(pick(ARTICLES), "".join(inner), True)]
    body += [other() for _ in range(int(rng.integers(0, 4)))]
    page = "".join(body)
    return f"<html><body>{f'<div class=page>{page}</div>' if rng.random() < 0.4 else page}</body></html>"


def fit(pages: DataFrame, rows: int = TRAINING_PAGES) -> list[Stump]:
    """Trains on layouts with the paragraphs of at most ``rows`` pages (page_id, html),
    taken in an order given by a hash of the id."""
    chosen = pages.where("html is not null").select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(rows)
    # Only the chosen pages' texts leave their tasks.
    found = pages.where("html is not null").join(F.broadcast(chosen), "page_id", "left_semi").select("page_id", "html").collect()
    sample = sorted(found, key=lambda row: (row["page_id"], row["html"]))
    rng, features, label = np.random.default_rng(5), [], []
    for row in sample:
        found = [html.escape(" ".join(t.split())) for n in parse(row["html"]) for _, t in n.parts if len(t) > 20]
        for _ in range(3):
            nodes = parse(training_page(found or ["A short line of text."], rng))
            texts = [i for i, n in enumerate(nodes) if n.parts]
            features.append(node_features(nodes)[texts])
            label += [float(nodes[i].attributes.endswith(" main")) for i in texts]
    return boost(np.concatenate(features), np.array(label)) if features else []


def main_text(page: str, model: list[Stump]) -> str:
    nodes = parse(page)
    features = node_features(nodes)
    return kept_text(nodes, decode(nodes, sum(tree.predict(features) for tree in model).tolist()))


def extracted(pages: DataFrame, model: list[Stump]) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html): the article
    without menus, notices and the like, its blocks joined by spaces. Null and empty
    pages, and pages without an article, have an empty text. Unclosed and cut-off markup
    is read as browsers do, as far as it goes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "html"):
            found = [main_text(page, model) if page else "" for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(found, pa.string())], ["page_id", "url", "text"]
            )

    source = pages.select("page_id", F.col("url").cast("string"), F.col("html").cast("string"))
    kind = source.schema["page_id"].dataType.simpleString()
    return source.mapInArrow(run, f"page_id {kind}, url string, text string")
