"""Main text of web pages by a tree-structured graphical model.

Every block element and every run of text is a node that is content or not.  A node has
a score from its own features (element, class names, length, links), and each pair of
parent and child a potential for their two labels.  Sum-product messages go up the tree
and down again and give each node's exact probability of being content.  Weights are
trained on labelled pages by the likelihood's gradient.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from math import exp, log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html ins li main menu nav ol p pre section summary table tbody td tfoot
th thead tr ul button label select option""".split())
#: Elements whose text isn't shown.  <head> isn't one: its end tag may be left out, and whatever shows ends it.
HIDDEN = frozenset("script style template noscript noframes svg iframe object textarea title".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that end an open paragraph, and those that end an open element of the same kind.
ENDS_PARAGRAPH = BLOCKS - {"button", "label", "select", "option", "ins"}
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
            "th": ("td", "th"), "option": ("option",)}
#: What running text is made of.  An article is an element that holds much of the page's; it may be <body> itself.
PROSE = frozenset("#text p h1 h2 h3 h4 h5 h6 blockquote pre".split())
NAME = re.compile("[a-z]+")


@dataclass
class Node:
    tag: str
    parent: int
    names: list[str] = field(default_factory=list)
    text: str = ""
    linked: int = 0
    main: bool = False


class PageTree(HTMLParser):
    """Block elements and text runs of a page in document order; parents come before children."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("#root", -1)]
        self.open = [0]
        self.hidden: str | None = None
        self.links = 0
        self.run: list[str] = []
        self.linked = 0
        self.feed(html)
        self.close()
        self._flush()

    def _flush(self) -> None:
        text = " ".join("".join(self.run).split())
        if text:
            above = self.nodes[self.open[-1]]
            self.nodes.append(Node("#text", self.open[-1], [], text, self.linked, above.main))
        self.run, self.linked = [], 0

    def _leave(self, tags: tuple[str, ...], within: tuple[str, ...] = ()) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.nodes[self.open[depth]].tag
            if tag in tags:
                self._flush()
                del self.open[depth:]
                return
            if tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden:
            return
        if tag in HIDDEN:
            self.hidden = tag
        elif tag == "a":
            self.links += 1
        elif tag in VOID:
            self.run.append(" ")
            if tag == "hr":
                self._flush()
        elif tag in BLOCKS:
            if tag in ENDS_PARAGRAPH:
                self._leave(("p",), ("td", "th", "li", "div", "section", "article"))
            if tag in SIBLINGS:
                self._leave(SIBLINGS[tag], ("ul", "ol", "dl", "table", "select"))
            self._flush()
            values = dict(attrs)
            names = NAME.findall(f"{values.get('class') or ''} {values.get('id') or ''} {values.get('role') or ''}".lower())
            main = values["data-main"] != "no" if "data-main" in values else self.nodes[self.open[-1]].main
            self.nodes.append(Node(tag, self.open[-1], names, main=main))
            self.open.append(len(self.nodes) - 1)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag == self.hidden:
                self.hidden = None
        elif tag == "a":
            self.links = max(0, self.links - 1)
        elif tag in BLOCKS:
            self._leave((tag,))

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.run.append(data)
            if self.links:
                self.linked += len(data)


def features(nodes: list[Node]) -> list[list[str]]:
    """Names of the features that hold for each node."""
    size, linked = [len(n.text) for n in nodes], [n.linked for n in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        size[nodes[i].parent] += size[i]
        linked[nodes[i].parent] += linked[i]
    prose = [0] * len(nodes)
    for i, n in enumerate(nodes[1:], 1):
        if n.tag in PROSE:
            prose[n.parent] += size[i]
    out, most = [], max(prose)
    for i, n in enumerate(nodes):
        share = linked[i] / size[i] if size[i] else 0
        own = ["any", f"tag {n.tag}", f"links {min(3, int(4 * share))}"]
        own += [f"name {x}" for x in n.names]
        if i:
            own += [f"under {x}" for x in (nodes[n.parent].tag, *nodes[n.parent].names)]
        if n.tag not in PROSE:
            own += [f"holds {min(3, 4 * prose[i] // max(1, size[0]))} of the page", f"holds most {0 < prose[i] == most} {n.tag}"]
        if n.tag == "#text":
            own += [f"length {min(9, len(n.text)).bit_length() + len(n.text).bit_length()}",
                    f"ends {n.text[-1] in '.!?:;'}", f"sign {n.text[0] in '©|»›'}"]
        out.append(own)
    return out


@dataclass
class ContentModel:
    """Weights of the features, and potentials of (parent's, child's) labels."""

    weights: dict[str, float] = field(default_factory=dict)
    pairs: list[list[float]] = field(default_factory=lambda: [[0.0, 0.0], [0.0, 0.0]])

    def marginals(self, nodes: list[Node], names: list[list[str]]) -> tuple[list[float], list]:
        """Each node's probability of being content, and each edge's joint probabilities."""
        get, pairs = self.weights.get, self.pairs
        (p00, p01), (p10, p11) = ([exp(v) for v in row] for row in pairs)
        n = len(nodes)
        # Beliefs from below, as odds scaled to sum to one, so deep or broad trees don't overflow.
        low, high = [0.0] * n, [0.0] * n
        for i, own in enumerate(names):
            high[i] = sum([get(f, 0.0) for f in own])
        up = [(0.5, 0.5)] * n
        for i in range(n - 1, -1, -1):
            top = max(low[i], high[i])
            a, b = exp(max(-60.0, low[i] - top)), exp(max(-60.0, high[i] - top))
            low[i], high[i] = a / (a + b), b / (a + b)
            if i:
                m0, m1 = p00 * low[i] + p01 * high[i], p10 * low[i] + p11 * high[i]
                up[i] = m0, m1
                low[nodes[i].parent] += log(m0)
                high[nodes[i].parent] += log(m1)
        content, edges = [high[0]] + [0.0] * (n - 1), [None] * n
        for i in range(1, n):
            above, (m0, m1) = content[nodes[i].parent], up[i]
            r0, r1 = (1 - above) / m0, above / m1
            joint = r0 * p00 * low[i], r0 * p01 * high[i], r1 * p10 * low[i], r1 * p11 * high[i]
            edges[i] = joint
            content[i] = min(1.0, joint[1] + joint[3])
        return content, edges

    def fit(self, pages: list[str], rounds: int = 8, rate: float = 0.3) -> ContentModel:
        """Follow the likelihood's gradient page by page, with steps that shrink per weight."""
        trees = [PageTree(p).nodes for p in pages]
        data = [(t, features(t)) for t in trees]
        seen: dict[str, float] = {}
        for _ in range(rounds):
            for nodes, names in data:
                content, edges = self.marginals(nodes, names)
                slope: dict[str, float] = {}
                for node, own, p in zip(nodes, names, content):
                    for f in own:
                        slope[f] = slope.get(f, 0.0) + node.main - p
                for f, g in slope.items():
                    seen[f] = seen.get(f, 1.0) + g * g
                    self.weights[f] = 0.9995 * self.weights.get(f, 0.0) + rate * g / seen[f] ** 0.5
                for k in range(4):
                    g = sum((nodes[nodes[i].parent].main * 2 + nodes[i].main == k) - edges[i][k] for i in range(1, len(nodes)))
                    seen[f"pair {k}"] = seen.get(f"pair {k}", 1.0) + g * g
                    self.pairs[k // 2][k % 2] += rate * g / seen[f"pair {k}"] ** 0.5
        return self

    def blocks(self, html: str) -> list[str]:
        """The page's content blocks in order, white space collapsed."""
        nodes = PageTree(html).nodes
        content, _ = self.marginals(nodes, features(nodes))
        return [n.text for n, p in zip(nodes, content) if n.tag == "#text" and p >= 0.5]


def extract(pages: DataFrame, model: ContentModel, html: str = "html", column: str = "text") -> DataFrame:
    """Add the main text of every page: its content blocks joined by one space.

    Empty for NULL or empty pages and for pages without content.  Character references are
    decoded.  A column of that name is replaced.
    """
    @F.pandas_udf("string")
    def read(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield part.map(lambda h: " ".join(model.blocks(h)) if h else "")

    return pages.withColumn(column, read(F.col(html)))
