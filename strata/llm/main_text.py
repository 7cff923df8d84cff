"""Main text of web pages by belief propagation on the DOM tree.

Every block element is a node that is content or not.  The model has a
potential for each element's own traits (tag, names, amount of text and links)
and one for each parent and child.  Sum-product messages passed up and then
down the tree give each node's probability of being content.  The potentials
are the relative frequencies in pages whose content is marked.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.page_designs import designed_pages

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "del", "dfn", "em", "font", "i", "img", "input", "ins", "kbd", "label", "mark",
          "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements whose text is never shown as text of the page.
HIDDEN = {"head", "script", "style", "noscript", "template", "iframe", "object", "svg", "canvas", "title", "textarea", "select", "button"}
#: Elements that may stand in a head; anything else ends it, as its end tag may be left out.
IN_HEAD = {"html", "head", "title", "base", "basefont", "bgsound", "link", "meta", "style", "script", "noscript", "noframes", "template"}
#: Elements that end when another of the group begins in the same parent.
SIBLINGS = {t: group for group in ({"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}) for t in group}

#: Pages with marked content (attribute ``main``; what is inside is content too unless ``main=no``), made up for training.
LABELLED_PAGES = [
    """<body><nav><ul><li><a>Home</a></li><li><a>News</a></li></ul></nav><article main><h1>Bridge opens</h1><p>The new bridge over the river
    opened on Monday after three years of work.</p><p>It is free.</p></article><footer>&copy; The Paper. All rights reserved.</footer></body>""",
    """<body><header><h1><a>My site</a></h1><form><input></form></header><main main><h1>How to bake bread</h1><p>Mix flour, water, salt and yeast, and
    leave the dough to rise for an hour.</p><ul><li>500 g flour</li><li>7 g yeast</li></ul><blockquote>Bread is patience.</blockquote></main>
    <aside><h2>Related</h2><ul><li><a>Cakes</a></li><li><a>Pies</a></li></ul></aside><footer><p>Contact</p></footer></body>""",
    """<body><div class="cookie-notice"><p>We use cookies to improve your visit.</p><a>Accept</a></div><div class="menu"><a>One</a><a>Two</a></div>
    <div class="post-content" main><h2>A walk in the hills</h2><p>We left early, while the valley was still in fog, and climbed until noon.</p>
    <div class="ad" main=no>Buy boots now</div><p>The view was worth it.</p></div><div class="sidebar"><p>About the author of this blog.</p></div></body>""",
    """<body><div class="ad">Save on shoes today only</div><article main><h1>Results</h1><p>The team won the match in the last minute.</p><table><tr><td>Home</td>
    <td>2</td></tr></table></article><section class="comments"><h3>Comments</h3><div class="comment"><p>Great match, I was there with my son!</p></div>
    <div class="comment"><p>The referee was asleep again, as in every match of this season.</p></div></section><footer>Imprint</footer></body>""",
    """<body><header class="top"><p>Daily news since 1950</p></header><div id="content" main><p>Prices rose by two percent in May, the office for
    statistics said.</p><p>Food was the main reason.</p><form class="newsletter" main=no><p>Get our letter every week.</p></form></div>
    <div id="footer"><p>Terms of use</p><p>Privacy</p></div></body>""",
    """<body><nav><a>Start</a></nav><div class="ad">Learn to code in ten days</div><article main><h1>Short note</h1><p>Yes.</p><pre>x = 1</pre>
    <h2>More</h2><p>That is all there is to say about it for now.</p></article><footer>&copy; example &middot; Words of the day.</footer></body>""",
    """<body><div class="page"><div class="header"><div class="nav"><ul><li><a>A</a></li></ul></div></div><section class="article" main><h1>Title</h1><div><p>First
    paragraph of a long story that goes on for some time.</p></div><dl><dt>Term</dt><dd>Meaning</dd></dl></section><div class="related"><a>Next story</a>
    </div><div class="popup banner"><p>Subscribe to read on.</p></div></div></body>""",
    """<body><div class="cookie banner"><p>This site uses cookies.</p></div><main main><h1>On tea</h1><p>Tea should steep for three minutes and no longer.</p></main>
    <div class="comments" id="comments"><div class="comment"><p>I like mine stronger than that, five minutes at least.</p></div><div class="comment"><p>Same.</p></div>
    </div><aside class="sidebar"><div class="ad">Kettles on sale</div></aside></body>""",
    *designed_pages(),
]


class Block:
    """A block element, its label in training, and how much text it has itself; ``outer`` are its parent's names."""
    __slots__ = ("tag", "names", "outer", "parent", "label", "chars", "linked")

    def __init__(self, tag: str, names: frozenset, outer: frozenset, parent: int, label: int):
        self.tag, self.names, self.outer, self.parent, self.label = tag, names, outer, parent, label
        self.chars = self.linked = 0


class PageTree(HTMLParser):
    """Block elements of a page, parents first, and its text as (block, text) in page order.

    The first block is the page itself: html, body and text outside all other blocks.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks = [Block("root", frozenset(), frozenset(), -1, 0)]
        self.runs: list[tuple[int, str]] = []
        self.open: list[tuple[str, int]] = [("root", 0)]  # elements and the block that each is or lies in
        self.depth: Counter[str] = Counter()  # open elements by tag, so that none is looked for in vain
        self.hidden = self.links = 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag in VOID:
            if tag not in INLINE:
                self.runs.append((-1, ""))
            elif tag == "br":
                self.handle_data(" ")
            return
        if tag in ("html", "body"):
            self.blocks[0].label |= "main" in dict(attrs)
            return
        if self.hidden or tag in HIDDEN or tag in INLINE:  # what is hidden does not break the line it stands in
            self.open.append((tag, self.open[-1][1]))
        else:
            self._end({"p"}, {"td", "th", "button", "li", "table"})  # a block ends an open paragraph
            if tag in SIBLINGS:
                self._end(SIBLINGS[tag], {"ul", "ol", "dl", "table", "select"})
            given = dict(attrs)
            parent = self.open[-1][1]
            label = self.blocks[parent].label if "main" not in given else int(given["main"] != "no")
            names = re.findall(r"[a-z]+", f"{given.get('class') or ''} {given.get('id') or ''}".lower())
            self.blocks.append(Block(tag, frozenset(names), self.blocks[parent].names, parent, label))
            self.open.append((tag, len(self.blocks) - 1))
        self.depth[tag] += 1
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def _end_head(self) -> None:
        while self.open[-1][0] == "head":
            self._cut(len(self.open) - 1)

    def _end(self, tags: set, within: set) -> None:
        if not any(self.depth[t] for t in tags):
            return None
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in tags:
                return self._cut(i)
            if self.open[i][0] in within:
                return None

    def _cut(self, i: int) -> None:
        for tag, _ in self.open[i:]:
            self.depth[tag] -= 1
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
        del self.open[i:]

    def handle_endtag(self, tag: str) -> None:
        if not self.depth[tag]:
            return None
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                return self._cut(i)
            if tag in INLINE and self.open[i][0] not in INLINE:
                return None

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        if not self.hidden:
            at = self.open[-1][1]
            self.runs.append((at, data))
            self.blocks[at].chars += len(data.strip())
            self.blocks[at].linked += len(data.strip()) if self.links else 0


def traits(b: Block, page: int) -> list[str]:
    """What the model knows of a block by itself; ``page`` is the length of the page's text."""
    if b.parent < 0:  # text outside all blocks is content if there is hardly any other
        return ["page text none" if not b.chars else "page text most" if 2 * b.chars > page else "page text few"]
    size = min(b.chars.bit_length() // 2, 4)
    links = "none" if not b.chars else "most" if 2 * b.linked > b.chars else "few"
    return [f"tag {b.tag}", f"text {size}", f"links {links}", *(f"name {n}" for n in b.names), *(f"in {n}" for n in b.outer)]


class ContentModel:
    """Log potentials of traits given the label, and probabilities of a child's label given its parent's."""

    def __init__(self, pages: list[str]):
        seen, total, pairs, whole = defaultdict(Counter), Counter(), Counter(), Counter()
        for page in pages:
            blocks = PageTree(page).blocks
            whole[blocks[0].label] += 1
            size = sum(b.chars for b in blocks)
            for b in blocks:
                total[b.label] += 1
                if b.parent >= 0:
                    pairs[blocks[b.parent].label, b.label] += 1
                for t in traits(b, size):
                    seen[t][b.label] += 1
        self.own = {t: tuple(math.log((n[x] + 0.5) / (total[x] + 1)) for x in (0, 1)) for t, n in seen.items()}
        self.page = [(whole[x] + 0.5) / (len(pages) + 1) for x in (0, 1)]
        self.child = [[(pairs[p, x] + 0.5) / (pairs[p, 0] + pairs[p, 1] + 1) for x in (0, 1)] for p in (0, 1)]

    def marginals(self, blocks: list[Block]) -> list[float]:
        """Probability of each block to be content."""
        child, belief = self.child, []
        size = sum(b.chars for b in blocks)
        for b in blocks:
            no = yes = 0.0
            for t in traits(b, size):
                if t in self.own:
                    no, yes = no + self.own[t][0], yes + self.own[t][1]
            top = max(no, yes)
            belief.append([math.exp(no - top), math.exp(yes - top)])
        belief[0] = [b * p for b, p in zip(belief[0], self.page)]
        sent = [(1.0, 1.0)] * len(blocks)
        for i in range(len(blocks) - 1, 0, -1):  # upward: children come after their parents
            no, yes = belief[i]
            up = child[0][0] * no + child[0][1] * yes, child[1][0] * no + child[1][1] * yes
            scale = up[0] + up[1]
            sent[i] = up = up[0] / scale, up[1] / scale
            above = belief[blocks[i].parent]
            above[0], above[1] = above[0] * up[0], above[1] * up[1]
            if (scale := above[0] + above[1]) < 1e-100:
                above[0], above[1] = above[0] / scale, above[1] / scale
        out = [belief[0][1] / (belief[0][0] + belief[0][1])] * len(blocks)
        for i in range(1, len(blocks)):  # downward: what the parent believes without this child
            p = out[blocks[i].parent]
            no, yes = (1 - p) / max(sent[i][0], 1e-300), p / max(sent[i][1], 1e-300)
            no, yes = (belief[i][x] * (no * child[0][x] + yes * child[1][x]) for x in (0, 1))
            out[i] = yes / (no + yes)
        return out

    def main_text(self, html: str) -> str:
        """Text of the blocks that are rather content than not, one line each."""
        tree = PageTree(html)
        content = self.marginals(tree.blocks)
        lines, last = [], None
        for at, text in tree.runs:
            if at >= 0 and content[at] > 0.5:
                if at != last:
                    lines.append([])
                lines[-1].append(text)
            last = at
        return "\n".join(t for t in (" ".join("".join(x).split()) for x in lines) if t)


def extract(html: Column, model: ContentModel | None = None) -> Column:
    """Main text of a column of pages; empty for null and for pages without any."""
    model = model or ContentModel(LABELLED_PAGES)

    @F.pandas_udf("string")
    def text(pages: pd.Series) -> pd.Series:
        return pages.map(model.main_text)

    return text(F.coalesce(html, F.lit("")))


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    return pages.select("page_id", "url", extract(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
