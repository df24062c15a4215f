"""Main text of web pages, chosen by gradient-boosted trees over the elements of the page.

Every element is described by its depth, the text and links below it, its siblings, and what its name, classes and id
say, for itself and for the elements around it. The trees tell how likely it holds main text. The choice then takes the
best total over the whole page under one condition: nothing is kept inside an element that is dropped.

The trees learn from pages laid out anew from paragraphs of the crawled ones, where the place of the main text is known.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pages from which paragraphs are taken for training, and pages laid out from them.
SAMPLE, LAID_OUT = 300, 900

_BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_RAW = frozenset("script style title textarea noscript template svg iframe".split())
_ALIKE = {"li": "ul ol menu", "dt": "dl", "dd": "dl", "tr": "table", "td": "tr table", "th": "tr table", "option": "select"}
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?>[^>"']|"[^"]*"|'[^']*')*+)>""", re.S)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: What names of elements, classes and ids say about the part of the page.
_ROLES = {word: i for i, words in enumerate((
    "article main content post entry story body text", "nav menu navbar navigation breadcrumb breadcrumbs tabs links pagination",
    "footer foot bottom copyright colophon legal", "header masthead banner top logo branding", "aside sidebar side rail related widget recommended more tags",
    "ad ads advert advertisement sponsored sponsor promo promotion", "notice cookie cookies consent alert gdpr message popup modal paywall",
    "comment comments reply replies responses discussion disqus", "form newsletter subscribe signup search login input button label select share social",
)) for word in words.split()}
_KINDS = 9


class Page:
    """The elements of a page in order, and its pieces of text as (element, block, text)."""

    def __init__(self, source: str) -> None:
        self.tag, self.parent, self.attributes, self.texts = ["html"], [-1], [""], []
        open_, at, block = [0], 0, 0
        while True:
            found = _MARKUP.search(source, at)
            if piece := source[at : found.start() if found else len(source)]:
                self.texts.append((open_[-1], block, html.unescape(piece)))
            if not found:
                return
            at, tag = found.end(), (found[2] or "").lower()
            if tag == "br":
                self.texts.append((open_[-1], block, " "))
            block += tag in _BLOCKS
            if found[1]:
                for k in range(len(open_) - 1, 0, -1):
                    if self.tag[open_[k]] == tag:
                        del open_[k:]
                        break
            elif tag:
                ends, within = (("p",), ()) if tag in _BLOCKS else ((), ())
                if tag in _ALIKE:
                    ends, within = (("dt", "dd") if tag in ("dt", "dd") else ("td", "th") if tag in ("td", "th") else (tag,)), _ALIKE[tag].split()
                for k in range(len(open_) - 1, 0, -1):
                    if (name := self.tag[open_[k]]) in ends:
                        del open_[k:]
                        break
                    if name in within or not within and name in _BLOCKS:
                        break
                if tag in _RAW:
                    end = re.compile(rf"</{re.escape(tag)}[^>]*>|\Z", re.I).search(source, at)
                    at = end.end()
                elif tag not in _VOID and tag != "html":
                    self.tag.append(tag)
                    self.parent.append(open_[-1])
                    self.attributes.append(found[3])
                    open_.append(len(self.tag) - 1)

    def text(self, kept: np.ndarray) -> str:
        """The text of the kept elements: blocks on lines of their own, white space as single spaces."""
        blocks: dict[int, list[str]] = {}
        for element, block, text in self.texts:
            if kept[element]:
                blocks.setdefault(block, []).append(text)
        return "\n".join(x for x in (" ".join("".join(b).split()) for b in blocks.values()) if x)

    def features(self) -> np.ndarray:
        """A row of numbers for each element."""
        n, parent = len(self.tag), self.parent
        own, link, depth, elements, children = [0] * n, [0] * n, [0] * n, [1] * n, [0] * n
        for element, _, text in self.texts:
            own[element] += len(text)
        roles = np.zeros((n, 2 * _KINDS), np.int8)
        alike: dict[tuple[int, str], int] = {}
        for i, tag in enumerate(self.tag):
            words = [tag]
            if self.attributes[i]:
                words += re.findall("[a-z]+", " ".join(a or b or c for a, b, c in _NAMED.findall(self.attributes[i])).lower())
            for w in words[tag == "body" :]:
                if w in _ROLES:
                    roles[i, _ROLES[w]] = 1
            if i:
                depth[i] = depth[parent[i]] + 1
                children[parent[i]] += 1
                alike[parent[i], self.tag[i]] = alike.get((parent[i], self.tag[i]), 0) + 1
                roles[i, _KINDS:] = roles[parent[i], :_KINDS] | roles[parent[i], _KINDS:]
        below = own.copy()
        for i in range(n - 1, 0, -1):
            link[i] = below[i] if self.tag[i] == "a" else link[i]
            below[parent[i]] += below[i]
            link[parent[i]] += link[i]
            elements[parent[i]] += elements[i]
        return np.column_stack([
            depth, np.log1p(own), np.log1p(below), np.array(link) / np.maximum(below, 1), np.log1p(children),
            [alike.get((parent[i], self.tag[i]), 1) for i in range(n)], np.log1p(np.array(below) / np.array(elements)), roles,
        ]).astype(float)


def choose(odds: np.ndarray, parent: list[int]) -> np.ndarray:
    """The elements with the highest total of log odds in which each has its parent."""
    best = odds.copy()
    for i in range(len(best) - 1, 0, -1):
        if best[i] > 0:
            best[parent[i]] += best[i]
    kept = best > 0
    for i in range(1, len(best)):
        kept[i] &= kept[parent[i]]
    return kept


def laid_out_page(rng: random.Random, paragraphs: list[str]) -> str:
    """A page of given paragraphs, with `data-main` on each element that holds main text."""
    some = lambda low, high: [html.escape(rng.choice(paragraphs)) for _ in range(rng.randint(low, high))]
    short = lambda low, high: [" ".join(x.split()[: rng.randint(1, 6)]) for x in some(low, high)]
    links = lambda low, high: "".join(rng.choice(["<li><a href='/x'>{}</a></li>", "<a href='/x'>{}</a> "]).format(x) for x in short(low, high))

    def part(names: str, inner: str, main: str = "") -> str:
        name = rng.choice(names.split())
        if name in ("article", "main", "nav", "footer", "header", "aside", "form", "section", "ul") and rng.random() < 0.7:
            return f"<{name}{main}>{inner}</{name}>"
        return f"<{rng.choice(['div', 'div', 'section'])} {rng.choice(['class', 'id'])}='{rng.choice(['', 'site-', 'page-', 'c '])}{name}'{main}>{inner}</div>"

    prose = lambda low, high: "".join(f"<p>{x}</p>" for x in some(low, high))
    ad = lambda: part("ad ads advert sponsored promo", rng.choice([prose(1, 2), " ".join(some(1, 1))]))
    notice = lambda: part("notice cookie consent alert", prose(1, 1) + "<button>OK</button>")
    menu = lambda: part("nav menu navigation navbar", f"<ul>{links(3, 9)}</ul>")
    form = lambda: part("form newsletter subscribe search", f"<label>{short(1, 1)[0]}</label><input name=q><button>{short(1, 1)[0]}</button>" + prose(0, 1))
    own = " data-main=1"
    shapes = ["<p{0}>{1}</p>"] * 7 + ["<ul{0}><li{0}>{1}</li></ul>", "<p{0}><b{0}>{1}</b></p>", "<p{0}><b{0}>{1}<br>", "<p{0}>{1}<i{0}>{1}</i></p>", "<div{0}>{1}</div>"]
    inside = [rng.choice(shapes).format(own, x) for x in some(1, 3) + some(0, 12)]
    inside += [rng.choice([ad, form, notice, lambda: part("share social related", links(2, 4))])()] * (rng.random() < 0.3)
    rng.shuffle(inside)
    text = part("article main content post entry story article", f"<h1{own}>{some(1, 1)[0]}</h1>" + "".join(inside), own)
    comments = lambda: part("comments comment responses discussion", "".join(part("comment reply", prose(1, 2)) for _ in range(rng.randint(1, 4))))
    side = lambda: part("aside sidebar related widget", rng.choice([links(2, 8), prose(1, 3)]))
    pick = lambda *parts: "".join(p() for p in parts if rng.random() < 0.5)
    head = lambda: part("header masthead banner", rng.choice([menu(), f"<a href=/>{short(1, 1)[0]}</a>", prose(1, 1)]))
    foot = lambda: part("footer bottom copyright", rng.choice([prose(1, 2), "&copy; " + " ".join(some(1, 1)), links(2, 6)]))
    page = pick(notice, head, menu, ad, side, form) + text + pick(comments, side, ad, form, foot, foot)
    return f"<body{own}>" + (f"<div class=wrapper{own}>{page}</div>" if rng.random() < 0.5 else page) + "</body>"


def _tree(lines: list[str], nodes: list[tuple[int, float, int, int]]) -> int:
    """Read one tree as Spark prints it into (feature, threshold, left, right); a leaf has its value as threshold."""
    line, at = lines.pop(0), len(nodes)
    nodes.append((0, 0.0, at, at))
    if line.startswith("Predict"):
        nodes[at] = (-1, float(line.split(":")[1]), at, at)
        return at
    feature, threshold = re.search(r"feature (\d+) <= (\S+?)\)", line).groups()
    left = _tree(lines, nodes)
    lines.pop(0)
    nodes[at] = (int(feature), float(threshold), left, _tree(lines, nodes))
    return at


class Trees:
    """A fitted gradient-boosted model as flat arrays."""

    def __init__(self, model) -> None:
        nodes: list[tuple[int, float, int, int]] = []
        self.roots = [_tree([x.strip() for x in tree.toDebugString.splitlines()[1:] if x.strip()], nodes) for tree in model.trees]
        self.weights = list(model.treeWeights)
        self.feature, self.threshold, self.left, self.right = map(np.array, zip(*nodes, strict=True))

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total, row = np.zeros(len(x)), np.arange(len(x))
        for root, weight in zip(self.roots, self.weights, strict=True):
            at = np.full(len(x), root)
            while (self.feature[at] >= 0).any():
                at = np.where(x[row, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
            total += weight * self.threshold[at]
        return 2 * total


def train(pages: DataFrame, source: str = "html", seed: int = 3) -> Trees:
    """Fit the trees. SAMPLE pages, picked by a hash of their source, lend their paragraphs."""
    hashed = pages.where(F.length(source) > 0).select(F.col(source).alias("html"), F.xxhash64(source).alias("hash"))
    # Only hashes are ranked, so that each partition sends the driver numbers instead of its own sample of pages.
    lowest = [r.hash for r in hashed.select("hash").distinct().orderBy("hash").limit(SAMPLE).collect()]
    picked = hashed.where(F.col("hash").isin(lowest)).groupBy("hash").agg(F.any_value("html").alias("html"))
    paragraphs = [" ".join(html.unescape(x).split()) for r in picked.collect() for x in re.findall(r"<(?:p|h1|li|td|div)\b[^>]*>([^<]{2,2000})", r.html)]
    rng, rows = random.Random(seed), []
    for _ in range(LAID_OUT):
        page = Page(laid_out_page(rng, sorted(set(paragraphs)) or ["a few words"]))
        rows += [(x, float("data-main" in a or i == 0)) for i, (x, a) in enumerate(zip(page.features().tolist(), page.attributes, strict=True))]
    data = pages.sparkSession.createDataFrame(rows, "x array<double>, label double").select(array_to_vector("x").alias("features"), "label").coalesce(2)
    return Trees(GBTClassifier(maxIter=15, maxDepth=5, stepSize=0.3, seed=seed).fit(data))


def main_text(pages: DataFrame, trees: Trees | None = None, source: str = "html") -> DataFrame:
    """The pages with their main text in `text` instead of the source; other columns stay, but for an older `text`.

    Character references are decoded, each block of text is a line, and white space within a block is one space. Null and
    empty sources, and pages without main text, give an empty text. One row comes out per row that goes in.
    """
    trees = trees or train(pages, source)
    others = [c for c in pages.columns if c not in (source, "text")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                batch = whole.slice(at, 200)
                read = [Page(x or "") for x in batch.column(source).to_pylist()]
                odds = trees.log_odds(np.concatenate([p.features() for p in read]))
                ends = np.cumsum([len(p.tag) for p in read])[:-1]
                texts = [p.text(choose(o, p.parent)) for p, o in zip(read, np.split(odds, ends), strict=True)]
                yield pa.RecordBatch.from_arrays([*map(batch.column, others), pa.array(texts, pa.string())], names=[*others, "text"])

    kept = pages.select(*others, source)
    return kept.mapInArrow(extract, kept.select(*others, F.lit("").alias("text")).schema)
