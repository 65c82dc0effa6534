"""The main text of web pages, by gradient-boosted trees over the elements of a page.

Each block element is described by its name, the words of its class and id, its depth, the
text and link density of its subtree, and how it compares with its siblings. Boosted
trees give the odds that it holds main text. The labels of a page are then chosen
together: an element can only hold main text if its parent does, and among all such
choices the likeliest is taken.

The trees are learned from pages that ``training_page`` makes up: an article among menus,
headers, footers, sidebars, notices, adverts, forms and comments, in many markups, with
meaningless words. So no page of the corpus has to be labelled.

A block of text ends where a block element begins or ends; a line break is white space.
Defined results for odd rows: null, empty or textless html gives an empty text; broken
markup is closed as browsers do for the head, paragraphs, list items and table parts; repeated
rows are each read; columns besides ``page_id``, ``url`` and ``html`` are ignored.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Made-up pages for training, trees and their depth.
PAGES, TREES, LEVELS = 500, 60, 3

_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small "
              "span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_SILENT = set("script style head title template noscript svg iframe object textarea select button".split())
#: Elements that leave an open head open.
_IN_HEAD = set("base basefont bgsound head html link meta noframes noscript script style template title".split())
#: Which open elements a new one closes, up to the nearest of the second set.
_CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
           "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
_NAMES = "article main section div p h ul li table nav header footer aside form body pre blockquote".split()
#: Words in class, id and role, by what they tell.
_HINTS = {
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs toolbar tabs pagination pager sitemap",
    "edge": "header masthead banner footer bottom top copyright legal colophon",
    "side": "sidebar side aside widget related recommended popular trending teaser rail",
    "notice": "cookie cookies consent notice alert gdpr modal popup overlay newsletter subscribe signup login",
    "advert": "ad ads advert advertisement adverts sponsor sponsored promo promotion banner commercial",
    "talk": "comment comments reply replies discussion disqus respond reviews",
    "share": "share sharing social tools meta tags author byline",
    "text": "article content post entry story main body text prose page maincontent",
}
_HINT = {word: i for i, words in enumerate(_HINTS.values()) for word in words.split()}
_WORD = re.compile(r"[a-z]+")


class Page(HTMLParser):
    """The block elements of a page and the runs of text between their borders."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.names, self.hints, self.parents, self.depths = ["body"], [()], [-1], [0]
        self.length, self.linked, self.stops, self.inner = [0], [0], [0], [0]
        self.runs: list[tuple[int, list[str]]] = [(0, [])]
        self.open: list[tuple[str, int]] = [("body", 0)]
        #: How many elements of each name are open, so that no search goes through all for nothing.
        self.count: Counter[str] = Counter()
        self.links = self.silent = 0
        self.feed(html)
        self.close()

    def _border(self) -> None:
        if self.runs[-1][1]:
            self.runs.append((self.open[-1][1], []))
        else:
            self.runs[-1] = (self.open[-1][1], [])

    def _shut(self, place: int) -> None:
        for name, _ in self.open[place:]:
            self.count[name] -= 1
            self.links -= name == "a"
            self.silent -= name in _SILENT
        block = any(name not in _INLINE for name, _ in self.open[place:])
        del self.open[place:]
        if block:
            self._border()

    def _end_head(self) -> None:
        if self.open[-1][0] == "head":
            self._shut(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _IN_HEAD:
            self._end_head()
        node = self.open[-1][1]
        if tag in _VOID:
            if tag == "hr":
                self._border()
            elif not self.silent:
                self.runs[-1][1].append(" " if tag == "br" else "")
            self.inner[node] += 1
            return
        if tag in ("html", "body"):
            return
        if tag in _INLINE:
            self.inner[node] += 1
            self.links += tag == "a"
            self.open.append((tag, node))
            self.count[tag] += 1
            return
        closed, limit = _CLOSES.get(tag, ({"p"}, {"td", "th", "li", "div", "article", "section", "body"}))
        for place in range(len(self.open) - 1, 0, -1) if any(self.count[c] for c in closed) else ():
            if self.open[place][0] in closed:
                self._shut(place)
                break
            if self.open[place][0] in limit:
                break
        node = self.open[-1][1]
        words = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()
        self.names.append("h" if re.fullmatch("h[1-6]", tag) else tag)
        self.hints.append(tuple({_HINT[w] for w in _WORD.findall(words) if w in _HINT}))
        self.parents.append(node)
        self.depths.append(self.depths[node] + 1)
        for counts in (self.length, self.linked, self.stops, self.inner):
            counts.append(0)
        self.silent += tag in _SILENT
        self.open.append((tag, len(self.names) - 1))
        self.count[tag] += 1
        self._border()

    def handle_endtag(self, tag: str) -> None:
        for place in range(len(self.open) - 1, 0, -1) if self.count[tag] else ():
            if self.open[place][0] == tag:
                self._shut(place)
                return
            if tag in _INLINE and self.open[place][0] not in _INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not data.isspace():
            self._end_head()
        if self.silent:
            return
        node, size = self.open[-1][1], len(data) - data.count(" ")
        self.runs[-1][1].append(data)
        self.length[node] += size
        self.linked[node] += size * (self.links > 0)
        self.stops[node] += data.count(".") + data.count(",")

    def features(self) -> np.ndarray:
        """A row for each element."""
        n = len(self.names)
        own = np.array([self.length, self.linked, self.stops, self.inner], float).T
        total, children = own.copy(), np.zeros(n)
        total[:, 3] += 1
        for i in range(n - 1, 0, -1):
            total[self.parents[i]] += total[i]
            children[self.parents[i]] += 1
        parents = np.maximum(self.parents, 0)
        length, linked, stops, tags = total.T
        names = np.array([[name == x for x in _NAMES] for name in self.names], float)
        hints = np.zeros((n, len(_HINTS)))
        for i, found in enumerate(self.hints):
            hints[i, list(found)] = 1
        above_names, above_hints = names.copy(), hints.copy()
        for i in range(1, n):
            above_names[i] = np.maximum(above_names[i], above_names[self.parents[i]])
            above_hints[i] = np.maximum(above_hints[i], above_hints[self.parents[i]])
        size = np.maximum(length, 1)
        numbers = np.stack([np.log1p(length), linked / size, stops / size, length / tags, own[:, 0] / size,
                            length / np.maximum(length[parents], 1), length / np.maximum(length[0], 1),
                            children[parents], np.array(self.depths, float)], axis=1)
        return np.hstack([numbers, names, hints, above_names, above_hints])


class Trees:
    """Boosted regression trees for yes-or-no labels. A tree of depth d tests one feature at each of its nodes."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        marks = [np.unique(np.quantile(c, np.linspace(0.02, 0.98, 24))) for c in x.T]
        tests = [(f, m) for f, values in enumerate(marks) for m in values]
        passed = np.stack([x[:, f] > m for f, m in tests], axis=1).astype(np.float32)
        self.start = float(np.log(y.mean() / (1 - y.mean())))
        self.trees, score = [], np.full(len(y), self.start)
        for _ in range(TREES):
            p = 1 / (1 + np.exp(-score))
            slope, curve = y - p, p * (1 - p)
            leaf, nodes = np.zeros(len(y), int), []
            for level in range(LEVELS):
                for node in range(1 << level):
                    at = np.flatnonzero(leaf == node)
                    g, h = slope[at] @ passed[at], curve[at] @ passed[at]
                    all_g, all_h = slope[at].sum(), curve[at].sum()
                    gain = g ** 2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1)
                    nodes.append(int(gain.argmax()))
                chosen = np.array(nodes[-(1 << level):])
                leaf = 2 * leaf + passed[np.arange(len(y)), chosen[leaf]].astype(int)
            value = 0.3 * np.bincount(leaf, slope, 1 << LEVELS) / (np.bincount(leaf, curve, 1 << LEVELS) + 1)
            score += value[leaf]
            self.trees.append((np.array([tests[t][0] for t in nodes]), np.array([tests[t][1] for t in nodes]), value))

    def odds(self, x: np.ndarray) -> np.ndarray:
        """The log odds of a yes for each row."""
        score, rows = np.full(len(x), self.start), np.arange(len(x))
        for features, marks, value in self.trees:
            leaf = np.zeros(len(x), int)
            for level in range(LEVELS):
                node = (1 << level) - 1 + leaf
                leaf = 2 * leaf + (x[rows, features[node]] > marks[node])
            score += value[leaf]
        return score


def consistent(parents: list[int], odds: np.ndarray) -> np.ndarray:
    """The likeliest choice of elements in which each one's parent is chosen too."""
    keep, drop = odds.copy(), np.zeros(len(odds))
    for i in range(len(odds) - 1, 0, -1):
        keep[parents[i]] += max(keep[i], drop[i])
    chosen = keep > drop
    for i in range(1, len(odds)):
        chosen[i] &= chosen[parents[i]]
    return chosen


def training_page(rng: random.Random) -> tuple[str, str]:
    """A made-up page; words of its main text begin with x."""
    def words(n: int, mark: str = "") -> str:
        return " ".join(mark + "".join(rng.choice("aeioulmnrst") for _ in range(rng.randrange(1, 10))) +
                        rng.choice(["", "", "", "", ",", "."]) for _ in range(n)) + rng.choice([".", ".", ""])

    def links(n: int) -> str:
        return "".join(f"<li><a href=/{i}>{words(rng.randrange(1, 4))}</a></li>" for i in range(n))

    def named(kind: str) -> str:
        hint = rng.choice(_HINTS[kind].split())
        return rng.choice([f'class="{hint}"', f'id="{hint}"', f'class="box {hint}-{rng.choice("abc")}"'])

    def clutter() -> str:
        kind = rng.choice(list(_HINTS)[:7])
        tag = {"menu": "nav", "edge": rng.choice(["header", "footer"]), "side": "aside", "notice": "form"}.get(kind, "div")
        tag = rng.choice([tag, tag, "div", "section"])
        inner = rng.choice([f"<ul>{links(rng.randrange(2, 9))}</ul>", words(rng.randrange(1, 15)),
                            "".join(f"<p>{words(rng.randrange(3, 40))}</p>" for _ in range(rng.randrange(1, 5))),
                            f"<h3>{words(2)}</h3><div>{words(rng.randrange(3, 30))}</div>"])
        return f"<{tag} {named(kind) if tag in ('div', 'section') or rng.random() < 0.4 else ''}>{inner}</{tag}>"

    def block() -> str:
        text = words(rng.choice([1, 3, 12, 40, 90]), "x")
        return rng.choice([f"<p>{text}</p>"] * 6 + [f"<p><b>{text}<br>", f"<h2>{text}</h2>", f"<ul><li>{text}<li>{text}</ul>",
                                                    f"<blockquote>{text}</blockquote>", f"<div>{text}</div>",
                                                    f'<p>{text} <a href="/">{words(2, "x")}</a></p>',
                                                    f"<table><tr><td>{text}<td>{text}</table>", f"<pre>{text}</pre>"])

    tag = rng.choice(["article", "article", "main", "div", "section"])
    body = [f"<h1>{words(rng.randrange(1, 9), 'x')}</h1>" * (rng.random() < 0.8), *(block() for _ in range(rng.randrange(1, 14)))]
    if rng.random() < 0.25:
        body.insert(rng.randrange(len(body) + 1), clutter())
    main = f"<{tag} {named('text') if tag == 'div' or rng.random() < 0.3 else ''}>{''.join(body)}</{tag}>"
    if rng.random() < 0.3:
        main = f"<div {named('text') if rng.random() < 0.5 else ''}>{main}{clutter() * (rng.random() < 0.5)}</div>"
    before, after = ("".join(clutter() for _ in range(rng.randrange(4))) for _ in "ab")
    return f"<html><head><title>{words(3)}</title></head><body>{before}{main}{after}</body></html>"


def train(seed: int = 0) -> Trees:
    rng, rows, labels = random.Random(seed), [], []
    for _ in range(PAGES):
        page = Page(training_page(rng))
        holds = np.zeros(len(page.names), bool)
        for node, pieces in page.runs:
            holds[node] |= "".join(pieces).lstrip().startswith("x")
        for i in range(len(holds) - 1, 0, -1):
            holds[page.parents[i]] |= holds[i]
        rows.append(page.features())
        labels.append(holds)
    return Trees(np.concatenate(rows), np.concatenate(labels).astype(float))


def main_texts(htmls: list[str | None], trees: Trees) -> list[str]:
    """The main text of each page, its blocks parted by an empty line."""
    pages = [Page(h or "") for h in htmls]
    odds = trees.odds(np.concatenate([p.features() for p in pages])) if pages else np.zeros(0)
    texts, start = [], 0
    for page in pages:
        chosen = consistent(page.parents, odds[start:start + len(page.names)])
        start += len(page.names)
        blocks = (" ".join("".join(pieces).split()) for node, pieces in page.runs if chosen[node])
        texts.append("\n\n".join(b for b in blocks if b))
    return texts


def _extracted(trees: Trees):
    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                some = batch.slice(start, 200)
                yield pa.RecordBatch.from_arrays(
                    [some["page_id"], some["url"], pa.array(main_texts(some["html"].to_pylist(), trees), pa.string())],
                    ["page_id", "url", "text"])
    return extract


def extract_main_text(pages: DataFrame, trees: Trees) -> DataFrame:
    """(page_id, url, text) of every page."""
    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(_extracted(trees), f"page_id {kind}, url string, text string")
