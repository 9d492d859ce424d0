"""Main text of web pages: a conditional random field over the pages' leaf blocks.

A page becomes a sequence of text blocks, each with features of its ancestors
and its text.  A linear-chain model, trained on labelled pages and decoded with
Viterbi, decides for the whole sequence which blocks are the article.
"""

from __future__ import annotations

import random
import re
import zlib
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.llm.workers import prepare_workers

BUCKETS = 1 << 12
TRAINING_PAGES = 400
#: Elements whose text a reader never sees.
HIDDEN = {"script", "style", "noscript", "template", "head", "title", "svg", "iframe", "object", "select", "textarea"}
#: Elements that can stand in a head; any other one ends it, as its end tag may be left out.
IN_HEAD = set("base basefont bgsound head html link meta noscript script style template title".split())
#: Elements that end a drawing left open.
ENDS_DRAWING = set("b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 hr i img li listing menu "
                  "meta nobr ol p pre ruby s small span strike strong sub sup table tt u ul var".split())
#: Elements that stay inside a line of text.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby s samp small span "
             "strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that end an open paragraph of the same kind.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
SECTIONS = {"article", "main", "section", "nav", "header", "footer", "aside", "form"}
_NAME = re.compile(r"[a-z]+")


@dataclass
class Block:
    """A run of text with no block element inside it."""

    text: str
    ancestors: tuple[str, ...]
    linked: int
    label: int = 0


@dataclass
class _Open:
    tag: str
    marks: tuple[str, ...]
    label: int | None = field(default=None)


class _Blocks(HTMLParser):
    """Collects leaf blocks; ``data-label`` attributes of training pages give labels."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open: list[_Open] = []
        self._text: list[str] = []
        self._hidden: list[str] = []
        self._linked = self._links = 0

    def handle_starttag(self, tag, attrs):
        inside = self._hidden[-1] if self._hidden else ""
        while self._hidden and tag in ENDS_DRAWING and self._hidden[-1] == "svg":
            self._hidden.pop()
        if inside == "head" and tag not in IN_HEAD:
            self._hidden.pop()
        if tag in HIDDEN or inside == "svg" and tag == "foreignobject":
            self._flush()
            self._hidden.append(tag)
            return
        if tag == "a":
            self._links += 1
        if tag in INLINE:
            if tag == "br":
                self._text.append("\n")
            return
        self._flush()
        self._hidden = [] if tag == "body" else self._hidden
        for closed in ({"p"} | CLOSES.get(tag, set())):
            if self._open and self._open[-1].tag == closed:
                self._open.pop()
        if tag not in VOID:
            given = dict(attrs)
            names = " ".join(str(given.get(k) or "") for k in ("class", "id", "role")).lower()
            marks = tuple(_NAME.findall(names)) + (("hidden",) if "hidden" in given else ())
            label = given.get("data-label")
            self._open.append(_Open(tag, marks, None if label is None else int(label)))

    def handle_endtag(self, tag):
        if tag in HIDDEN or tag == "foreignobject":
            if tag in self._hidden:
                del self._hidden[len(self._hidden) - 1 - self._hidden[::-1].index(tag):]
        elif tag == "a":
            self._links = max(0, self._links - 1)
        elif tag not in INLINE:
            self._flush()
            at = next((n for n in range(len(self._open) - 1, -1, -1) if self._open[n].tag == tag), None)
            if at is not None:
                del self._open[at:]

    def handle_data(self, data):
        if self._hidden == ["head"] and data.strip():
            self._hidden = []
        if not self._hidden:
            self._text.append(data)
            self._linked += len(data.strip()) * bool(self._links)

    def _flush(self):
        text = " ".join("".join(self._text).split())
        if text:
            around = tuple(w for e in self._open for w in (e.tag, *(f".{m}" for m in e.marks)))
            label = next((e.label for e in reversed(self._open) if e.label is not None), 0)
            self.blocks.append(Block(text, around, self._linked, label))
        self._text, self._linked, self._links = [], 0, 0


def leaf_blocks(html: str) -> list[Block]:
    """The visible text blocks of a page in page order; character references are decoded."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser._flush()
    return parser.blocks


def _size(n: float, steps: tuple[float, ...]) -> int:
    return sum(n >= s for s in steps)


def block_features(blocks: list[Block]) -> list[np.ndarray]:
    """Hashed features of each block: its ancestors and marks, length, links, punctuation and place."""
    out = []
    for n, b in enumerate(blocks):
        words = b.text.split()
        link = _size(b.linked / max(len(b.text), 1), (0.2, 0.6))
        length = _size(len(words), (3, 8, 20, 50))
        stops = _size(sum(w[-1] in ".,;:?!" for w in words), (1, 3))
        names = ["any", f"link{link}", f"words{length}", f"stops{stops}", f"words{length}link{link}",
                 f"rights{'©' in b.text}", f"first{n == 0}", f"last{n == len(blocks) - 1}",
                 f"leaf{next((a for a in reversed(b.ancestors) if a[0] != '.'), '')}",
                 f"path{[a for a in b.ancestors if a in SECTIONS]}", *(f"in{a}" for a in set(b.ancestors))]
        out.append(np.array([zlib.crc32(w.encode()) % BUCKETS for w in names]))
    return out


@dataclass(frozen=True)
class ChainModel:
    """Weights of the features for either label, and of each pair of neighbouring labels."""

    states: np.ndarray
    moves: np.ndarray

    def emissions(self, features: list[np.ndarray]) -> np.ndarray:
        """Score of both labels for each block."""
        return np.array([self.states[f].sum(axis=0) for f in features]).reshape(-1, 2)

    def decode(self, features: list[np.ndarray]) -> list[int]:
        """The best labelling of the whole sequence (Viterbi)."""
        if not features:
            return []
        scores, back = self.emissions(features), []
        (b0, b1), ((m00, m01), (m10, m11)) = scores[0].tolist(), self.moves.tolist()
        for e0, e1 in scores[1:].tolist():
            back.append((int(b1 + m10 > b0 + m00), int(b1 + m11 > b0 + m01)))
            b0, b1 = e0 + max(b0 + m00, b1 + m10), e1 + max(b0 + m01, b1 + m11)
        path = [int(b1 > b0)]
        for step in reversed(back):
            path.append(step[path[-1]])
        return path[::-1]


def train(pages: list[list[Block]], epochs: int = 12, rate: float = 0.2) -> ChainModel:
    """Maximum likelihood by gradient steps per page; forward-backward gives the expected labels."""
    model = ChainModel(np.zeros((BUCKETS, 2)), np.zeros((2, 2)))
    data = [(block_features(p), np.array([b.label for b in p])) for p in pages if p]
    shuffled = random.Random(7)
    for epoch in range(epochs):
        shuffled.shuffle(data)
        pace = rate / (1 + epoch)
        for features, gold in data:
            scores, moves = model.emissions(features), model.moves
            ahead, behind = scores.copy(), np.zeros_like(scores)
            for t in range(1, len(gold)):
                ahead[t] += np.logaddexp(ahead[t - 1, 0] + moves[0], ahead[t - 1, 1] + moves[1])
            for t in range(len(gold) - 2, -1, -1):
                later = scores[t + 1] + behind[t + 1]
                behind[t] = np.logaddexp(moves[:, 0] + later[0], moves[:, 1] + later[1])
            total = np.logaddexp(*ahead[-1])
            slope = -np.exp(ahead + behind - total)
            slope[np.arange(len(gold)), gold] += 1
            for f, s in zip(features, slope):
                np.add.at(model.states, f, pace * s)
            if len(gold) > 1:
                pairs = ahead[:-1, :, None] + moves + (scores[1:] + behind[1:])[:, None, :] - total
                change = -np.exp(pairs).sum(axis=0)
                np.add.at(change, (gold[:-1], gold[1:]), 1)
                model.moves[:] += pace * change
    return model


#: Typical parts of web pages: an element with its attributes, what it holds, and whether that is article text.
ARTICLE_FRAMES = [
    "article", "main", 'div class="content"', 'div id="main-content"', 'div class="post body"', 'div class="entry"',
    'section class="article text"', 'div class="story"', "div", 'td class="text"',
]
BEFORE = [
    ("nav", "links"), ("header", "short"), ("header", "line"), ('div class="menu"', "links"), ('div id="header"', "short"),
    ('div class="ad"', "line"), ('div class="cookie notice"', "line"), ('div class="breadcrumb"', "links"),
    ('div role="banner"', "short"), ('ul class="nav"', "links"), ('div class="alert banner"', "line"),
    ('form class="search"', "short"), ('div class="sponsored advert"', "text"), ('div class="toolbar"', "links"),
]
AFTER = [
    ("footer", "line"), ("aside", "text"), ('div class="sidebar"', "links"), ('div class="comments"', "text"),
    ('section id="comments"', "text"), ('div class="related"', "links"), ('div class="newsletter form"', "line"),
    ('form class="comment"', "short"), ('div id="footer"', "line"), ('div class="share social"', "links"),
    ('div class="ads promo"', "text"), ('ol class="comment list"', "text"), ('div class="copyright"', "line"),
    ('div class="widget"', "links"), ('div class="disclaimer notice"', "text"), ('div class="popup modal"', "line"),
]
INSIDE = [
    ("aside", "text"), ('div class="ad"', "line"), ('div class="comments"', "text"), ('div class="share"', "links"),
    ('div class="related"', "links"), ("form", "short"), ('div class="newsletter"', "line"), ("nav", "links"),
    ("footer", "line"), ('section class="comments"', "text"), ('div class="comment"', "text"), ("form", "line"),
]


def labelled_pages(count: int = TRAINING_PAGES, seed: int = 11) -> list[list[Block]]:
    """Pages put together from typical parts, whose labels are therefore known."""
    rng = random.Random(seed)

    def words(low: int, high: int) -> str:
        found = ["".join(rng.choice("aeiourstnlmdkp") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(low, high))]
        return " ".join(w + rng.choice(["", "", "", "", "", ",", "."]) for w in found).capitalize() + rng.choice([".", ".", ""])

    def part(frame: str, kind: str) -> str:
        if kind == "links":
            items = "".join(f"<li><a href='/'>{words(1, 3)}</a></li>" for _ in range(rng.randint(2, 7)))
            inner = f"<ul>{items}</ul>"
        elif kind == "text":
            inner = "".join(f"<p>{words(4, 60)}</p>" for _ in range(rng.randint(1, 4)))
        else:
            inner = words(1, 5) if kind == "short" else "&copy; " * rng.randint(0, 1) + words(3, 15)
            wrap = rng.choice(["span", "p", "div", "h1", "h1", "h2", "h3", "label"])
            inner = f"<{wrap}>{inner}</{wrap}>"
        return f"<{frame} data-label='0'>{inner}</{frame.split()[0]}>"

    def article() -> str:
        title = f"<h1>{words(2, 12)}</h1>"
        parts = list(rng.choices([[title], [f"<header>{title}</header>"], []], [65, 15, 20])[0])
        for _ in range(rng.randint(1, 12)):
            tag = rng.choices(["p", "p", "h2", "blockquote", "ul", "pre"], [70, 10, 8, 4, 6, 2])[0]
            text = words(1, 8) if tag == "h2" else words(1, 90)
            if tag == "ul":
                text = "".join(f"<li>{words(1, 20)}</li>" for _ in range(rng.randint(2, 5)))
            parts.append(f"<{tag}>{text}</{tag}>")
            if rng.random() < 0.12:
                parts.append(part(*rng.choice(INSIDE)))
        if rng.random() < 0.5:
            parts.append(part(*rng.choice(INSIDE)))
        frame = rng.choice(ARTICLE_FRAMES)
        return f"<{frame} data-label='1'>{''.join(parts)}</{frame.split()[0]}>"

    pages = []
    for _ in range(count):
        top = part("header", "short") * (rng.random() < 0.4) + "".join(
            part(*p) for p in rng.sample(BEFORE, rng.randint(0, 4)))
        end = "".join(part(*p) for p in rng.sample(AFTER, rng.randint(0, 4)))
        body = f"{top}{article()}{end}"
        pages.append(leaf_blocks(f"<html><body>{rng.choice(['{}', '<div class=page>{}</div>']).format(body)}</body></html>"))
    return pages


@lru_cache(maxsize=1)
def default_model() -> ChainModel:
    """The model trained on ``labelled_pages``."""
    return train(labelled_pages())


def article_text(html: str | None, model: ChainModel) -> str:
    """The blocks that the model takes for the article, joined by an empty line."""
    blocks = leaf_blocks(html or "")
    return "\n\n".join(b.text for b, keep in zip(blocks, model.decode(block_features(blocks))) if keep)


def main_text(html: Column, model: ChainModel | None = None) -> Column:
    """Main text of whole pages; empty for a null page or one without an article."""
    spark = SparkSession.active()
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(model or default_model())  # a fixed number of weights

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(lambda page: article_text(page, shared.value))

    return extract(html)


def extract_pages(pages: DataFrame, model: ChainModel | None = None) -> DataFrame:
    """One row per page: page_id, url, its main text and the text's length."""
    texts = pages.select("page_id", "url", main_text(F.col("html"), model).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
