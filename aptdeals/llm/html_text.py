"""The main text of web pages, by a recurrent network that labels every block.

A page is a sequence of blocks of text, each with the path of tags, classes and
ids that leads to it. A bidirectional LSTM in numpy reads hashed vectors of path
and words, so each block is judged by what stands before and after it on the
whole page. The network is trained on made-up pages of many layouts.
"""

from __future__ import annotations

import html
import random
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aptdeals.llm.tables import doc_text
from aptdeals.llm.words import in_chunks, word_hashes

PATH_SLOTS, WORD_SLOTS, UNITS = 512, 128, 16
INPUTS = PATH_SLOTS + WORD_SLOTS + 3
TRAINING_PAGES = 1500

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?=[\s/>])(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?<=/)>"
    r"|<(script|style|noscript|template|svg|iframe|select|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_NAME_PARTS = re.compile(r"[a-z]+")
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark meter output q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CLOSE_LIKE = frozenset("li dt dd tr td th option p".split())

#: The text of a block and the slots that its path of tags, classes and ids sets.
Block = tuple[str, tuple[int, ...]]


class _OpenTags:
    """The tags that are open at a place of a page. Names are hashed into slots
    when a tag opens, so a block costs the same however many tags are open."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, tuple[int, ...]]] = []
        self.open: Counter[str] = Counter()
        self.uses: Counter[int] = Counter()

    def push(self, tag: str, names: list[str]) -> None:
        slots = tuple(zlib.crc32(name.encode()) % PATH_SLOTS for name in (tag, *names))
        self.stack.append((tag, slots))
        self.open[tag] += 1
        self.uses.update(slots)

    def cut(self, depth: int) -> None:
        while len(self.stack) > depth:
            tag, slots = self.stack.pop()
            self.open[tag] -= 1
            for slot in slots:
                self.uses[slot] -= 1
                if not self.uses[slot]:
                    del self.uses[slot]

    def close(self, tag: str) -> None:
        if self.open[tag]:
            while self.stack[-1][0] != tag:
                self.cut(len(self.stack) - 1)
            self.cut(len(self.stack) - 1)

    def close_implied(self, tag: str) -> None:
        """Closes what the opening of a block element ends without a closing tag."""
        for depth in range(len(self.stack) - 1, -1, -1):
            above = self.stack[depth][0]
            if above == "p" or above == tag and tag in _CLOSE_LIKE:
                self.cut(depth)
            if above not in _CLOSE_LIKE or above in ("p", tag):
                return

    def path(self) -> tuple[int, ...]:
        innermost = self.stack[-1][0] if self.stack else ""
        return (*self.uses, zlib.crc32(f"in {innermost}".encode()) % PATH_SLOTS)


def page_blocks(page: str) -> list[Block]:
    """The text of each block, white space turned into single spaces, with the
    tags around it and the words of their classes and ids."""
    blocks: list[Block] = []
    tags = _OpenTags()
    text: list[str] = []

    def end_block() -> None:
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            blocks.append((joined, tags.path()))
        text.clear()

    at = 0
    for mark in _MARKUP.finditer(page):
        text.append(page[at : mark.start()])
        at = mark.end()
        tag = (mark[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            text.append(" ")
        if tag in _INLINE:
            continue
        end_block()
        if mark[2]:
            tags.close(tag)
            continue
        tags.close_implied(tag)
        if tag not in _VOID:
            tags.push(tag, [f".{w}" for found in _NAMES.findall(mark[4]) for w in _NAME_PARTS.findall("".join(found).lower())])
    text.append(page[at:])
    end_block()
    return blocks


def block_vectors(blocks: list[Block]) -> np.ndarray:
    """Path names and words hashed into slots, and the length of the text."""
    out = np.zeros((len(blocks), INPUTS), np.float32)
    if not blocks:
        return out
    for row, (_, path) in zip(out, blocks):
        row[list(path)] = 1
    words, ends = word_hashes([text for text, _ in blocks])
    counts = np.diff(ends, prepend=0)
    places = np.repeat(np.arange(len(blocks)), counts) * WORD_SLOTS + (words % np.uint64(WORD_SLOTS)).astype(np.int64)
    bags = np.bincount(places, minlength=len(blocks) * WORD_SLOTS).reshape(len(blocks), WORD_SLOTS)
    out[:, PATH_SLOTS:-3] = bags / np.maximum(counts, 1)[:, None]
    out[:, -3] = np.log1p(counts) / 5
    out[:, -2] = [text[-1] in ".!?:" for text, _ in blocks]
    out[:, -1] = 1
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class BlockLabeller:
    """A bidirectional LSTM and a logistic output. Arrays by name: for each
    direction input weights (x), recurrent weights (h), and the output (out)."""

    weights: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, seed: int = 3) -> BlockLabeller:
        rng = np.random.default_rng(seed)
        weights = {"out": np.zeros(2 * UNITS + 1, np.float32)}
        for way in ("on", "back"):
            weights[f"x {way}"] = rng.normal(0, 0.1, (INPUTS, 4 * UNITS)).astype(np.float32)
            weights[f"h {way}"] = rng.normal(0, 0.1, (UNITS, 4 * UNITS)).astype(np.float32)
        return cls(weights)

    def _run(self, x: np.ndarray, mask: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """States of all steps of a batch (steps, pages, inputs) in one direction."""
        steps = range(len(x)) if way == "on" else range(len(x) - 1, -1, -1)
        given = x @ self.weights[f"x {way}"]
        h = c = np.zeros((x.shape[1], UNITS), np.float32)
        out, kept = np.zeros((*x.shape[:2], UNITS), np.float32), []
        for t in steps:
            gates = given[t] + h @ self.weights[f"h {way}"]
            i, f, o = (_sigmoid(gates[:, k * UNITS : (k + 1) * UNITS] + (k == 1)) for k in range(3))
            g = np.tanh(gates[:, 3 * UNITS :])
            new = (f * c + i * g) * mask[t][:, None]
            kept.append((t, h, c, new, i, f, o, g))
            c = new
            h = out[t] = o * np.tanh(c) * mask[t][:, None]
        return out, kept

    def probabilities(self, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[list]]:
        states, kept = zip(*(self._run(x, mask, way) for way in ("on", "back")))
        joined = np.concatenate((*states, np.ones((*x.shape[:2], 1), np.float32)), 2)
        return _sigmoid(joined @ self.weights["out"]), joined, list(kept)

    def gradients(self, x: np.ndarray, mask: np.ndarray, truth: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss over the blocks of a batch."""
        p, joined, kept = self.probabilities(x, mask)
        error = (p - truth) * mask / mask.sum()
        found = {"out": np.einsum("tb,tbu->u", error, joined)}
        down = error[:, :, None] * self.weights["out"]
        for number, way in enumerate(("on", "back")):
            recurrent = self.weights[f"h {way}"]
            slopes = np.zeros((*x.shape[:2], 4 * UNITS), np.float32)
            own, dh, dc = np.zeros_like(recurrent), 0, 0
            for t, h, c, new, i, f, o, g in reversed(kept[number]):
                dh = (dh + down[t, :, number * UNITS : (number + 1) * UNITS]) * mask[t][:, None]
                tanh = np.tanh(new)
                dc = (dc + dh * o * (1 - tanh**2)) * mask[t][:, None]
                slopes[t] = np.concatenate((dc * g * i * (1 - i), dc * c * f * (1 - f), dh * tanh * o * (1 - o), dc * i * (1 - g**2)), 1)
                own += h.T @ slopes[t]
                dh, dc = slopes[t] @ recurrent.T, dc * f
            found[f"h {way}"] = own
            found[f"x {way}"] = np.tensordot(x, slopes, ((0, 1), (0, 1)))
        return found

    def label(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """For each page, whether each block belongs to the main text. Pages of
        similar length are read side by side."""
        out: list = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i]))
        while order:
            longest = len(pages[order[-1]])
            size = max(1, min(len(order), 4000 // longest))
            chosen, order = order[-size:], order[:-size]
            x, mask = padded([pages[i] for i in chosen])
            p = self.probabilities(x, mask)[0]
            for column, i in enumerate(chosen):
                out[i] = p[: len(pages[i]), column] >= 0.5
        return out


def padded(pages: list[list[Block]]) -> tuple[np.ndarray, np.ndarray]:
    vectors = block_vectors([b for page in pages for b in page])
    x = np.zeros((max(map(len, pages)), len(pages), INPUTS), np.float32)
    mask = np.zeros(x.shape[:2], np.float32)
    first = 0
    for column, page in enumerate(pages):
        x[: len(page), column] = vectors[first : first + len(page)]
        mask[: len(page), column] = 1
        first += len(page)
    return x, mask


#: Class and id names that page authors give to what is not the main text.
_ASIDES = {
    "nav": "nav menu navbar navigation breadcrumb breadcrumbs tabs topbar",
    "header": "header masthead banner branding logo site top",
    "footer": "footer bottom copyright legal colophon site",
    "aside": "sidebar aside widget related recommended popular trending promo tags",
    "div": "ad ads advert advertisement sponsor sponsored promo banner cookie consent notice alert newsletter subscribe signup popup modal "
    "share social login search form",
    "section": "comments comment replies discussion respond thread disqus",
    "form": "form search signup login subscribe contact",
}
_MAIN = "article content post entry body main story text page".split()


def made_up_page(rng: random.Random) -> tuple[str, list[bool]]:
    """A made-up page for training, and which of its blocks are main text."""
    truth: list[bool] = []

    def words(low: int, high: int) -> str:
        said = ["".join(rng.choice(("th", "on", "er", "la", "de", "in", "os", "ch", "ung", "re")) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(low, high))]
        return " ".join(said).capitalize() + rng.choice((".", ".", "", "!"))

    def leaf(tag: str, main: bool, low: int, high: int) -> str:
        truth.append(main)
        inside = words(low, high)
        if rng.random() < (0.1 if main else 0.5):
            inside = f'<a href="/x">{inside}</a>'
        return f"<{tag}>{inside}" + (f"</{tag}>" if tag != "p" or rng.random() < 0.8 else "")

    def several(tag: str, main: bool, low: int, high: int, most: int) -> str:
        return "".join(leaf(tag, main, low, high) for _ in range(rng.randint(1, most)))

    def comments() -> str:
        """Readers' comments under a heading that says so."""
        outer = rng.choice(("section", "div", "div", "aside"))
        names = " ".join(rng.sample(_ASIDES["section"].split(), rng.randint(1, 2)))
        inside = ""
        if rng.random() < 0.8:
            truth.append(False)
            said = rng.choice(("{} comments", "Comments", "{} comment", "Comments ({})", "{} replies", "{} responses", "Leave a reply", "Discussion"))
            level = rng.choice(("h2", "h3", "h4", "p", "div"))
            inside = f"<{level}>{said.format(rng.randint(1, 90))}</{level}>"
        for _ in range(rng.randint(1, 6)):
            each = rng.choice(('div class="comment"', "li", "article", 'article class="comment"', "div"))
            who = leaf(rng.choice(("h4", "div", "header", "footer")), False, 1, 4) if rng.random() < 0.6 else ""
            inside += f"<{each}>{who}{several('p', False, 2, 60, 2)}</{each.split()[0]}>"
        return f'<{outer} {rng.choice(("class", "id"))}="{names}">{inside}</{outer}>'

    def aside(inner: bool = False) -> str:
        tag = rng.choice([t for t in _ASIDES if not (inner and t == "header")])
        if tag == "section" and rng.random() < 0.7:
            return comments()
        names = " ".join(rng.sample(_ASIDES[tag].split(), rng.randint(1, 2)))
        named = f' {rng.choice(("class", "id"))}="{names}"' if tag in ("div", "section") or rng.random() < 0.5 else ""
        outer = tag if rng.random() < 0.6 or not named else "div"
        kind = rng.choice(("list", "text", "plain"))
        if kind == "list" or tag == "nav":
            inside = "<ul>" + "".join(leaf("li", False, 1, 3) for _ in range(rng.randint(2, 9))) + "</ul>"
        elif kind == "text":
            inside = "".join(leaf(rng.choice(("p", "div", "h1", "h3", "p", "td", "dd")), False, 2, 40) for _ in range(rng.randint(1, 5)))
        else:
            truth.append(False)
            inside = rng.choice(("&copy; ", "", "")) + words(2, 25)
        return f"<{outer}{named}>{inside}</{outer}>"

    def heading() -> str:
        """The title of an article, often in a header of its own with a date or an author."""
        if rng.random() < 0.6:
            return leaf(rng.choice(("h1", "h1", "h2")), True, 1, 12)
        named = rng.choice(("", "", ' class="entry-header"', ' class="article-header"', ' class="post-header"'))
        title = leaf(rng.choice(("h1", "h1", "h2")), True, 1, 12)
        return f"<header{named}>{title}{several('p', True, 1, 12, 2) if rng.random() < 0.5 else ''}</header>"

    def table() -> str:
        caption = leaf("caption", True, 1, 8) if rng.random() < 0.3 else ""
        head = f"<thead><tr>{several('th', True, 1, 2, 4)}</tr></thead>" if rng.random() < 0.5 else ""
        rows = "".join(f"<tr>{several(rng.choice(('td', 'td', 'th')), True, 1, 4, 4)}</tr>" for _ in range(rng.randint(1, 5)))
        return f"<table>{caption}{head}{rng.choice(('', '<tbody>'))}{rows}</table>"

    def article() -> str:
        tag = rng.choice(("article", "article", "main", "div", "section"))
        named = f' class="{"-".join(rng.sample(_MAIN, rng.randint(1, 2)))}"' if tag in ("div", "section") or rng.random() < 0.3 else ""
        inside = heading() if rng.random() < 0.9 else ""
        for _ in range(rng.choice((1, 2, 4, 8, 20))):
            part = rng.random()
            if part < 0.7:
                inside += leaf("p", True, 1, 80)
            elif part < 0.78:
                inside += leaf(rng.choice(("h2", "h3", "h4", "blockquote", "pre", "div")), True, 1, 20)
            elif part < 0.84:
                kind = rng.choice(("ul", "ol"))
                inside += f"<{kind}>{several('li', True, 1, 20, 5)}</{kind}>"
            elif part < 0.89:
                inside += table()
            elif part < 0.93:
                inside += "<dl>" + "".join(leaf("dt", True, 1, 3) + several("dd", True, 1, 20, 2) for _ in range(rng.randint(1, 4))) + "</dl>"
            elif part < 0.96:
                inside += f'<figure><img src="/i.png">{leaf("figcaption", True, 1, 15)}</figure>'
            else:
                inside += aside(inner=True)
        if rng.random() < 0.1:
            inside += comments()
        return f"<{tag}{named}>{inside}</{tag}>"

    truth.append(False)
    parts = [f"<html><head><title>{words(2, 10)}</title></head><body>"]
    parts += [aside() for _ in range(rng.randint(0, 4))]
    wrapped = rng.random() < 0.3
    parts += ['<div class="wrapper container">' if wrapped else "", article(), "</div>" if wrapped else ""]
    parts += [aside() for _ in range(rng.randint(0, 4))]
    return "".join(parts) + "</body></html>", truth


def train(pages: int = TRAINING_PAGES, epochs: int = 4, batch: int = 24, rate: float = 0.01, seed: int = 7) -> BlockLabeller:
    """A labeller fitted to `pages` made-up pages with Adam steps."""
    rng = random.Random(seed)
    examples = [(page_blocks(page), truth) for page, truth in (made_up_page(rng) for _ in range(pages))]
    examples = [e for e in examples if len(e[0]) == len(e[1])]
    model = BlockLabeller.fresh()
    mean, square = ({k: np.zeros_like(v) for k, v in model.weights.items()} for _ in range(2))
    step = 0
    for _ in range(epochs):
        rng.shuffle(examples)
        for first in range(0, len(examples), batch):
            chosen = examples[first : first + batch]
            x, mask = padded([blocks for blocks, _ in chosen])
            truth = np.zeros(mask.shape, np.float32)
            for column, (_, labels) in enumerate(chosen):
                truth[: len(labels), column] = labels
            step += 1
            for name, slope in model.gradients(x, mask, truth).items():
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                square[name] = 0.99 * square[name] + 0.01 * slope**2
                move = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
                model.weights[name] -= (rate * move).astype(np.float32)
    return model


def _extract(model: Broadcast) -> Callable[[Iterator[pd.Series]], Iterator[pd.Series]]:
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            texts = []
            for _, chunk in in_chunks(pages):
                blocks = [page_blocks(page) for page in chunk]
                for page, main in zip(blocks, model.value.label(blocks)):
                    texts.append("\n".join(text for (text, _), yes in zip(page, main) if yes))
            yield pd.Series(texts, dtype=object)

    return extract


def main_text(pages: DataFrame, model: BlockLabeller | None = None) -> DataFrame:
    """One row per row of `pages` (page_id, url, html): page_id, url, text and
    n_chars, its length in code points. Blocks of the main text are joined by
    line ends, in page order. A page without any, or with a null html, has an
    empty text."""
    shared = pages.sparkSession.sparkContext.broadcast(model or train())
    text = F.pandas_udf(_extract(shared), "string")(doc_text("html"))
    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), text.alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )
