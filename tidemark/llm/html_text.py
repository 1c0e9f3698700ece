"""Main text of web pages: a recurrent labeller over the blocks of a page.

A page becomes the sequence of its leaf blocks, each with the tags, classes and ids above it and
its words. Both are hashed into short vectors. A small bidirectional LSTM reads the whole sequence
and decides for every block whether it belongs to the article, so a block is judged by its
neighbours too.

The training pages are laid out from templates of common page parts (the label of a part is
known) and filled with blocks of text from a bounded sample of real pages.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import read_table, text_slices

TRAINING_PAGES = 200
TRAINING_BLOCKS = 20_000
LONGEST_PART = 200  # words of a block that template pages use
PATH_SIZE = 96
WORD_SIZE = 32
HIDDEN = 16

Block = tuple[int, str]  # bits of the tags, classes and ids above the text, and the text

_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
              "strong sub sup time tt u var wbr br".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_HIDDEN = {"script", "style", "template", "noscript", "title"}
_ENDS_ITSELF = {"p", "li", "tr", "td", "option"}  # a paragraph or item ends where the next one begins
_MARKUP = re.compile(r"<[A-Za-z/!?]")

# Where the parts of a page stand, as paths of tag.class, and whether they are article text.
ARTICLE_PLACES = [
    "article h1", "article p", "article p b", "article h2", "article ul li", "article blockquote p", "main p", "main h1",
    "main article p", "main div.content p", "div.content p", "div.post h1", "div.post p", "div#content div.entry p",
    "article header h1", "article pre", "article table tr td", "article section p", "article figure figcaption",
]
OTHER_PLACES = [
    "nav ul li a", "nav a", "header a", "header div.logo", "header p", "div.menu ul li a", "ul.menu li a", "footer",
    "footer p", "footer ul li a", "div.footer p", "aside p", "aside ul li a", "aside h3", "div.sidebar p", "div.sidebar ul li a",
    "div.ad", "div.ads p", "div.advert p", "article div.ad", "div.banner p", "div.cookie p", "div.notice p", "div.cookie-notice p",
    "form label", "form p", "form button", "div.newsletter form p", "div.comments p", "section#comments article.comment p",
    "article div.comments p", "ol.comment-list li p", "div.comment p", "div.share a", "div.related ul li a", "div.breadcrumb a",
    "article aside p", "article footer p", "article nav a", "article form p", "section.responses p", "article section.responses p",
    "div.replies p", "ul.replies li p", "section.discussion p", "div.thread p", "div.reviews p", "table.menu tr td a", "table.nav tr td a",
]


@lru_cache(maxsize=100_000)
def _bucket(word: str, size: int) -> int:
    return zlib.crc32(word.encode()) % size


@lru_cache(maxsize=100_000)
def _bits(name: str) -> int:
    """The bits of a tag, or of a class or id written with a dot, in a path vector."""
    return 0 if name in ("html", "body") else 1 << _bucket(name, PATH_SIZE) | 1 << _bucket(name + "+", PATH_SIZE)


def _all_bits(names: Iterable[str]) -> int:
    return reduce(int.__or__, map(_bits, names), 0)


class _Blocks(HTMLParser):
    """Splits a page at block-level tags.

    Every open tag carries the bits of all tags above it, so a page with many unclosed tags takes no longer.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int]] = []
        self.times_open: Counter[str] = Counter()
        self.parts: list[str] = []
        self.path = 0
        self.blocks: list[Block] = []

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip a section such as <![if x]> up to its bracket, whatever it says."""
        return self.parse_bogus_comment(i, 0)

    def finish_page(self) -> None:
        """End the page. An unfinished tag or comment at its end is markup, not text."""
        if _MARKUP.match(self.rawdata):
            self.rawdata = ""
        self.close()
        self.finish_block()

    def finish_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((self.path, text))
        self.parts, self.path = [], 0

    def _close_from(self, i: int) -> None:
        self.times_open.subtract(tag for tag, _ in self.open[i:])
        del self.open[i:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE:
            self.finish_block()
            if tag in _ENDS_ITSELF and self.times_open[tag]:
                for i in range(len(self.open) - 1, -1, -1):
                    if self.open[i][0] == tag:
                        self._close_from(i)
                        break
                    if self.open[i][0] not in _INLINE and self.open[i][0] != "p":
                        break
        elif tag == "br":
            self.parts.append(" ")
        if tag not in _VOID:
            named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
            names = [tag, *(f".{n}" for n in named.replace("-", " ").replace("_", " ").split())]
            self.open.append((tag, (self.open[-1][1] if self.open else 0) | _all_bits(names)))
            self.times_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self.finish_block()
        if self.times_open[tag]:
            self._close_from(next(i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag))

    def handle_data(self, data: str) -> None:
        if any(tag in _HIDDEN for tag, _ in self.open[-2:]):
            return
        self.parts.append(data)
        if self.open and not data.isspace():
            self.path |= self.open[-1][1]


def page_blocks(html: str) -> list[Block]:
    parser = _Blocks()
    parser.feed(html)
    parser.finish_page()
    return parser.blocks


@lru_cache(maxsize=10_000)
def _path_vector(path: int) -> np.ndarray:
    return np.array([path >> i & 1 for i in range(PATH_SIZE)], float)


def block_features(blocks: list[Block]) -> np.ndarray:
    """One row per block: its tag path, its words, and its length."""
    out = np.zeros((len(blocks), PATH_SIZE + WORD_SIZE + 1))
    for row, (path, text) in zip(out, blocks):
        row[:PATH_SIZE] = _path_vector(path)
        words = text.split(" ")
        counts = np.bincount([_bucket(w, WORD_SIZE) for w in words], minlength=WORD_SIZE)
        row[PATH_SIZE:-1] = counts / len(words)
        row[-1] = np.log1p(len(words)) / 5
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class Lstm:
    """One direction over sequences x[time, page, feature]; padded steps leave the state as it is."""

    def __init__(self, width: int, rng: np.random.Generator):
        scale = 1 / np.sqrt(width)
        self.weights = [
            rng.normal(0, scale, (width, 4 * HIDDEN)), rng.normal(0, 0.25, (HIDDEN, 4 * HIDDEN)),
            np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN),
        ]

    def forward(self, x: np.ndarray, mask: np.ndarray, keep: list | None = None) -> np.ndarray:
        wx, wh, bias = self.weights
        h = c = np.zeros((x.shape[1], HIDDEN))
        out = np.empty((*x.shape[:2], HIDDEN))
        drive = x @ wx + bias
        for t in range(len(x)):
            z = drive[t] + h @ wh
            gates = _sigmoid(z[:, : 3 * HIDDEN])
            i, f, o = np.split(gates, 3, axis=1)
            g = np.tanh(z[:, 3 * HIDDEN :])
            m = mask[t][:, None]
            fresh = f * c + i * g
            if keep is not None:
                keep.append((h, c, i, f, o, g, fresh))
            c = np.where(m, fresh, c)
            h = np.where(m, o * np.tanh(fresh), h)
            out[t] = h
        return out

    def backward(self, x: np.ndarray, mask: np.ndarray, kept: list, slope: np.ndarray) -> list[np.ndarray]:
        """Gradients of the weights, given those of the outputs."""
        wx, wh, bias = self.weights
        grads = [np.zeros_like(w) for w in self.weights]
        dh = dc = np.zeros((x.shape[1], HIDDEN))
        for t in range(len(x) - 1, -1, -1):
            h, c, i, f, o, g, fresh = kept[t]
            m = mask[t][:, None]
            dh = dh + slope[t]
            tanh = np.tanh(fresh)
            inner = np.where(m, dc + dh * o * (1 - tanh**2), 0)
            dz = np.concatenate(
                [inner * g * i * (1 - i), inner * c * f * (1 - f), np.where(m, dh, 0) * tanh * o * (1 - o), inner * i * (1 - g**2)], axis=1
            )
            grads[0] += x[t].T @ dz
            grads[1] += h.T @ dz
            grads[2] += dz.sum(axis=0)
            dh = dz @ wh.T + np.where(m, 0, dh)
            dc = inner * f + np.where(m, 0, dc)
        return grads


class BlockLabeller:
    """The probability that each block of a page is article text."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        width = PATH_SIZE + WORD_SIZE + 1
        self.ahead, self.back = Lstm(width, rng), Lstm(width, rng)
        self.top = [rng.normal(0, 0.2, 2 * HIDDEN), np.zeros(1)]

    def _run(self, x: np.ndarray, mask: np.ndarray, keep: tuple = (None, None)) -> tuple[np.ndarray, np.ndarray]:
        states = np.concatenate(
            [self.ahead.forward(x, mask, keep[0]), self.back.forward(x[::-1], mask[::-1], keep[1])[::-1]], axis=2
        )
        return states, _sigmoid(states @ self.top[0] + self.top[1])

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, given the features of its blocks."""
        out: list[np.ndarray] = [np.empty(0)] * len(pages)
        by_length = sorted((i for i in range(len(pages)) if len(pages[i])), key=lambda i: len(pages[i]))
        at = 0
        while at < len(by_length):  # pages of like length together, and a bounded number of blocks
            many = max(1, min(256, 20_000 // len(pages[by_length[min(at + 255, len(by_length) - 1)]])))
            chosen = by_length[at : at + many]
            x, mask = _pad([pages[i] for i in chosen])
            scores = self._run(x, mask)[1]
            for column, i in enumerate(chosen):
                out[i] = scores[: len(pages[i]), column]
            at += many
        return out

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], epochs: int = 12, rate: float = 0.01) -> BlockLabeller:
        weights = [*self.ahead.weights, *self.back.weights, *self.top]
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        rng, step = np.random.default_rng(1), 0
        for _ in range(epochs):
            order = rng.permutation(len(pages))
            for at in range(0, len(order), 32):
                chosen = order[at : at + 32]
                x, mask = _pad([pages[i] for i in chosen])
                y = _pad([labels[i][:, None] for i in chosen])[0][:, :, 0]
                kept: tuple[list, list] = ([], [])
                states, p = self._run(x, mask, kept)
                error = np.where(mask, p - y, 0) / mask.sum()
                slope = error[:, :, None] * self.top[0]
                grads = [
                    *self.ahead.backward(x, mask, kept[0], slope[:, :, :HIDDEN]),
                    *self.back.backward(x[::-1], mask[::-1], kept[1], slope[::-1, :, HIDDEN:]),
                    np.einsum("tb,tbh->h", error, states), np.array([error.sum()]),
                ]
                step += 1
                for w, g, m, v in zip(weights, grads, first, second):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    w -= rate * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        return self


def _pad(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(len(p) for p in pages)
    x, mask = np.zeros((longest, len(pages), pages[0].shape[1])), np.zeros((longest, len(pages)), bool)
    for i, page in enumerate(pages):
        x[: len(page), i], mask[: len(page), i] = page, True
    return x, mask


def _place(path: str) -> int:
    """The bits of the tags and class words in a template path."""
    names = set()
    for step in path.split():
        tag, *more = step.replace("#", ".").split(".")
        names |= {tag, *(f".{n}" for word in more for n in word.split("-"))}
    return _all_bits(names)


def template_pages(texts: list[str], n: int = 600) -> tuple[list[list[Block]], list[np.ndarray]]:
    """Pages laid out at random: page parts around and inside an article, with their labels."""
    rng = np.random.default_rng(3)
    pages, labels = [], []

    def part(places: list[str], most: int, longest: int) -> list[Block]:
        place = _place(places[rng.integers(len(places))])
        return [
            (place, " ".join(texts[rng.integers(len(texts))].split(" ")[: int(rng.integers(1, longest))]))
            for _ in range(rng.integers(1, most + 1))
        ]

    for _ in range(n):
        blocks: list[Block] = []
        label: list[float] = []
        inner = int(rng.integers(1, 5))
        plan = [0] * int(rng.integers(0, 5)) + [1] * inner + [0] * int(rng.integers(0, 4))
        if rng.random() < 0.4:
            plan.insert(int(rng.integers(len(plan))), 0)
        for kind in plan:
            new = part(ARTICLE_PLACES, 5, LONGEST_PART) if kind else part(OTHER_PLACES, 6, 40)
            blocks += new
            label += [float(kind)] * len(new)
        pages.append(blocks)
        labels.append(np.array(label))
    return pages, labels


def _block_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, htmls in text_slices(batch, "html"):
            texts = {" ".join(text.split(" ")[:LONGEST_PART]) for html in htmls.to_pylist() for _, text in page_blocks(html)}
            yield pa.RecordBatch.from_arrays([pa.array(sorted(texts), pa.string())], names=["text"])


def train_labeller(pages: DataFrame, max_pages: int = TRAINING_PAGES, max_blocks: int = TRAINING_BLOCKS) -> BlockLabeller:
    """Fit on template pages filled with at most `max_blocks` blocks of at most `max_pages` pages, chosen by hash."""
    ids = pages.filter("page_id is not null").select("page_id").distinct()
    chosen = ids.orderBy(F.xxhash64("page_id"), "page_id").limit(max_pages)
    htmls = pages.join(F.broadcast(chosen), "page_id").select(F.col("html").cast("string").alias("html"))
    texts = htmls.mapInArrow(_block_texts, "text string").distinct().orderBy(F.xxhash64("text"), "text").limit(max_blocks)
    blocks, labels = template_pages(sorted(r.text for r in texts.collect()) or ["text"])
    return BlockLabeller().fit([block_features(b) for b in blocks], labels)


def extract_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """page_id, url and text of every page; a null or wholly other page has an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, htmls in text_slices(batch, "html"):
                blocks = [page_blocks(html) for html in htmls.to_pylist()]
                scores = labeller.label([block_features(b) for b in blocks])
                texts = [
                    "\n".join(text for (_, text), score in zip(b, s) if score >= 0.5) for b, s in zip(blocks, scores)
                ]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("page_id"), rows.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"]
                )

    own = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
                       F.col("html").cast("string").alias("html"))
    return own.mapInArrow(run, "page_id bigint, url string, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, root, "pages")
    return extract_text(pages, train_labeller(pages)).withColumn("n_chars", F.length("text").cast("bigint"))
