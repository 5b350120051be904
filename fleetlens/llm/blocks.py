"""Main text of web pages: a bidirectional LSTM labels every text block of a page.

A page is cut into blocks at its block-level tags. The network reads the blocks in
order, in both directions, so each label depends on the whole page. A block is
given by its tag path (tags, and words of class, id and role), by the hashed words
of its text, and by its length and link share. The network is trained on pages
whose own markup names its parts, with more parts wrapped around them and with
some of the names taken away.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Hashable, Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Tags that begin or end a block of text.
BLOCK_TAGS = set("address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split())
#: Tags whose content is never shown as text of the page.
HIDDEN_TAGS = set("head title script style template noscript iframe object svg math select textarea canvas audio video".split())
#: Tags without an end.
EMPTY_TAGS = set("area base br col embed hr img input link meta source track wbr".split())
#: A tag ends an open one of its own group, unless one of the listed containers stands between.
SIBLINGS = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr", "td": "td th", "th": "td th", "option": "option", "body": "head"}
CONTAINERS = set("ul ol dl table div section article aside nav header footer main form body blockquote".split())
#: Tags and name words of parts that are not main text.
SIDE_TAGS = set("nav header footer aside form button dialog menu".split())
SIDE_WORDS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo promoted related replies reply search share sidebar signup social sponsor sponsored subscribe tags teaser toolbar topbar widget".split()
)
MAIN_PATHS = ["article p", "article h1", "article h2", "article ul li", "article blockquote p", "article pre", "article table tr td", "main p", "main article p", "main h1", "main section p", "div.content p", "div.post.body p", "div.article.text p", "div.entry p", "div.main div.story p", "div#content p", "section p", "div p", "p", "div"]

PATH_BUCKETS, WORD_BUCKETS, NUMBERS = 512, 32, 4
INPUTS, HIDDEN = PATH_BUCKETS + WORD_BUCKETS + NUMBERS, 12
#: A comment or declaration, or a tag with its name and attributes. A quote after an equals sign may hold any
#: character; other quotes are letters like any. What is never closed reaches to the end of the page.
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)", re.DOTALL)
#: No page needs more open elements; browsers have the same limit.
DEEPEST = 512
ATTRIBUTE = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.IGNORECASE)
RAW_TAGS = {tag: re.compile(f"</{tag}(?![a-z])", re.IGNORECASE) for tag in ("script", "style", "textarea", "title", "iframe", "noscript")}
WORD = re.compile(r"\w+")
NAME = re.compile(r"[a-z]+")


class Memo(dict):
    """Results of a function of one value, kept for a while; pickled without them."""

    def __init__(self, make: Callable, most: int = 100_000) -> None:
        super().__init__()
        self.make, self.most = make, most

    def __missing__(self, key: Hashable) -> object:
        if len(self) >= self.most:
            self.clear()
        self[key] = value = self.make(key)
        return value

    def __reduce__(self) -> tuple:
        return Memo, (self.make, self.most)


def element_names(element: tuple[str, str]) -> frozenset[str]:
    """The tag of an element, and the words of its class, id and role after a dot."""
    tag, attributes = element
    return frozenset({tag, *(f".{w}" for value in ATTRIBUTE.findall(attributes) for w in NAME.findall(value.lower()))})


def bucket(word: str, size: int) -> int:
    return zlib.crc32(word.encode("utf-8", "replace")) % size


NAMES = Memo(element_names, 10_000)
JOINED = Memo(lambda names: frozenset().union(*names), 10_000)
PATHS = Memo(lambda path: [bucket(name, PATH_BUCKETS) for name in sorted(path)], 10_000)
WORDS = Memo(lambda word: bucket(word, WORD_BUCKETS))


@dataclass
class Block:
    """A run of text between two block-level tags."""

    text: str
    path: frozenset[str]  # tags as they are, words of names after a dot
    linked: int  # characters within links


class BlockParser:
    """Collects the blocks of one page; white space in a block becomes single spaces."""

    def __init__(self) -> None:
        self.open: list[tuple[str, frozenset[str]]] = []
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = self.hidden = self.links = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, JOINED[tuple(names for _, names in self.open)], self.linked))
        self.parts, self.linked = [], 0

    def close_from(self, i: int) -> None:
        for tag, _ in self.open[i:]:
            self.hidden -= tag in HIDDEN_TAGS
            self.links -= tag == "a"
        del self.open[i:]

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        elif tag == "br":
            self.parts.append(" ")
        if tag in SIBLINGS:
            group = SIBLINGS[tag].split()
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] in group:
                    self.close_from(i)
                    break
                if self.open[i][0] in CONTAINERS:
                    break
        if tag not in EMPTY_TAGS:
            self.close_from(DEEPEST - 1)
            self.open.append((tag, NAMES[tag, attributes]))
            self.hidden += tag in HIDDEN_TAGS
            self.links += tag == "a"

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self.close_from(i)
                break

    def read(self, html: str) -> list[Block]:
        at = 0
        while True:
            m = MARKUP.search(html, at)
            if m and m[2] and m[0][-1] != ">":
                m = None  # a tag that is never closed is text
            data = html[at : m.start() if m else len(html)]
            if data and not self.hidden:
                data = unescape(data)
                self.parts.append(data)
                self.linked += len(data) if self.links else 0
            if not m:
                self.end_block()
                return self.blocks
            at = m.end()
            if m[2]:
                tag = m[2].lower()
                if m[1]:
                    self.end(tag)
                else:
                    self.start(tag, m[3])
                    if tag in RAW_TAGS:
                        end = RAW_TAGS[tag].search(html, at)
                        at = end.start() if end else len(html)


def page_blocks(html: str | None) -> list[Block]:
    """The blocks of a page in order; none for a null page."""
    return BlockParser().read(html or "")


def inputs(pages: list[list[Block]], low: int = 0, high: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of the blocks (place, page, input) at places from ``low`` to ``high``, and which places hold a block."""
    high = min(max(map(len, pages)), high or 1 << 60)
    out = np.zeros((high - low, len(pages), INPUTS), np.float32)
    mask = np.zeros(out.shape[:2] + (1,), np.float32)
    for j, page in enumerate(pages):
        mask[: max(len(page) - low, 0), j] = 1
        for i, block in enumerate(page[low:high], low):
            row, words = out[i - low, j], WORD.findall(block.text)
            row[PATHS[block.path]] = 1
            counts = np.bincount([WORDS[word] for word in words], minlength=WORD_BUCKETS)
            row[PATH_BUCKETS:-NUMBERS] = counts / max(1, len(words))
            row[-NUMBERS:] = np.log1p(len(block.text)) / 6, block.linked / len(block.text), len(words) > 10, i / len(page)
    return out, mask


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def lstm(driven: np.ndarray, mask: np.ndarray, u: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States after each place, given what its input adds to the gates; the state stands still where the mask is 0."""
    h = c = np.zeros((driven.shape[1], HIDDEN), np.float32)
    out = np.zeros((*driven.shape[:2], HIDDEN), np.float32)
    for t in range(len(driven)):
        gates = driven[t] + h @ u
        i, f, o = (sigmoid(gates[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
        g = np.tanh(gates[:, 3 * HIDDEN :])
        if trace is not None:
            trace.append((h, c, i, f, o, g))
        new = f * c + i * g
        h = mask[t] * o * np.tanh(new) + (1 - mask[t]) * h
        c = mask[t] * new + (1 - mask[t]) * c
        out[t] = h
    return out


def lstm_gradients(x: np.ndarray, mask: np.ndarray, u: np.ndarray, trace: list, d_out: np.ndarray) -> list[np.ndarray]:
    """Gradients of the weights of :func:`lstm`, given that of its result."""
    dh = dc = np.zeros(d_out.shape[1:], np.float32)
    d_driven, du = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32), np.zeros_like(u)
    for t in range(len(x) - 1, -1, -1):
        h, c, i, f, o, g = trace[t]
        m, dh = mask[t], dh + d_out[t]
        squashed = np.tanh(f * c + i * g)
        d_new = m * (dc + dh * o * (1 - squashed**2))
        gates = np.concatenate([d_new * g * i * (1 - i), d_new * c * f * (1 - f), m * dh * squashed * o * (1 - o), d_new * i * (1 - g**2)], 1)
        d_driven[t] = gates
        du += h.T @ gates
        dh, dc = gates @ u.T + (1 - m) * dh, d_new * f + (1 - m) * dc
    return [x.reshape(-1, INPUTS).T @ d_driven.reshape(-1, 4 * HIDDEN), du, d_driven.sum((0, 1))]


class BlockLabeller:
    """Two LSTMs, one for each direction, and a logistic layer over both states."""

    def __init__(self, seed: int = 3) -> None:
        random = np.random.default_rng(seed)
        scale = lambda *shape: (random.standard_normal(shape) * 0.15).astype(np.float32)
        one = lambda: [scale(INPUTS, 4 * HIDDEN), scale(HIDDEN, 4 * HIDDEN), np.repeat(np.float32([0, 1, 0, 0]), HIDDEN)]
        self.weights = [*one(), *one(), scale(2 * HIDDEN, 1), np.zeros(1, np.float32)]

    def drive(self, x: np.ndarray) -> np.ndarray:
        """What inputs add to the gates of both directions."""
        w = self.weights
        return np.concatenate([x @ w[0] + w[2], x @ w[3] + w[5]], 2)

    def states(self, driven: np.ndarray, mask: np.ndarray, traces: tuple[list, list] | None = None) -> np.ndarray:
        there, back = traces or (None, None)
        on, off = driven[:, :, : 4 * HIDDEN], driven[::-1, :, 4 * HIDDEN :]
        return np.concatenate([lstm(on, mask, self.weights[1], there), lstm(off, mask[::-1], self.weights[4], back)[::-1]], 2)

    def __call__(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """For each page, which of its blocks are main text."""
        out = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i]))
        while order:  # pages of like length together
            size = max(1, min(64, 20_000 // len(pages[order[-1]])))
            group, order = order[-size:], order[:-size]
            # Inputs are wide, so a long page gets them piece by piece.
            pieces = (inputs([pages[i] for i in group], low, low + 2000) for low in range(0, len(pages[group[-1]]), 2000))
            driven, mask = (np.concatenate(parts) for parts in zip(*((self.drive(x), m) for x, m in pieces)))
            main = (self.states(driven, mask) @ self.weights[6] + self.weights[7])[:, :, 0] > 0
            for j, i in enumerate(group):
                out[i] = main[: len(pages[i]), j]
        return out

    def fit(self, pages: list[tuple[list[Block], list[bool]]], epochs: int = 14, rate: float = 0.01, seed: int = 5) -> None:
        """Train on labelled pages with Adam."""
        random, step = np.random.default_rng(seed), 0
        pages = sorted(pages, key=lambda p: len(p[0]))
        groups = []
        for at in range(0, len(pages), 16):
            part = pages[at : at + 16]
            x, mask = inputs([blocks for blocks, _ in part])
            truth = np.zeros(mask.shape, np.float32)
            for j, (_, labels) in enumerate(part):
                truth[: len(labels), j, 0] = labels
            groups.append((x, mask, truth))
        means, squares = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        for _ in range(epochs):
            for g in random.permutation(len(groups)):
                x, mask, truth = groups[g]
                traces: tuple[list, list] = ([], [])
                states = self.states(self.drive(x), mask, traces)
                error = (sigmoid(states @ self.weights[6] + self.weights[7]) - truth) * mask / mask.sum()
                d_states = error @ self.weights[6].T
                gradients = lstm_gradients(x, mask, self.weights[1], traces[0], d_states[:, :, :HIDDEN])
                gradients += lstm_gradients(x[::-1], mask[::-1], self.weights[4], traces[1], d_states[::-1, :, HIDDEN:])
                gradients += [np.einsum("tbs,tbo->so", states, error), error.sum((0, 1))]
                step += 1
                for w, g, m, v in zip(self.weights, gradients, means, squares):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)


def named_side(block: Block) -> bool:
    """Whether the markup says that a block is no main text."""
    return any(n in SIDE_TAGS or n[1:] in SIDE_WORDS for n in block.path)


def training_pages(pages: list[list[Block]], seed: int = 1) -> list[tuple[list[Block], list[bool]]]:
    """Labelled pages: the given ones with further side parts, other containers, and fewer names."""
    random = np.random.default_rng(seed)
    pick = lambda things: things[int(random.integers(len(things)))]
    texts = [b.text for p in pages for b in p]
    words, tags, out = sorted(SIDE_WORDS), sorted(SIDE_TAGS), []

    def path(text: str) -> frozenset[str]:
        names: set[str] = set()
        for part in text.split():
            tag, *more = re.split(r"[.#]", part)
            names |= {tag, *(f".{m}" for m in more)}
        return frozenset(names)

    for page in pages:
        out.append((page, [not named_side(b) for b in page]))
        around = frozenset({"html", "body"})
        container = pick(MAIN_PATHS).rpartition(" ")[0]
        main = [Block(b.text, around | path(container) | path(pick(["p", "p", "p", "h1", "h2", "li", "td"])), b.linked) for b in page if not named_side(b)]
        parts: list[tuple[list[Block], bool]] = [(main, True)]
        for _ in range(int(random.integers(2, 7))):
            inner = path(container) if random.random() < 0.3 else frozenset()
            name = {pick(tags)} if random.random() < 0.4 else {"div", f".{pick(words)}"}
            wrap = around | inner | name | path(pick(["p", "ul li a", "div", "span", "article p", "h3", "label"]))
            side = [Block(t := pick(texts), wrap, len(t) if "a" in wrap else 0) for _ in range(int(random.integers(1, 6)))]
            parts.insert(int(random.integers(len(parts) + 1)), (side, False))
        out.append(([b for p, _ in parts for b in p], [label for p, label in parts for _ in p]))
    return [(blocks, labels) for blocks, labels in out if blocks]


def learn_labeller(pages: DataFrame, html: str = "html", max_pages: int = 300) -> BlockLabeller:
    """Train on the ``max_pages`` different pages with the smallest hashes; with none, the network stays untrained."""
    usable = pages.where(F.length(html) > 0).select(F.col(html).alias("html"), F.xxhash64(html).alias("hash"))
    hashes = [r.hash for r in usable.select("hash").distinct().orderBy("hash").limit(max_pages).collect()]
    picked = usable.where(F.col("hash") <= max(hashes, default=0)).select("html").distinct()
    labeller = BlockLabeller()
    labeller.fit(training_pages([page_blocks(h) for h in sorted(r.html for r in picked.collect())]))
    return labeller


def extract_main_text(pages: DataFrame, labeller: BlockLabeller, html: str = "html") -> DataFrame:
    """Replace ``html`` by ``text``: the main blocks in page order, joined by line feeds.

    Character references are decoded and white space in a block becomes single
    spaces. A null or empty page, or one without main text, gives an empty text.
    """
    pages = pages.drop(*({"text"} - {html}))
    schema = T.StructType([*(f for f in pages.schema.fields if f.name != html), T.StructField("text", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(html)
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                blocks = [page_blocks(h) for h in part.column(at).to_pylist()]
                texts = ["\n".join(b.text for b, keep in zip(page, main) if keep) for page, main in zip(blocks, labeller(blocks))]
                columns = [c for k, c in enumerate(part.columns) if k != at]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string())], schema.names)

    return pages.mapInArrow(run, schema)
