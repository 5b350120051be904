"""Byte-pair encoding and decoding with a segment tree over adjacent pair ranks.

Every leaf of the tree holds the merge rank of one pair of neighbouring
symbols, every inner node the smaller of its two children. The root is
therefore the lowest rank, and among equal ranks the leftmost pair. Each merge
changes three leaves and the nodes above them, and the word is done when the
root holds no rank. Trees of many words of similar length are worked on
together as one array.

White space always separates tokens in the supported vocabularies, so a text's
ids are those of its words in turn, and each distinct word is merged only once
in a stretch of texts.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from fleetlens.llm.words import ranges, text_chunks, word_spans
from fleetlens.session import bound_batches

NONE = np.int64(1) << np.int64(62)
PLAIN = re.compile(rb"[!-;=-~]+")  # a less-than sign may begin a special token
PLAIN_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[A-Za-z]+|[0-9]|[^A-Za-z0-9]+")
OTHER_SPACE = re.compile(r"[^\S ]")
KNOWN_WORDS = 600_000
SLOTS = 1 << 20
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
LONG_LEVEL = 6  # pieces of over 64 symbols are merged one at a time


class PairMerger:
    """Merges the symbols of pre-split pieces by a vocabulary's ranked pairs."""

    def __init__(self, model: dict) -> None:
        vocab, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        self.size = max(vocab.values()) + 1
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)[order]
        self.ranked: dict[int, tuple[int, int]] | None = None
        # Pieces are written in an alphabet of 256 characters, one for each byte.
        self.inner, self.last = np.full(512, -1, np.int64), np.full(512, -1, np.int64)
        for text, number in vocab.items():
            if len(text) == 1 and ord(text) < 512:
                self.inner[ord(text)] = number
            if text.endswith(suffix) and len(text) == len(suffix) + 1 and ord(text[0]) < 512:
                self.last[ord(text[0])] = number

    def pair(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of each pair; the rank is NONE where no merge exists."""
        key = a * self.size + b
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        found = (self.keys[at] == key) & (a >= 0) & (b >= 0)
        return np.where(found, self.ranks[at], NONE), self.merged[at]

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all non-empty pieces in turn, and the number of ids of each piece."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        codes = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)
        firsts = np.cumsum(lengths) - lengths
        symbols = self.inner[codes]
        symbols[firsts + lengths - 1] = self.last[codes[firsts + lengths - 1]]
        counts = np.ones(len(pieces), np.int64)
        levels = np.ceil(np.log2(np.maximum(lengths, 2))).astype(int)
        for i in np.flatnonzero(levels > LONG_LEVEL):
            piece = self.merge_long(symbols[firsts[i] : firsts[i] + lengths[i]].tolist())
            symbols[firsts[i] : firsts[i] + lengths[i]] = piece
            counts[i] = sum(s >= 0 for s in piece)
        for level in np.unique(levels[(lengths > 1) & (levels <= LONG_LEVEL)]):
            width, most = 1 << int(level), max(1, (1 << 16) >> int(level))
            group = np.flatnonzero((levels == level) & (lengths > 1))
            for i in range(0, len(group), most):
                part = group[i : i + most]
                row = np.repeat(np.arange(len(part)), lengths[part])
                column = ranges(np.zeros(len(part), np.int64), lengths[part])
                there = np.repeat(firsts[part], lengths[part]) + column
                table = np.full((len(part), width), -1, np.int64)
                table[row, column] = symbols[there]
                self.merge(table)
                symbols[there] = table[row, column]
                counts[part] = (table >= 0).sum(1)
        return symbols[symbols >= 0], counts

    def merge_long(self, symbols: list[int]) -> list[int]:
        """Like :meth:`merge` for one long piece, where plain numbers are quicker than arrays."""
        if self.ranked is None:
            self.ranked = dict(zip(self.keys.tolist(), zip(self.ranks.tolist(), self.merged.tolist())))
        n = len(symbols)
        width = 1 << (n - 1).bit_length()
        following, before = list(range(1, n + 1)), list(range(-1, n - 1))
        none, ranked, size = int(NONE), self.ranked, self.size

        def leaf(left: int) -> int:
            right = following[left]
            found = ranked.get(symbols[left] * size + symbols[right]) if right < n else None
            return found[0] * width + left if found else none

        tree = [none] * width + [leaf(i) for i in range(n)] + [none] * (width - n)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < none:
            left = tree[1] % width
            right = following[left]
            symbols[left], symbols[right] = ranked[symbols[left] * size + symbols[right]][1], -1
            following[left] = after = following[right]
            if after < n:
                before[after] = left
            for place, value in ((right, none), (left, leaf(left)), (before[left], None)):
                if place >= 0:
                    node = place + width
                    tree[node] = leaf(place) if value is None else value
                    while node > 1:
                        node >>= 1
                        tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return symbols

    def merge(self, table: np.ndarray) -> None:
        """Merge each row of symbols in place; places that a merge empties become -1."""
        n, width = table.shape
        symbols = table.reshape(-1)  # places and nodes are numbered through all rows
        following = np.tile(np.arange(1, width + 1), n)
        before = np.tile(np.arange(-1, width - 1), n)
        nodes = np.full((n, 2 * width), NONE, np.int64)
        ranks, _ = self.pair(table[:, :-1], table[:, 1:])
        nodes[:, width:-1] = np.where(ranks < NONE, ranks * width + np.arange(width - 1), NONE)
        level = width
        while level > 1:
            np.minimum(nodes[:, level : 2 * level : 2], nodes[:, level + 1 : 2 * level : 2], out=nodes[:, level // 2 : level])
            level //= 2
        tree = nodes.reshape(-1)

        def update(rows: np.ndarray, leaf: np.ndarray, value: np.ndarray | np.int64) -> None:
            root, node = rows * (2 * width), leaf + width
            tree[root + node] = value
            for _ in range(width.bit_length() - 1):
                pair = root + (node & -2)
                node = node >> 1
                tree[root + node] = np.minimum(tree[pair], tree[pair + 1])

        def rank_again(rows: np.ndarray, left: np.ndarray) -> None:
            place = rows * width
            right = following[place + left]
            other = np.where(right < width, symbols[place + np.minimum(right, width - 1)], -1)
            rank, _ = self.pair(symbols[place + left], other)
            update(rows, left, np.where(rank < NONE, rank * width + left, NONE))

        rows = np.flatnonzero(nodes[:, 1] < NONE)
        while len(rows):
            place = rows * width
            left = tree[2 * place + 1] % width
            right = following[place + left]
            _, symbols[place + left] = self.pair(symbols[place + left], symbols[place + right])
            symbols[place + right] = -1
            after = following[place + right]
            following[place + left] = after
            inside = after < width
            before[(place + after)[inside]] = left[inside]
            update(rows, right, NONE)
            rank_again(rows, left)
            earlier = before[place + left]
            has = earlier >= 0
            rank_again(rows[has], earlier[has])
            rows = rows[tree[2 * place + 1] < NONE]


class WordEncoder:
    """Ids of words under a tokenizer description, merged by :class:`PairMerger`."""

    def __init__(self, description: str) -> None:
        spec = json.loads(description)
        if spec["model"]["type"] != "BPE" or spec.get("post_processor") or spec.get("decoder"):
            raise ValueError("only BPE vocabularies without post-processor and decoder are supported")
        library = Tokenizer.from_str(description)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        self.merger = PairMerger(spec["model"])
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.special_pattern = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        names = {number: text for text, number in spec["model"]["vocab"].items()} | {n: t for t, n in self.special.items()}
        self.names = [names.get(i, "").encode() for i in range(max(names) + 1)]

    def pieces(self, words: list[str]) -> list[list[str]]:
        """The normalized, byte-level pieces of each word."""
        joined = " ".join(words)
        if OTHER_SPACE.search(joined):  # such a character inside a word would shift the words after it
            return [[p for p, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(w)) if p] for w in words]
        text = self.normalizer.normalize_str(joined)
        found, gaps = self.splitter.pre_tokenize_str(text), [i for i, c in enumerate(text) if c == " "]
        out: list[list[str]] = [[] for _ in words]
        for (piece, _), i in zip(found, np.searchsorted(gaps, [start for _, (start, _) in found]).tolist()):
            out[i].append(piece)
        return out

    def __call__(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in turn, and the number of ids of each word."""
        number = Numbering()
        parts: list[list[int]] = []  # of each word: numbers of distinct pieces, or -1 - id for a special token
        other = []
        for word in words:
            if word.isalpha():
                parts.append([number[word.lower().decode()]])
            elif PLAIN.fullmatch(word):
                parts.append([number[p] for p in PLAIN_PIECES.findall(word.lower().decode())])
            else:
                other.append(len(parts))
                parts.append([])
        texts = [words[i].decode() for i in other]
        special = [i for i, t in zip(other, texts) if self.special_pattern.search(t)]
        for i in special:
            text, at = words[i].decode(), 0
            for m in self.special_pattern.finditer(text):
                parts[i] += [number[p] for p in self.pieces([text[at : m.start()]])[0]] if m.start() > at else []
                parts[i].append(-1 - self.special[m[0]])
                at = m.end()
            parts[i] += [number[p] for p in self.pieces([text[at:]])[0]] if at < len(text) else []
        usual = sorted(set(other) - set(special))
        for i, found in zip(usual, self.pieces([words[i].decode() for i in usual]) if usual else []):
            parts[i] = [number[p] for p in found]
        counts = np.fromiter(map(len, parts), np.int64, len(parts))
        ids, lengths = self.merger.encode(list(number)) if number else (np.zeros(0, np.int64), np.zeros(0, np.int64))
        pool = np.concatenate([ids, np.arange(max(self.special.values(), default=-1) + 1)])
        starts, part = np.cumsum(lengths) - lengths, np.fromiter(chain.from_iterable(parts), np.int64, counts.sum())
        start, length = len(ids) - 1 - part, np.ones(len(part), np.int64)
        merged = part >= 0
        start[merged], length[merged] = starts[part[merged]], lengths[part[merged]]
        ends = np.concatenate([[0], np.cumsum(length)])[np.concatenate([[0], np.cumsum(counts)])]
        return pool[ranges(start, length)], np.diff(ends)


class Numbering(dict):
    """Numbers for words or pieces in order of first appearance."""

    def __missing__(self, word: bytes | str) -> int:
        self[word] = number = len(self)
        return number


class KnownWords:
    """Numbers of short words in a table of fixed size, so that whole texts are looked up at once.

    Each word has one slot there, which stays with the first word that takes it: common
    words come early. A word is told by its bytes and its length, so none is mistaken.
    """

    def __init__(self) -> None:
        self.low, self.high = np.zeros(SLOTS, np.uint64), np.zeros(SLOTS, np.uint64)
        self.numbers = np.zeros(SLOTS, np.int32)

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, ...]]:
        """The number of each word, whether it is known, and the keys by which :meth:`add` takes it."""
        padded = np.concatenate([data, np.zeros(16, np.uint8)])
        eight = np.ndarray(len(data) + 9, "<u8", padded, strides=(1,))  # the eight bytes from each place on
        lengths = ends - starts
        low = eight[starts] & FIRST_BYTES[np.minimum(lengths, 8)]
        high = eight[starts + np.minimum(lengths, 8)] & FIRST_BYTES[np.clip(lengths - 8, 0, 7)] | np.minimum(lengths, 16).astype(np.uint64) << np.uint64(56)
        slot = ((low ^ (high * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(7))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - SLOTS.bit_length() + 1)).astype(np.int64)
        known = (self.low[slot] == low) & (self.high[slot] == high)  # longer words are never added
        return self.numbers[slot].astype(np.int64), known, (slot, low, high, lengths)

    def add(self, keys: tuple[np.ndarray, ...], which: np.ndarray, numbers: np.ndarray) -> None:
        slot, low, high, lengths = (k[which] for k in keys)
        free = np.flatnonzero((lengths < 16) & (self.high[slot] == 0))
        free = free[np.unique(slot[free], return_index=True)[1]]
        self.low[slot[free]], self.high[slot[free]], self.numbers[slot[free]] = low[free], high[free], numbers[free]


class TextEncoder:
    """Ids of whole texts; every distinct word goes through ``encode_words`` once in a while."""

    def __init__(self, encode_words: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], known: int = KNOWN_WORDS) -> None:
        self.encode_words, self.known = encode_words, known
        self.forget()

    def forget(self) -> None:
        self.numbers, self.pool, self.short = Numbering(), np.zeros(0, np.uint32), KnownWords()
        self.starts = self.lengths = np.zeros(0, np.int64)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows in turn, and the offsets of the rows within them."""
        if len(self.numbers) > self.known:
            self.forget()
        old, raw = len(self.numbers), data.tobytes()
        starts, ends = word_spans(data, offsets)
        words, known, keys = self.short.find(data, starts, ends)
        rest = np.flatnonzero(~known)
        if len(rest):
            others = [raw[a:b] for a, b in zip(starts[rest].tolist(), ends[rest].tolist())]
            words[rest] = np.fromiter(map(self.numbers.__getitem__, others), np.int64, len(others))
            self.short.add(keys, rest, words[rest])
        if len(self.numbers) > old:
            new = list(self.numbers)[old:]
            ids, lengths = self.encode_words(new)
            self.starts = np.concatenate([self.starts, len(self.pool) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.pool = np.concatenate([self.pool, ids.astype(np.uint32)])
        lengths = self.lengths[words]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return self.pool[ranges(self.starts[words], lengths)], ends[np.searchsorted(starts, offsets)]


def encode_texts(docs: DataFrame, tokenizer_path: str, text: str = "text", decode: bool = True) -> DataFrame:
    """Add ``token_ids`` (packed little-endian unsigned 32-bit ids) and ``decoded`` to every row.

    Ids are those of the ``tokenizers`` library without added special tokens;
    the decoded text is the tokens' vocabulary entries joined by single spaces,
    as a vocabulary without a decoder defines it. ``decode=False`` leaves
    ``decoded`` out. A null text reads as empty and gives no ids. Other columns
    pass through; existing columns of these two names are replaced. The
    description at ``tokenizer_path`` is read once, where this function is called.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        description = file.read()
    new = ["token_ids", "decoded"] if decode else ["token_ids"]
    bound_batches(docs.sparkSession)
    docs = docs.drop("token_ids", "decoded")
    schema = T.StructType([*docs.schema.fields, *(T.StructField(c, T.BinaryType() if c == "token_ids" else T.StringType()) for c in new)])
    shared = docs.sparkSession.sparkContext.broadcast(description)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordEncoder(shared.value)
        encoder = TextEncoder(words)
        for batch in batches:
            for i, j, data, offsets in text_chunks(batch.column(batch.schema.get_field_index(text))):
                ids, ends = encoder(data, offsets)
                rows = [ids[a:b] for a, b in zip(ends[:-1], ends[1:])]
                columns = [*batch.slice(i, j - i).columns, pa.array([r.astype("<u4").tobytes() for r in rows], pa.binary())]
                if decode:
                    columns.append(pa.array([decode_ids(r, words.names) for r in rows], pa.binary()).cast(pa.string()))
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, *new])

    return docs.mapInArrow(run, schema)


def decode_ids(ids: np.ndarray, names: list[bytes]) -> bytes:
    """UTF-8 text of token ids: their vocabulary entries joined by single spaces."""
    return b" ".join(map(names.__getitem__, ids.tolist()))
