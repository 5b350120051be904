"""Token ids of a corpus in wavelet matrices, one compressed file image per shard.

A wavelet matrix keeps one bit-plane per bit of the ids, the highest bit first;
after each plane the values are parted by that bit, zeros first, each half in
its old order. With counts of the ones before every block of 512 bits, a token
is read, counted in a span, or located in a number of steps that depends on the
width of the ids only.
"""

from __future__ import annotations

import json
import os
import string
import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from fleetlens.llm.bpe import TextEncoder
from fleetlens.llm.words import LOWER, ranges, text_chunks

MAGIC = b"FLWM0001"
BLOCK_WORDS = 8
SHARD_TOKENS = 1 << 20
SHARDS = "task int, task_start long, n_tokens long, image binary"
#: A worker process remembers the ids of about so many words.
KNOWN_WORDS = 1_000_000
#: Marks that may follow a word directly; an apostrophe can be a part of one.
MARKS = string.punctuation.replace("'", "")
IS_MARK, IS_LETTER = np.zeros(256, bool), np.zeros(256, bool)
IS_MARK[list(MARKS.encode())] = IS_LETTER[list(string.ascii_letters.encode())] = True


class WaveletMatrix:
    """Sequence of unsigned integers as bit-planes with rank and select."""

    def __init__(self, length: int, planes: np.ndarray, ones: np.ndarray) -> None:
        self.length, self.planes, self.ones = length, planes, ones
        self.bits = len(planes)
        self.zeros = length - ones[:, -1].astype(np.int64)

    @classmethod
    def build(cls, values: np.ndarray, bits: int) -> WaveletMatrix:
        n = len(values)
        words = (n // (64 * BLOCK_WORDS) + 1) * BLOCK_WORDS
        planes = np.zeros((bits, words), np.uint64)
        for level in range(bits):
            bit = (values & values.dtype.type(1 << (bits - 1 - level))) != 0
            planes[level].view(np.uint8)[: (n + 7) // 8] = np.packbits(bit, bitorder="little")
            values = np.concatenate([values.take(np.flatnonzero(~bit)), values.take(np.flatnonzero(bit))])
        counts = np.bitwise_count(planes).reshape(bits, -1, BLOCK_WORDS).sum(2, dtype=np.uint64)
        return cls(n, planes, np.concatenate([np.zeros((bits, 1), np.uint64), np.cumsum(counts, 1, np.uint64)], 1))

    def rank(self, level: int, at: np.ndarray) -> np.ndarray:
        """Ones of a plane before each position."""
        word = at >> 6
        block = word // BLOCK_WORDS
        total = self.ones[level, block].astype(np.int64)
        for i in range(BLOCK_WORDS - 1):
            other = block * BLOCK_WORDS + i
            total += np.where(other < word, np.bitwise_count(self.planes[level, other]), 0)
        rest = self.planes[level, word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
        return total + np.bitwise_count(rest)

    def select(self, level: int, bit: int, nth: np.ndarray) -> np.ndarray:
        """Position of the nth one (or zero) of a plane, counted from 0."""
        blocks = np.arange(self.ones.shape[1]) * (64 * BLOCK_WORDS)
        before = self.ones[level].astype(np.int64) if bit else blocks - self.ones[level].astype(np.int64)
        block = np.searchsorted(before, nth, "right") - 1
        flat = self.planes[level].reshape(-1, BLOCK_WORDS)[block].view(np.uint8).reshape(len(nth), -1)
        bits = np.unpackbits(flat, axis=1, bitorder="little") == bit
        return blocks[block] + np.argmax(np.cumsum(bits, 1) == (nth - before[block] + 1)[:, None], 1)

    def access(self, at: np.ndarray) -> np.ndarray:
        """The values at some positions."""
        at, value = np.asarray(at, np.int64), np.zeros(len(at), np.int64)
        for level in range(self.bits):
            bit = (self.planes[level, at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64)
            ones = self.rank(level, at)
            at = np.where(bit == 1, self.zeros[level] + ones, at - ones)
            value = value * 2 + bit
        return value

    def span(self, value: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of a value between two positions stand below the last plane."""
        if value >> self.bits:
            return 0, 0
        edge = np.array([start, end], np.int64)
        for level in range(self.bits):
            ones = self.rank(level, edge)
            edge = self.zeros[level] + ones if value >> (self.bits - 1 - level) & 1 else edge - ones
        return int(edge[0]), int(edge[1])

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """How often a value occurs from ``start`` up to ``end``."""
        a, b = self.span(value, start, self.length if end is None else end)
        return b - a

    def locate(self, value: int) -> np.ndarray:
        """All positions of a value, ascending."""
        at = np.arange(*self.span(value, 0, self.length))
        for level in range(self.bits - 1, -1, -1) if len(at) else ():
            bit = value >> (self.bits - 1 - level) & 1
            at = self.select(level, bit, at - self.zeros[level] * bit)
        return at

    def values(self) -> np.ndarray:
        """The whole sequence, read from the last plane upwards."""
        kind = np.uint16 if self.bits <= 16 else np.uint32
        out = np.zeros(self.length, kind)
        for level in range(self.bits - 1, -1, -1):
            bit = np.unpackbits(self.planes[level].view(np.uint8), count=self.length, bitorder="little").view(bool)
            parted, out = out, np.empty(self.length, kind)
            out[np.flatnonzero(~bit)] = parted[: self.zeros[level]]
            out[np.flatnonzero(bit)] = parted[self.zeros[level] :] | kind(1 << (self.bits - 1 - level))
        return out


def word_ends(description: str) -> np.ndarray:
    """For each token id, whether the vocabulary marks it as the end of a run of letters or of punctuation."""
    suffix = json.loads(description)["model"].get("end_of_word_suffix")
    names = Tokenizer.from_str(description).get_vocab()
    ends = np.zeros(max(names.values(), default=0) + 1, bool)
    ends[[number for name, number in names.items() if suffix and name.endswith(suffix)]] = True
    return ends


class LibraryWords:
    """Ids of words as the tokenizers library gives them.

    A call of the library costs more than a short word does. So words of letters alone
    are encoded many at a time, if the vocabulary marks the tokens that end such a run.
    """

    together = 100

    def __init__(self, description: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks share the cores already
        self.library, self.ends = Tokenizer.from_str(description), word_ends(description)
        self.special = [t["content"].lower().encode() for t in json.loads(description).get("added_tokens", [])]
        # Whether capitals, and a space between a letter and a mark after it, leave the ids as they are.
        self.folds = self.same(string.ascii_uppercase, string.ascii_lowercase)
        self.parts = all(self.same(f"a{mark}b", f"a {mark}b") for mark in MARKS)
        # Words of small letters that the library leaves whole need no more than its merges.
        self.plain = Tokenizer.from_str(description)
        self.whole = self.unchanged(string.ascii_lowercase)
        if self.whole:
            self.plain.normalizer, self.plain.pre_tokenizer = None, pre_tokenizers.WhitespaceSplit()

    def same(self, a: str, b: str) -> bool:
        return self.library.encode(a, add_special_tokens=False).ids == self.library.encode(b, add_special_tokens=False).ids

    def unchanged(self, word: str) -> bool:
        """Whether the steps before the merges leave a word as it is."""
        normalizer, splitter = self.library.normalizer, self.library.pre_tokenizer
        text = normalizer.normalize_str(word) if normalizer else word
        return text == word and splitter is not None and [piece for piece, _ in splitter.pre_tokenize_str(text)] == [word]

    def simplify(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same rows with fewer distinct words and the same ids: small letters, and marks apart from letters.

        A capital before a character outside ASCII stays, as the two may be one accented letter.
        Rows among which a special token may stand are left alone.
        """
        small = LOWER[data]
        text = small.tobytes()
        if any(token in text for token in self.special):
            return data, offsets
        if self.folds:
            accented = np.flatnonzero(data[1:] >= 128)
            small[accented] = data[accented]
            data = small
        if self.parts:
            at = np.flatnonzero(IS_MARK[data[1:]] & IS_LETTER[data[:-1]]) + 1
            data, offsets = np.insert(data, at, 32), offsets + np.searchsorted(at, offsets)
        return data, offsets

    def encode(self, texts: list[str], library: Tokenizer) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in turn, and the end of each text in them."""
        found = [e.ids for e in library.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.int64), np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))

    def __call__(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in turn, and the number of ids of each word."""
        starts, lengths = np.zeros(len(words), np.int64), np.full(len(words), -1)
        texts = b" ".join(words).decode().split(" ")
        together = np.fromiter(map(str.isalpha, texts), bool, len(words)) & self.ends.any()
        small = together & self.whole & np.fromiter((w.isalpha() and w.islower() for w in words), bool, len(words))
        found = []
        for library, members in ((self.plain, np.flatnonzero(small)), (self.library, np.flatnonzero(together & ~small))):
            groups = [members[i : i + self.together] for i in range(0, len(members), self.together)]
            ids, ends = self.encode([" ".join([texts[i] for i in group.tolist()]) for group in groups], library)
            before = sum(map(len, found))
            found.append(ids)
            for group, low, high in zip(groups, [0, *ends], ends):
                cuts = np.flatnonzero(self.ends[ids[low:high]]) + 1
                if len(cuts) == len(group) and cuts[-1] == high - low:
                    starts[group] = before + low + np.append(0, cuts[:-1])
                    lengths[group] = np.diff(cuts, prepend=0)
        rest = np.flatnonzero(lengths < 0)
        others, ends = self.encode([texts[i] for i in rest.tolist()], self.library)
        lengths[rest] = np.diff(ends, prepend=0)
        starts[rest] = sum(map(len, found)) + ends - lengths[rest]
        return np.concatenate([*found, others])[ranges(starts, lengths)], lengths


def word_encoder(kept: dict) -> tuple[LibraryWords, TextEncoder]:
    """The encoder that ``kept`` holds, made from its description at first use.

    ``kept`` is a broadcast value. Each worker process has one copy of it for all its
    tasks, so words known from one task are known in the next.
    """
    if "encoder" not in kept:
        words = LibraryWords(kept["description"])
        kept["encoder"] = words, TextEncoder(words, KNOWN_WORDS)
    return kept["encoder"]


def pack_shard(ids: np.ndarray, lengths: np.ndarray, doc_ids: np.ndarray, known: np.ndarray, bits: int) -> bytes:
    """File image of a shard: header, document table, rank counts and bit-planes, compressed."""
    matrix = WaveletMatrix.build(ids, bits)
    body = b"".join(x.tobytes() for x in (doc_ids.astype("<i8"), known.astype("u1"), lengths.astype("<i8"), matrix.ones.astype("<u8"), matrix.planes.astype("<u8")))
    return MAGIC + struct.pack("<qqqq", len(ids), len(lengths), bits, len(body)) + pa.compress(body, "zstd", asbytes=True)


def open_shard(image: bytes) -> tuple[WaveletMatrix, np.ndarray, np.ndarray, np.ndarray]:
    """The matrix of a file image, with ids, their null flags (False: null) and lengths of its documents."""
    if image[:8] != MAGIC:
        raise ValueError("not a token shard")
    n, docs, bits, size = struct.unpack("<qqqq", image[8:40])
    body, at, parts = memoryview(pa.decompress(image[40:], size, "zstd", asbytes=True)), 0, []
    blocks = n // (64 * BLOCK_WORDS) + 1
    for kind, count in (("<i8", docs), ("u1", docs), ("<i8", docs), ("<u8", bits * (blocks + 1)), ("<u8", bits * blocks * BLOCK_WORDS)):
        parts.append(np.frombuffer(body, kind, count, at))
        at += parts[-1].nbytes
    doc_ids, known, lengths, ones, planes = parts
    return WaveletMatrix(n, planes.reshape(bits, -1), ones.reshape(bits, -1)), doc_ids, known.astype(bool), lengths


def write_shards(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, doc_id: str = "doc_id", text: str = "text", shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode every text, append ``end_id``, and store the ids in ascending order of ``doc_id``.

    A null or empty text has the end id alone. Rows with a null id come first;
    repeated ids stand side by side in any order. Shards end with a document and
    hold about ``shard_tokens`` tokens. Each file image is one row of a Parquet
    table in ``folder``, which must not exist: Spark's writer keeps the output of
    one attempt of each task, on any file system.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        description = file.read()
    shared = docs.sparkSession.sparkContext.broadcast({"description": description})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, encoder = word_encoder(shared.value)
        bits = max(int(end_id), len(words.ends) - 1).bit_length()
        task, start = TaskContext.get().partitionId(), 0
        kept: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []

        def shard() -> pa.RecordBatch:
            ids, lengths, doc_ids, known = map(np.concatenate, zip(*kept))
            kept.clear()
            row = [pa.array([v], t) for v, t in ((task, pa.int32()), (start, pa.int64()), (len(ids), pa.int64()), (pack_shard(ids, lengths, doc_ids, known, bits), pa.binary()))]
            return pa.RecordBatch.from_arrays(row, ["task", "task_start", "n_tokens", "image"])

        for batch in batches:
            known = ~np.asarray(batch.column(0).is_null())
            doc_ids = np.asarray(batch.column(0).fill_null(0), np.int64)
            for i, j, data, offsets in text_chunks(batch.column(1)):
                ids, ends = encoder(*words.simplify(data, offsets))
                lengths = np.diff(ends) + 1
                out = np.full(lengths.sum(), end_id, np.uint16 if bits <= 16 else np.uint32)
                out[ranges(np.cumsum(lengths) - lengths, lengths - 1)] = ids
                kept.append((out, lengths, doc_ids[i:j], known[i:j]))
                if sum(len(k[0]) for k in kept) >= shard_tokens:
                    packed = shard()
                    start += packed.column(2)[0].as_py()
                    yield packed
        if kept:
            yield shard()

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, SHARDS).write.option("compression", "none").parquet(folder)


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start`` (ids of all documents before it) and
    ``token_ids``, packed as little-endian unsigned 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for task, task_start, image in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                matrix, doc_ids, known, lengths = open_shard(image.as_py())
                ids, ends = matrix.values().astype("<u4"), np.cumsum(lengths)
                for i in range(0, len(lengths), 1000):
                    part = slice(i, i + 1000)
                    first = ends[i] - lengths[i]
                    offsets = np.append(0, 4 * (ends[part] - first)).astype(np.int32)
                    rows = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(ids[first : ends[part][-1]])])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), task, np.int32)), pa.array(doc_ids[part], mask=~known[part]), pa.array(task_start + ends[part] - lengths[part]), rows],
                        ["task", "doc_id", "start", "token_ids"],
                    )

    shards = spark.read.schema(SHARDS).parquet(folder)
    tasks = shards.groupBy("task").agg(F.sum("n_tokens").alias("n_tokens"))  # a row for each task that wrote
    before = F.sum("n_tokens").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    offsets = tasks.select("task", F.coalesce(before, F.lit(0)).alias("tokens_before"))
    found = shards.select("task", "task_start", "image").mapInArrow(run, "task int, doc_id long, start long, token_ids binary")
    return found.join(F.broadcast(offsets), "task").select("doc_id", (F.col("start") + F.col("tokens_before")).alias("start"), "token_ids")
