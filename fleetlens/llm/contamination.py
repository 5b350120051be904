"""Find benchmark passages in documents with spaced-seed hashing.

A seed mask looks at some of the words in a short stretch and ignores the others,
so a stretch keeps its hash when ignored words were replaced. Hashes of the
documents are joined with those of the benchmark. Around each hit the two texts
are laid side by side, and the best stretch with few replaced words is measured.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.filters import bit_filter, may_hold
from fleetlens.llm.words import BYTE_VALUES, Powers, Words, find_words, mix, text_chunks
from fleetlens.session import bound_batches, reliable_checkpoint

#: Eight of twelve words each; 1 marks a word that counts.
MASKS = ("111010010111", "110100110111", "111101010011")
SPAN = len(MASKS[0])
MIN_MATCHED = 12
MISMATCH_COST = 3
RUN_BYTES = 1 << 18  # of texts worked on at once
#: All ASCII characters but digits and letters stand between words here.
GAPS = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


def plain_words(column: pa.Array, powers: Powers) -> Iterator[tuple[int, int, Words]]:
    """Words without regard to case and punctuation, for runs of rows."""
    for i, j, data, offsets in text_chunks(pc.utf8_lower(column), RUN_BYTES):
        yield i, j, find_words(data, offsets, powers, gaps=GAPS)


def seed_hashes(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each mask: the first words of all stretches within a row, and their hashes."""
    n = len(words.hashes) - SPAN + 1
    if n <= 0:
        return
    rows = words.rows
    at = np.flatnonzero(rows[:n] == rows[SPAN - 1 :])
    for number, mask in enumerate(MASKS):
        total = np.full(n, number + 1, np.uint64)
        for place in (i for i, used in enumerate(mask) if used == "1"):
            total += words.hashes[place : place + n] * BYTE_VALUES[place]
        yield at, mix(total[at])


def best_stretch(equal: np.ndarray) -> tuple[int, int]:
    """Start and end of the run with the highest score: a match adds 1, another word costs MISMATCH_COST."""
    sums = np.concatenate([[0], np.cumsum(np.where(equal, 1, -MISMATCH_COST))])
    gains = sums - np.minimum.accumulate(sums)
    end = int(np.argmax(gains))
    return int(np.argmin(sums[: end + 1])), end


def find_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Passages of ``benchmark`` (item_id, text) in ``docs``: ``doc_id``, ``item_id``, ``matched``, ``length``, ``first_word``.

    One row per document and item, for the best stretch: ``matched`` of its
    ``length`` words are the same in both, from word ``first_word`` of the
    document. A stretch counts from 12 equal words, and one word in four may
    differ. Null texts, and items shorter than 12 words, match nothing. Rows with
    equal ids are reported as one document.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    items = benchmark.where("text is not null").select(F.xxhash64("item_id", "text").alias("item"), "item_id", "text").distinct()

    def item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            names = batch.column(0).to_numpy()
            for i, j, words in plain_words(batch.column(1), powers):
                for at, hashes in seed_hashes(words):
                    row = words.rows[at]
                    yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(names[i:j][row]), pa.array(at - words.first[row])], ["hash", "item", "item_at"])

    def item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            for i, j, words in plain_words(batch.column(1), powers):
                rows = [words.hashes[a:b].tobytes() for a, b in zip(words.first[:-1], words.first[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, j - i), pa.array(rows, pa.binary())], ["item", "item_words"])

    seeds = reliable_checkpoint(items.select("item", "text").mapInArrow(item_seeds, "hash long, item long, item_at long"))
    item_texts = reliable_checkpoint(items.select("item", "text").mapInArrow(item_words, "item long, item_words binary"))
    longest = (item_texts.agg(F.max(F.length("item_words"))).first()[0] or 0) // 8
    low = spark.sparkContext.broadcast(bit_filter(seeds, "hash"))
    high = spark.sparkContext.broadcast(bit_filter(seeds, F.shiftright("hash", 32)))

    def regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stretches of documents around possible hits, wide enough for the longest item."""
        powers = Powers()
        for batch in batches:
            for i, j, words in plain_words(batch.column(1), powers):
                found = []
                for at, hashes in seed_hashes(words):
                    hit = may_hold(low.value, hashes)
                    at, hashes = at[hit], hashes[hit]
                    hit = may_hold(high.value, hashes.view(np.int64) >> 32)
                    found.append((at[hit], hashes[hit]))
                at, hashes = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.uint64))
                if not len(at):
                    continue
                order = np.argsort(at, kind="stable")
                at, hashes = at[order], hashes[order].view(np.int64)
                row = words.rows[at]
                new = np.flatnonzero(np.concatenate([[True], (np.diff(at) > longest) | (np.diff(row) > 0)]))
                ids, out = batch.column(0).slice(i, j - i), []
                for a, b in zip(new, np.append(new[1:], len(at))):
                    first, end = words.first[row[a]], words.first[row[a] + 1]
                    start, stop = max(first, at[a] - longest), min(end, at[b - 1] + SPAN + longest)
                    hits = [{"hash": h, "at": p} for h, p in zip(hashes[a:b].tolist(), (at[a:b] - start).tolist())]
                    out.append((ids[int(row[a])].as_py(), int(start - first), words.hashes[start:stop].tobytes(), hits))
                kinds = (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.struct([("hash", pa.int64()), ("at", pa.int64())])))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], ["doc_id", "start", "doc_words", "hits"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, start, doc_words, item_id, words, shift in zip(*(c.to_pylist() for c in batch.columns)):
                a, b = np.frombuffer(doc_words, np.uint64), np.frombuffer(words, np.uint64)
                first, end = max(0, shift), min(len(a), shift + len(b))
                equal = a[first:end] == b[first - shift : end - shift]
                i, j = best_stretch(equal)
                rows.append((doc, item_id, int(equal[i:j].sum()), j - i, start + first + i))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 5)], ["doc_id", "item_id", "matched", "length", "first_word"])

    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    found = texts.mapInArrow(regions, "doc_id long, start long, doc_words binary, hits array<struct<hash: long, at: long>>")
    found = reliable_checkpoint(found.withColumn("region", F.xxhash64("doc_id", "start", "doc_words")))
    pairs = found.select("region", F.inline("hits")).join(seeds, "hash").select("region", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    named = item_texts.join(items.select("item", F.col("item_id").cast("long").alias("item_id")), "item")
    laid = pairs.join(named, "item").join(found.select("region", "doc_id", "start", "doc_words").distinct(), "region")
    measured = laid.select("doc_id", "start", "doc_words", "item_id", "item_words", "shift").mapInArrow(measure, "doc_id long, item_id long, matched long, length long, first_word long")
    best = F.max_by(F.struct("matched", "length", "first_word"), F.struct("matched", -F.col("length"), -F.col("first_word")))
    return measured.where(F.col("matched") >= MIN_MATCHED).groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")
