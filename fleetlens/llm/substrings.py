"""Remove passages that an earlier document already holds, found by level-wise doubling.

A passage of ``2 * n`` words repeats only if the windows of ``n`` words inside it
do. The first level therefore looks at windows of half the length, and of these
only at the one with the smallest hash among all that a full window contains:
equal passages pick equal windows. Windows found in one document alone end
there; around the others, full windows are compared. Removing words needs no
further level: any longer repeat consists of repeated full windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.filters import bit_filter, may_hold
from fleetlens.llm.words import Powers, Words, find_words, text_chunks, window_hashes
from fleetlens.session import reliable_checkpoint

HIGHEST = np.uint64(2**64 - 1)


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every ``width`` neighbouring values, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def chosen_windows(words: Words, width: int, powers: Powers) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of the half windows that stand for the full windows of ``width`` words."""
    half, n = width // 2, len(words.hashes)
    if n < width:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at, found = window_hashes(words, half, powers)
    hashes = np.full(n - half + 1, HIGHEST)
    hashes[at] = found
    inside = width - half + 1
    least = sliding(hashes, inside, np.minimum)
    rows = words.rows
    least[rows[: n - width + 1] != rows[width - 1 :]] = 0
    padded = np.concatenate([np.zeros(inside - 1, np.uint64), least, np.zeros(inside - 1, np.uint64)])
    at = np.flatnonzero(sliding(padded, inside, np.maximum) == hashes)
    return at, hashes[at]


def covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a window that begins at one of ``starts``."""
    steps = np.zeros(n + width + 1, np.int32)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + width, -1)
    return np.cumsum(steps)[:n] > 0


def remove_repeats(docs: DataFrame, width: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the words left, joined by single spaces).

    A word goes if it lies in a window of ``width`` words that also begins in a
    document with a smaller id; windows are judged on the input. A null text has
    no words. Ids must be whole numbers; a null id is larger than all others, and
    rows with equal ids do not remove each other's words.
    """
    if width < 2:
        raise ValueError("a window needs two words at least")
    last = F.lit(2**63 - 1)
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), last).alias("id"), F.col(text).cast("string").alias("text"))
    rows = rows.withColumn("key", F.xxhash64("id", "text"))  # rows with equal ids can have different texts

    def half_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            ids, keys = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            for i, j, data, offsets in text_chunks(batch.column(1)):
                words = find_words(data, offsets, powers)
                at, hashes = chosen_windows(words, width, powers)
                row = words.rows[at]
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(ids[i:j][row]), pa.array(keys[i:j][row]), pa.array((at - words.first[row]).astype(np.int32))], ["hash", "id", "key", "at"])

    def full_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            ids, keys = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            places = batch.column(3)
            for i, j, data, offsets in text_chunks(batch.column(1)):
                words = find_words(data, offsets, powers)
                at, hashes = window_hashes(words, width, powers)
                part = places.slice(i, j - i)
                half = part.flatten().to_numpy() + np.repeat(words.first[:-1], part.value_lengths().to_numpy())
                near = covered(np.maximum(half - (width - width // 2), 0), width - width // 2 + 1, len(words.hashes))[at]
                at, hashes = at[near], hashes[near]
                row = words.rows[at]
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(ids[i:j][row]), pa.array(keys[i:j][row]), pa.array((at - words.first[row]).astype(np.int32))], ["hash", "id", "key", "at"])

    def later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of rows ordered by hash and id: those whose hash began with a smaller id."""
        before = (None, None)
        for batch in batches:
            hashes, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            if not len(hashes):
                continue
            new = np.concatenate([[hashes[0] != before[0]], hashes[1:] != hashes[:-1]])
            group = np.cumsum(new)
            least = np.concatenate([[before[1] if before[1] is not None else 0], ids[new]])[group]
            before = (hashes[-1], least[-1])
            yield batch.select([2, 3]).filter(pa.array(ids > least))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 200):
                part = batch.slice(i, 200)
                counts, removed, kept = [], [], []
                for text_, starts in zip(part.column(1), part.column(3)):
                    words = (text_.as_py() or "").encode().split()
                    gone = np.zeros(len(words), bool)
                    if starts.is_valid:
                        gone = covered(starts.values.to_numpy(), width, len(words))
                        words = [w for w, g in zip(words, gone.tolist()) if not g]
                    counts.append(len(gone))
                    removed.append(int(gone.sum()))
                    kept.append(b" ".join(words))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], ["id", "n_words", "n_removed", "kept"])

    windows = "hash long, id long, key long, at int"
    halves = rows.mapInArrow(half_windows, windows)
    repeated = halves.groupBy("hash").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    places = reliable_checkpoint(halves.join(repeated, "hash", "left_semi").groupBy("key").agg(F.collect_list("at").alias("places")))
    full = with_places(rows, places).where("places is not null").mapInArrow(full_windows, windows)
    ordered = full.repartition(F.col("hash")).sortWithinPartitions("hash", "id")
    starts = reliable_checkpoint(ordered.mapInArrow(later, "key long, at int").groupBy("key").agg(F.collect_list("at").alias("places")))
    result = "id long, n_words long, n_removed long, kept string"
    touched = with_places(rows, starts).mapInArrow(keep, result)
    rest = with_places(rows, starts, False).mapInArrow(keep, result)
    return touched.union(rest).select(F.nullif("id", last).alias(doc_id), "n_words", "n_removed", "kept")


def with_places(rows: DataFrame, places: DataFrame, matching: bool = True) -> DataFrame:
    """Rows with the ``places`` of their key; or, if not ``matching``, the rows that surely have none."""
    bits = rows.sparkSession.sparkContext.broadcast(bit_filter(places, "key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_hold(bits.value, batch.column(2).to_numpy()) == matching))

    passed = rows.mapInArrow(run, rows.schema)
    if matching:
        return passed.join(places, "key", "left").select("id", "text", "key", "places")
    return passed.withColumn("places", F.lit(None).cast("array<int>"))
