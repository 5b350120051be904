"""Find exact copies with counting quotient filters.

Every task counts the fingerprints of its texts in small filters, one for each
section of the fingerprint range. The filters of a section merge without loss, since
each holds its fingerprints in sorted order. Only texts whose fingerprint was
counted more than once can have a copy; those are compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.filters import bit_filter, may_hold
from fleetlens.session import stored

#: Each section of the fingerprint range has about so many fingerprints.
SECTION_SIZE = 1 << 20
#: Groups with more than one of so many rows are joined by broadcast; there are fewer than this.
SHARES = 1000


@dataclass
class CountingQuotientFilter:
    """How often each 64-bit fingerprint occurred.

    The upper bits of a fingerprint, its quotient, are not stored: a bit for each
    quotient tells whether it has a run of slots. The runs follow one another by
    quotient, and a second bit ends each. A slot holds the lower bits, the
    remainder, in whole bytes; runs are sorted by them. If a fingerprint occurred
    more than once, a slot flagged by a third bit follows, with the count.
    """

    quotient_bits: int
    shared: int  # upper bits that all fingerprints have in common, and how many they are
    shared_bits: int
    occupied: np.ndarray
    run_ends: np.ndarray
    counters: np.ndarray
    slots: np.ndarray  # one row of bytes for each slot, lowest byte first

    @classmethod
    def build(cls, fingerprints: np.ndarray, counts: np.ndarray, shared: int = 0, shared_bits: int = 0) -> CountingQuotientFilter:
        """The filter of sorted different fingerprints and their counts."""
        bits = min(max(len(fingerprints).bit_length(), 1), 64 - shared_bits)
        low = 64 - shared_bits - bits
        mask = np.uint64((1 << low) - 1)
        quotients = (fingerprints >> np.uint64(low)) & np.uint64((1 << bits) - 1) if low < 64 else np.zeros(len(fingerprints), np.uint64)
        occupied = np.zeros(1 << bits, bool)
        occupied[quotients.astype(np.int64)] = True
        many = counts > 1
        at = np.arange(len(fingerprints)) + np.cumsum(many) - many
        slots = np.zeros(len(fingerprints) + int(many.sum()), np.uint64)
        counters = np.zeros(len(slots), bool)
        slots[at] = fingerprints & mask
        slots[at[many] + 1] = counts[many]
        counters[at[many] + 1] = True
        last = np.append(quotients[1:] != quotients[:-1], True)[: len(quotients)]
        run_ends = np.zeros(len(slots), bool)
        run_ends[(at + many)[last]] = True
        width = max(int(slots.max(initial=0)).bit_length() + 7, 8) // 8
        return cls(bits, shared, shared_bits, occupied, run_ends, counters, slots.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width])

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """All fingerprints in ascending order, and their counts."""
        slots = np.zeros((len(self.slots), 8), np.uint8)
        slots[:, : self.slots.shape[1]] = self.slots
        slots = slots.view("<u8").ravel()
        runs = np.cumsum(self.run_ends) - self.run_ends
        quotients = np.flatnonzero(self.occupied).astype(np.uint64)[runs]
        low = 64 - self.shared_bits - self.quotient_bits
        upper = quotients | np.uint64(self.shared << self.quotient_bits)
        keys = np.flatnonzero(~self.counters)
        counts = np.ones(len(keys), np.int64)
        counted = np.append(self.counters, False)[keys + 1]
        counts[counted] = slots[keys[counted] + 1]
        return (upper[keys] << np.uint64(low)) | slots[keys], counts

    def to_bytes(self) -> bytes:
        head = np.array([self.quotient_bits, self.shared, self.shared_bits, len(self.slots), self.slots.shape[1]], "<i8")
        bits = [np.packbits(b) for b in (self.occupied, self.run_ends, self.counters)]
        return b"".join(a.tobytes() for a in (head, *bits, self.slots))

    @classmethod
    def from_bytes(cls, data: bytes) -> CountingQuotientFilter:
        bits, shared, shared_bits, n, width = np.frombuffer(data, "<i8", 5).tolist()
        at, flags = 40, []
        for size in (1 << bits, n, n):
            flags.append(np.unpackbits(np.frombuffer(data, np.uint8, (size + 7) // 8, at), count=size).astype(bool))
            at += (size + 7) // 8
        return cls(bits, shared, shared_bits, *flags, np.frombuffer(data, np.uint8, n * width, at).reshape(n, width))

    @classmethod
    def merge(cls, filters: list[CountingQuotientFilter]) -> CountingQuotientFilter:
        """One filter with the counts of several over the same section; nothing is lost."""
        parts = [f.items() for f in filters]
        fingerprints = np.concatenate([p[0] for p in parts])
        order = np.argsort(fingerprints, kind="stable")
        fingerprints, counts = fingerprints[order], np.concatenate([p[1] for p in parts])[order]
        new = np.flatnonzero(np.append(True, fingerprints[1:] != fingerprints[:-1])[: len(fingerprints)])
        return cls.build(fingerprints[new], np.add.reduceat(counts, new) if len(new) else counts, filters[0].shared, filters[0].shared_bits)


def repeated_fingerprints(fingerprints: DataFrame, n: int) -> DataFrame:
    """Those of about ``n`` fingerprints (one column of 64-bit numbers) that occur more than once."""
    section_bits = max(n // SECTION_SIZE, 1).bit_length()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The filters of a task's rows, given out whenever they hold as much as a section may."""
        waiting, rows = [], 0

        def filters() -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(waiting), return_counts=True)
            sections = (values >> np.uint64(64 - section_bits)).astype(np.int64)
            starts = np.flatnonzero(np.append(True, sections[1:] != sections[:-1]))
            found = [
                CountingQuotientFilter.build(values[i:j], counts[i:j], int(sections[i]), section_bits).to_bytes()
                for i, j in zip(starts, [*starts[1:], len(values)])
            ]
            return pa.RecordBatch.from_arrays([pa.array(sections[starts]), pa.array(found, pa.binary())], ["section", "filter"])

        for batch in batches:
            waiting.append(batch.column(0).to_numpy().view(np.uint64))
            rows += batch.num_rows
            if rows >= SECTION_SIZE:
                yield filters()
                waiting, rows = [], 0
        if rows:
            yield filters()

    def merged(group: pd.DataFrame) -> pd.DataFrame:
        whole = CountingQuotientFilter.merge([CountingQuotientFilter.from_bytes(f) for f in group["filter"]])
        values, counts = whole.items()
        return pd.DataFrame({"fingerprint": values[counts > 1].view(np.int64)})

    return fingerprints.mapInArrow(count, "section long, filter binary").groupBy("section").applyInPandas(merged, "fingerprint long")


def single_spaced(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; a null as empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def group_exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they differ in white space only; null counts as empty. The
    row with the smallest id of each group of equal texts stays; null is the largest
    id. Of several rows with that same id, one stays.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), single_spaced(F.col(text).cast("string")).alias("text"))
    marks = stored(rows.select("doc_id", F.xxhash64("text").alias("fingerprint"), F.sha2("text", 256).alias("text_sha256")), "text-marks")
    n = marks.count()
    bits = docs.sparkSession.sparkContext.broadcast(bit_filter(repeated_fingerprints(marks.select("fingerprint"), n), "fingerprint"))

    @F.pandas_udf("boolean")
    def may_repeat(fingerprint: pd.Series) -> pd.Series:
        return pd.Series(may_hold(bits.value, fingerprint.to_numpy()))

    # Grouping by the text itself compares all its bytes, and each task sends a text on only once.
    suspects = rows.withColumn("fingerprint", F.xxhash64("text")).where(may_repeat("fingerprint"))
    copies = suspects.groupBy("text").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    groups = stored(copies.select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"), "copy-groups")

    # Rows equal in id and text travel as one row with their number.
    members = marks.groupBy("doc_id", "text_sha256").agg(F.count(F.lit(1)).alias("rows"))
    large = F.broadcast(groups.where(F.col("group_size") > n / SHARES))
    in_large = members.join(large, "text_sha256")
    others = members.join(large, "text_sha256", "left_anti").join(groups.where(F.col("group_size") <= n / SHARES), "text_sha256", "left")
    each = in_large.unionByName(others).withColumn("place", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))))
    alone = F.col("group_size").isNull()
    return each.select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("place") == 1))).alias("kept"),
        "text_sha256",
    )
