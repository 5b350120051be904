"""Language identification with hyperdimensional profiles.

Each letter has a fixed random vector of +1 and -1. A letter trigram is bound
into one vector by multiplying the vectors of its letters, each rotated by its
place; a text's vector is the sum over its trigrams, a language's prototype the
sum of its texts' unit vectors. A text takes the language whose prototype has
the highest cosine with its vector.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.words import text_chunks
from fleetlens.session import bound_batches

DIMENSIONS = 512
SYMBOLS = 1 << 12
KNOWN_TRIGRAMS = 40_000
#: Texts are profiled in runs of about so many bytes: each letter takes some fifty times its size while at work.
RUN_BYTES = 1 << 18
BOUND_AT_ONCE = 4096


class Profiler:
    """Vectors of texts; trigram vectors are bound once and kept for a while."""

    def __init__(self, dimensions: int = DIMENSIONS) -> None:
        self.letters = np.random.Generator(np.random.PCG64(11)).choice(np.array([-1, 1], np.int8), (SYMBOLS, dimensions))
        self.symbol = np.full(0x110000, -1, np.int16)
        self.forget()

    def forget(self) -> None:
        self.known, self.rows = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.vectors = np.zeros((1024, self.letters.shape[1]), np.int8)

    def symbols(self, codes: np.ndarray) -> np.ndarray:
        """Letters as numbers from 1, without regard to case; 0 for all else."""
        for code in np.unique(codes[self.symbol[codes] < 0]).tolist():
            letter = chr(code)
            self.symbol[code] = 1 + ord(letter.lower()[0]) % (SYMBOLS - 1) if unicodedata.category(letter)[0] == "L" else 0
        return self.symbol[codes]

    def bound(self, trigrams: np.ndarray) -> np.ndarray:
        """Row numbers in ``vectors`` of distinct trigrams."""
        new = np.setdiff1d(trigrams, self.known)
        if len(new):
            if len(self.known) > KNOWN_TRIGRAMS:
                self.forget()
                new = trigrams
            rows = np.arange(len(self.known), len(self.known) + len(new))
            while len(self.vectors) <= rows[-1]:
                self.vectors = np.concatenate([self.vectors, np.zeros_like(self.vectors)])
            for i in range(0, len(new), BOUND_AT_ONCE):
                part = new[i : i + BOUND_AT_ONCE]
                letters = [self.letters[part >> shift & (SYMBOLS - 1)] for shift in (24, 12, 0)]
                self.vectors[rows[i : i + BOUND_AT_ONCE]] = np.roll(letters[0], 2, 1) * np.roll(letters[1], 1, 1) * letters[2]
            known = np.concatenate([self.known, new])
            order = np.argsort(known)
            self.known, self.rows = known[order], np.concatenate([self.rows, rows])[order]
        return self.rows[np.searchsorted(self.known, trigrams)]

    def total(self, rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Sum of trigram vectors, each as often as its trigram occurs."""
        parts = (slice(i, i + BOUND_AT_ONCE) for i in range(0, len(rows), BOUND_AT_ONCE))
        return sum(counts[part] @ self.vectors[rows[part]].astype(np.float32) for part in parts)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unit vector of each row, and whether it has a letter; a row without letters has a zero vector."""
        starts = np.flatnonzero(np.diff(offsets[:-1] // RUN_BYTES, prepend=-1))
        runs = [self.profile(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]) for i, j in zip(starts, [*starts[1:], len(offsets) - 1])]
        vectors, lettered = map(np.concatenate, zip(*runs))
        return vectors, lettered

    def profile(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Vectors of a run of rows that are worked on together."""
        codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        ends = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
        symbols, rows = self.symbols(codes), np.repeat(np.arange(len(offsets) - 1), np.diff(ends))
        out = np.zeros((len(offsets) - 1, self.letters.shape[1]), np.float32)
        lettered = np.bincount(rows[symbols > 0], minlength=len(out)) > 0
        # One gap before and after each row, and a single gap between words.
        places = ends[:-1] + 2 * np.arange(len(out))
        line = np.zeros(len(codes) + 2 * len(out), np.int64)
        line[np.arange(len(codes)) + 2 * rows + 1] = symbols
        owner = np.repeat(np.arange(len(out)), np.diff(ends) + 2)
        keep = line > 0
        keep[1:] |= line[:-1] > 0
        keep[places] = True
        line, owner = line[keep], owner[keep]
        inside = (owner[2:] == owner[:-2]) & (line[1:-1] > 0)
        trigrams = ((line[:-2] << 24) | (line[1:-1] << 12) | line[2:])[inside]
        keys = np.sort(trigrams | (owner[2:][inside] % (1 << 27) << 36))
        if not len(keys):
            return out, lettered
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        counts = np.diff(np.append(first, len(keys))).astype(np.float32)
        row, trigrams = keys[first] >> 36, keys[first] & ((1 << 36) - 1)
        distinct, which = np.unique(trigrams, return_inverse=True)
        at = self.bound(distinct)[which]
        edges = np.searchsorted(row, np.arange(len(out) + 1))
        for i in np.flatnonzero(np.diff(edges)):
            part = slice(edges[i], edges[i + 1])
            vector = self.total(at[part], counts[part])
            out[i] = vector / max(np.linalg.norm(vector), 1e-6)
        return out, lettered


def learn_prototypes(labelled: DataFrame, text: str = "text", lang: str = "lang", max_documents: int = 20_000) -> dict[str, np.ndarray]:
    """Unit prototype vector of each language of ``labelled``.

    About ``max_documents`` rows are used, picked by a hash of the text; rows
    without text or language are left out. No usable row gives an empty dict.
    """
    usable = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"))
    share = min(1.0, max_documents / max(1, usable.count()))
    picked = usable.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profile, sums = Profiler(), {}
        for batch in batches:
            names = np.array(batch.column(1).to_pylist(), object)
            for i, j, data, offsets in text_chunks(batch.column(0)):
                vectors, _ = profile(data, offsets)
                for name in set(names[i:j]):
                    sums[name] = sums.get(name, 0) + vectors[names[i:j] == name].sum(0, dtype=np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))], ["lang", "vector"])

    bound_batches(labelled.sparkSession)
    parts = picked.mapInArrow(run, "lang string, vector array<double>").select("lang", F.posexplode("vector").alias("place", "value"))
    rows = parts.groupBy("lang", "place").agg(F.sum("value").alias("value")).collect()  # languages x dimensions
    found: dict[str, np.ndarray] = {}
    for row in rows:
        found.setdefault(row.lang, np.zeros(DIMENSIONS))[row.place] = row.value
    return {name: vector / max(np.linalg.norm(vector), 1e-6) for name, vector in sorted(found.items())}


def identify_language(docs: DataFrame, prototypes: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the cosine with the winning prototype (0 to 1).

    A null text, a text without a letter, or an empty set of prototypes gives
    ``und`` with score 0; ties go to the first language by name. Existing columns
    of these names are replaced.
    """
    bound_batches(docs.sparkSession)
    docs = docs.drop("lang_pred", "score")
    names = [*prototypes]
    table = np.array([prototypes[n] for n in names], np.float32).reshape(len(names), DIMENSIONS)

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        profile = Profiler()
        for column in columns:
            chosen, scores = [], []
            for i, j, data, offsets in text_chunks(column):
                vectors, lettered = profile(data, offsets)
                if names:
                    cosines = vectors @ table.T
                    best = cosines.argmax(1)
                    scores.append(np.where(lettered, cosines[np.arange(len(best)), best].clip(0, 1), 0.0))
                    chosen += [names[b] if known else "und" for b, known in zip(best, lettered)]
                else:
                    scores.append(np.zeros(j - i))
                    chosen += ["und"] * (j - i)
            score = np.concatenate([np.zeros(0), *scores]).astype(float)
            yield pa.StructArray.from_arrays([pa.array(chosen, pa.string()), pa.array(score)], ["lang_pred", "score"])

    # Only the text goes to Python, and once: a filter on the result must not have it profiled again.
    identify = F.arrow_udf(run, "lang_pred string, score double").asNondeterministic()
    return docs.withColumn("found", identify(F.col(text).cast("string"))).select(*docs.columns, "found.lang_pred", "found.score")


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of the documents that no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))
