"""Quality rules learned from labelled documents, as an ordered list of conditions.

Sequential covering: a rule is a conjunction of thresholds on text statistics. It
is grown on one part of the labelled documents, one threshold at a time, until it
holds for bad documents alone, then cut back on the other part. The documents it
covers are set aside and the next rule is grown, until a rule is not precise
enough. The list becomes one Spark expression that reads like the rules.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.words import SPACE, Powers, find_words, mix, text_chunks, window_hashes

WINDOW = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_digits", "n_marks"]
#: Statistics that rules may test, as SQL over the counts.
FEATURES = {
    "mean_word_length": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "repeated_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
    "capitals": "n_capitals / word_chars",
    "digits": "n_digits / word_chars",
    "marks_per_word": "n_marks / n_words",
    "words_per_line": "n_words / n_lines",
    "words": "n_words",
}


def table(characters: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(characters)] = True
    return out


SYMBOLS = table(b"#*$%&|<>")
CAPITALS, DIGITS = table(bytes(range(65, 91))), table(b"0123456789")
MARKS = table(b"!?.,;:\"'()-")


def repeats(keys: np.ndarray) -> np.ndarray:
    """Which of the keys occur more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    return np.isin(keys, twice) if len(twice) else np.zeros(len(keys), bool)


def count_text(data: np.ndarray, offsets: np.ndarray, powers: Powers) -> list[np.ndarray]:
    """The counts named in COUNTS for each row."""
    words, n = find_words(data, offsets, powers), len(offsets) - 1

    def total(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[edges])

    salt = mix(np.arange(1, n + 1, dtype=np.uint64))
    at, hashes = window_hashes(words, WINDOW, powers)
    again = at[repeats(hashes ^ salt[words.rows[at]])]
    steps = np.zeros(len(words.hashes) + WINDOW + 1, np.int32)
    np.add.at(steps, again, 1)
    np.add.at(steps, again + WINDOW, -1)
    in_repeat = np.cumsum(steps)[: len(words.hashes)] > 0

    starts = np.union1d(offsets[:-1], np.flatnonzero(data == 10) + 1)
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))
    row = np.searchsorted(offsets, starts, "right") - 1
    ends = ends - (data[ends - 1] == 10)
    full = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends, row = starts[full], ends[full], row[full]
    lines = words.span_hashes(starts, ends, powers) ^ salt[row]
    new = np.zeros(len(lines), bool)
    new[np.unique(lines, return_index=True)[1]] = True
    in_word = ((data & 0xC0) != 0x80) & ~SPACE[data]
    flags = [in_word, SYMBOLS[data]]
    more = [CAPITALS[data], DIGITS[data], MARKS[data]]
    return [
        words.counts,
        *(total(f, offsets) for f in flags),
        np.bincount(row[~new], minlength=n),
        total(in_repeat, words.first),
        np.bincount(row, minlength=n),
        *(total(f, offsets) for f in more),
    ]


def text_counts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and the counts of each text; a null text counts as empty.

    ``word_chars`` are the code points in words, ``n_dup_lines`` the lines with a
    word that equal an earlier line, ``n_repeat_words`` the words in windows of
    eight words that occur twice or more in the text.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            for i, j, data, offsets in text_chunks(batch.column(1)):
                counts = [pa.array(c.astype(np.int64)) for c in count_text(data, offsets, powers)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, j - i), *counts], ["doc_id", *COUNTS])

    return docs.mapInArrow(run, ", ".join(f"{c} long" for c in ["doc_id", *COUNTS]))


def features() -> list[Column]:
    """The statistics as columns over the counts; a division by zero gives 0."""
    out = []
    for name, formula in FEATURES.items():
        top, _, bottom = formula.partition(" / ")
        value = F.try_divide(F.col(top).cast("double"), F.col(bottom).cast("double")) if bottom else F.col(top).cast("double")
        out.append(F.coalesce(value, F.lit(0.0)).alias(name))
    return out


@dataclass(frozen=True)
class Test:
    """A threshold on one statistic."""

    feature: str
    above: bool
    limit: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return values[self.feature] > self.limit if self.above else values[self.feature] <= self.limit

    def column(self) -> Column:
        return F.col(self.feature) > self.limit if self.above else F.col(self.feature) <= self.limit

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.limit:.6g}"


def covers(rule: list[Test], values: dict[str, np.ndarray]) -> np.ndarray:
    out = np.ones(len(next(iter(values.values()))), bool)
    for test in rule:
        out &= test.holds(values)
    return out


def grow(values: dict[str, np.ndarray], bad: np.ndarray, steps: int) -> list[Test]:
    """Add the threshold with the most information gain until only bad rows are left."""
    rule: list[Test] = []
    inside = np.ones(len(bad), bool)
    while bad[inside].any() and not bad[inside].all():
        p, n = bad[inside].sum(), (~bad[inside]).sum()
        best, best_gain = None, 1e-9
        for name, column in values.items():
            limits = np.unique(np.quantile(column[inside], np.linspace(0, 1, steps + 1)[:-1], method="lower"))
            ranked = np.searchsorted(limits, column[inside], "left")  # at most limits[i] where the rank is at most i
            low_bad = np.cumsum(np.bincount(ranked[bad[inside]], minlength=len(limits) + 1))[: len(limits)]
            low_good = np.cumsum(np.bincount(ranked[~bad[inside]], minlength=len(limits) + 1))[: len(limits)]
            for above, b, g in ((False, low_bad, low_good), (True, p - low_bad, n - low_good)):
                gain = b * (np.log2(np.maximum(b, 1e-9) / np.maximum(b + g, 1e-9)) - np.log2(p / (p + n)))
                i = int(np.argmax(gain))
                if gain[i] > best_gain:
                    best, best_gain = Test(name, above, float(limits[i])), gain[i]
        if best is None:
            break
        rule.append(best)
        inside &= best.holds(values)
    return rule


def centre(rule: list[Test], values: dict[str, np.ndarray], bad: np.ndarray) -> list[Test]:
    """Move each limit halfway between the values it parts, so that new good rows near it are safe."""
    for i, test in enumerate(rule):
        rest = covers(rule[:i] + rule[i + 1 :], values)
        column, inside = values[test.feature], test.holds(values)
        out, covered = column[rest & ~inside], column[rest & inside & bad]
        if len(out) and len(covered):
            limit = (out.max() + covered.min()) / 2 if test.above else (out.min() + covered.max()) / 2
            rule = [*rule[:i], Test(test.feature, test.above, float(limit)), *rule[i + 1 :]]
    return rule


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, min_precision: float = 0.95, min_covered: int = 5, steps: int = 64, seed: int = 0) -> list[list[Test]]:
    """Rules for bad rows, in order; none if there is nothing to learn from."""
    rules: list[list[Test]] = []
    pruning = np.random.default_rng(seed).random(len(bad)) < 1 / 3
    left = np.ones(len(bad), bool)
    while bad[left & ~pruning].any():
        part = lambda mask: {k: v[mask] for k, v in values.items()}
        rule = grow(part(left & ~pruning), bad[left & ~pruning], steps)

        def worth(length: int) -> float:
            hit = covers(rule[:length], part(left & pruning))
            b, g = (hit & bad[left & pruning]).sum(), (hit & ~bad[left & pruning]).sum()
            return (b - g) / max(1, b + g)

        rule = rule[: max(range(1, len(rule) + 1), key=lambda n: (worth(n), -n), default=0)]
        rule = centre(rule, part(left), bad[left])
        hit = covers(rule, values) & left
        if not rule or hit.sum() < min_covered or bad[hit].mean() < min_precision:
            break
        rules.append(rule)
        left &= ~hit
    return rules


def verdict(rules: list[list[Test]]) -> Column:
    """False where a rule holds, tried in order, else True."""
    out = F.lit(True)
    for rule in reversed(rules):
        condition = rule[0].column()
        for test in rule[1:]:
            condition = condition & test.column()
        out = F.when(condition, False).otherwise(out)
    return out


def apply_quality_rules(counts: DataFrame, labels: DataFrame, max_labelled: int = 50_000) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to :func:`text_counts` of documents.

    ``base_failed``: under 20 words, or over 30 % of them in repeated windows.
    The others are kept unless a rule holds that was learned from ``labels``
    (doc_id, quality: 1 good, 0 bad), from about ``max_labelled`` rows picked by a
    hash of the id. Without labels nothing more is removed.
    """
    counts = counts.select("*", *features())
    labels = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = min(1.0, max_labelled / max(1, labels.count()))
    picked = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = counts.where(~base_failed).join(picked, "doc_id").select(*FEATURES, "quality", "doc_id").toPandas().sort_values("doc_id")
    rules = learn_rules({name: rows[name].to_numpy(float) for name in FEATURES}, rows["quality"].to_numpy() == 0)
    return counts.withColumn("base_failed", base_failed).withColumn("kept", ~F.col("base_failed") & verdict(rules))
