"""Exact copies, whitened embeddings and manifests against plain versions of the same task.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import exact_copies, jobs, manifest, whitening
from fleetlens.llm.exact_copies import CountingQuotientFilter


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


# --- exact copies ---------------------------------------------------------------------


@pytest.mark.parametrize("n, shared_bits", [(0, 0), (1, 1), (3000, 0), (3000, 3)])
def test_filters_keep_all_counts_and_merge_without_loss(n, shared_bits):
    rng = np.random.default_rng(n)
    shared = (1 << shared_bits) - 1
    pool = rng.integers(0, 1 << 60, n + 1, dtype=np.uint64) | np.uint64(shared << (64 - shared_bits) if shared_bits else 0)
    parts = [rng.choice(pool, n) for _ in range(3)]
    filters = [CountingQuotientFilter.build(*np.unique(p, return_counts=True), shared, shared_bits) for p in parts]
    for part, found in zip(parts, filters):
        again = CountingQuotientFilter.from_bytes(found.to_bytes())
        for got, want in zip(again.items(), np.unique(part, return_counts=True)):
            assert got.tolist() == want.tolist()
    for got, want in zip(CountingQuotientFilter.merge(filters).items(), np.unique(np.concatenate(parts), return_counts=True)):
        assert got.tolist() == want.tolist()


def test_exact_copies_equal_plain_version(spark):
    rng = random.Random(1)
    texts = [None, "", " ", "\t\n", "a b", "a  b", "a b", "a b ", "A b", "é\x0b\x0cé", "é é", "x" * 100_000]
    texts += ["".join(rng.choices("ab \n", k=rng.randint(0, 6))) for _ in range(300)] + ["hot text"] * 200
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "a b", "x"), (None, "only here", "x"), (None, "only here", "x"), (3, "a b", "y"), (4, "a b", "x")]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(7)
    plain = {}
    for i, text, _ in rows:
        plain.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    want = []
    for text, ids in plain.items():
        ids.sort(key=lambda i: math.inf if i is None else i)
        want += [(i, ids[0], len(ids), place == 0, sha(text)) for place, i in enumerate(ids)]
    got = [tuple(r) for r in exact_copies.group_exact_copies(docs).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, want))


def test_sections_hold_all_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "SECTION_SIZE", 50)
    values = spark.range(1000).select(F.xxhash64(F.col("id") % 700).alias("h")).repartition(5)
    got = {r.fingerprint for r in exact_copies.repeated_fingerprints(values, 1000).collect()}
    assert got == {r.h for r in spark.range(300).select(F.xxhash64("id").alias("h")).collect()}


# --- whitening ------------------------------------------------------------------------


def made_up_vectors(n: int, d: int) -> np.ndarray:
    rng = np.random.default_rng(d)
    return (rng.normal(size=(n, d)) * np.linspace(2, 0.1, d)) @ rng.normal(size=(d, d)) / d + 50


def test_whitened_vectors_equal_direct_decomposition(spark):
    vectors = made_up_vectors(400, 6)
    vectors[:, 5] = 7.0  # no variance at all
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(0, vectors[0].tolist(), "x")]
    odd = [(900, None, "x"), (901, [1.0] * 5 + [None], "x"), (902, [1.0] * 5 + [float("nan")], "x"), (903, [float("inf")] * 6, "x"), (904, [], "x"), (905, [1.0], "x")]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, whitened string").repartition(5)
    model = whitening.fit_whitening(frame, components=8, scale=1024, offset=100_000)
    points = np.floor(1024 * np.array([r[1] for r in rows])).astype(np.int64) + 100_000
    centred = points - points.mean(0)
    variances, axes = np.linalg.eigh(centred.T @ centred / len(points))
    variances, axes = variances[::-1][:5], axes[:, ::-1][:, :5]
    assert model.n == len(rows) and np.allclose(model.variances, variances, rtol=1e-10)
    assert np.allclose(np.abs((model.axes * axes).sum(0)), 1, atol=1e-12)
    assert whitening.identity_error(frame, model) < 1e-9
    signs = np.sign((model.axes * axes).sum(0))
    got = {(r.vec_id, tuple(np.round(np.array(r.whitened) * signs, 6))): r.deviation for r in whitening.whiten(frame, model).collect()}
    want = centred @ axes / np.sqrt(variances)
    exact = [sum((len(points) * int(x) - int(s)) ** 2 for x, s in zip(p, points.sum(0))) for p in points]
    assert len(got) == len(rows) - 1  # one row is repeated
    for row, place, deviation in zip(rows, want, exact):
        assert any(i == row[0] and np.allclose(w, place, atol=1e-5) and d == deviation for (i, w), d in got.items())


def test_vectors_without_variance_or_rows(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (None, [1.0, 2.0])], "vec_id long, embedding array<double>")
    model = whitening.fit_whitening(frame)
    assert [(r.whitened, r.deviation) for r in whitening.whiten(frame, model).collect()] == [([], 0)] * 2
    for none in (frame.limit(0), frame.select("vec_id", F.lit(None).cast("array<double>").alias("embedding"))):
        assert whitening.fit_whitening(none) is None and whitening.whiten(none, None).count() == 0


def test_sums_of_squares_are_exact_or_null():
    rows = np.array([[3, 4], [2**31, 2**30], [2**31, 2**31], [2**32, 2**32]])
    assert whitening.square_sums(rows).to_pylist() == [25, 2**62 + 2**60, None, None]


# --- manifest -------------------------------------------------------------------------


def plain_tree(level: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over some digests, and for each of them the siblings before and after it on every level."""
    paths, over = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for leaf, at in enumerate(over):
            start = at // 16 * 16
            paths[leaf].append(("".join(level[start:at]), "".join(level[at + 1 : start + 16])))
        level = [sha("".join(level[i : i + 16])) for i in range(0, len(level), 16)]
        over = [at // 16 for at in over]
    return level[0], paths


def plain_leaf(*values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 1, "b": 16, "é": 17, "": 2}, {"a": 700, None: 257, **{f"s{i}": 1 for i in range(20)}}])
def test_manifest_equals_plain_trees(spark, tmp_path, sizes):
    rng = random.Random(len(sizes))
    rows = [(source, rng.choice(["en", None]), rng.choice([5, None]), rng.choice(["Some Text", "small", "É", "", None])) for source, n in sizes.items() for _ in range(n)]
    rng.shuffle(rows)
    docs = [(i * 3, text, lang, source, n, "extra") for i, (source, lang, n, text) in enumerate(rows)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, path string")
    frame.repartition(4).write.parquet(str(tmp_path / "documents.parquet"))

    groups = {}
    for d in docs:
        groups.setdefault(d[3], []).append(d)
    sources = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([plain_leaf(d[0], s, d[2], d[4], d[1]) for d in groups[s]]) for s in sources}
    root, upper = plain_tree([trees[s][0] for s in sources])
    want = {}
    for s, on in zip(sources, upper):
        for d, path in zip(groups[s], trees[s][1]):
            text = d[1]
            if text is not None and zlib.crc32(str(d[0]).encode()) % 5 == 0:
                text = text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
            node = plain_leaf(d[0], s, d[2], d[4], text)
            for before, after in path + on:
                node = sha(before + node + after)
            proof = sha("".join(b + a for b, a in path + on))
            want[d[0]] = (plain_leaf(d[0], s, d[2], d[4], d[1]), trees[s][0], root, proof, node, node == root)
    got = jobs.document_manifest(spark, str(tmp_path)).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want and len(got) == len(docs)


def test_manifest_of_odd_rows(spark):
    leaves = spark.createDataFrame([(None, None, sha("a")), (None, None, sha("a")), (1, None, sha("b"))], "doc_id long, source string, digest string")
    tree = manifest.build_manifest(leaves, "source", ["doc_id"])
    found = manifest.prove(tree, "source").withColumn("up", manifest.folded(F.col("digest"), F.col("path"))).collect()
    assert len(found) == 3 and {r.up for r in found} == {tree.root}
    empty = manifest.build_manifest(leaves.limit(0), "source", ["doc_id"])
    assert empty.root is None and manifest.prove(empty, "source").count() == 0
