"""Groups of documents whose sets of word shingles are alike, found with parity sketches.

Every shingle flips one bit of its document's sketch, so two sketches differ in at
most as many bits as the sets differ in shingles. A Jaccard similarity of at least
3/4 allows sets of ``s`` and ``t`` shingles to differ in (s + t) / 7 of them. The
sketch is therefore cut into more parts than that: sets this close agree in at
least one of the parts that any document keeps for the join, if all keep
their rarest. A part is joined by the XOR of the full hashes behind its flipped
bits. Sketch length and parts depend on a band of set sizes; a set that may match
sets of the next band is joined there too. All matches are verified on the texts.

Copies never meet in all pairs. Documents with equal sets are one node. First each
node is compared with one other node. Nodes of widely shared parts are then compared
with the nearest sketch of another group, which joins large groups of copies. After
that, all nodes are compared that share a part and are still in different groups.
"""

from __future__ import annotations

import gc
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.filters import bit_filter, may_hold
from fleetlens.llm.words import Powers, find_words, mix, text_chunks, window_hashes
from fleetlens.session import bound_batches, reliable_checkpoint

WIDTH = 5
SMALL = 16  # sets below this size have a part for each shingle
COMMON_PARTS = 1 << 18
WINDOW_KEYS = 4_000_000
BLOCK = 1024
RUN_BYTES = 1 << 18  # of texts worked on at once
LARGE = 64  # members of a part from which the nearest are compared before all


def shingle_sets(data: np.ndarray, offsets: np.ndarray, powers: Powers) -> Iterator[np.ndarray]:
    """Sorted hashes of the distinct shingles of each row; a text of one to four words is one shingle."""
    words = find_words(data, offsets, powers, lower=True)
    at, hashes = window_hashes(words, WIDTH, powers)
    edges = np.searchsorted(at, words.first)
    for row, n in enumerate(words.counts.tolist()):
        if n >= WIDTH:
            yield np.unique(hashes[edges[row] : edges[row + 1]])
        else:
            text = words.hashes[words.first[row] : words.first[row + 1]].tobytes()
            yield np.frombuffer(hashlib.blake2b(text, digest_size=8).digest() if n else b"", np.uint64)


def node_of(shingles: np.ndarray) -> int:
    """A number for the whole set; equal sets have the same."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def alike(s: np.ndarray | int, t: np.ndarray | int) -> np.ndarray | int:
    """In how many shingles sets of these sizes may differ at a similarity of 3/4."""
    return s + t - 2 * -(-3 * (s + t) // 7)


def bands(size: int) -> list[int]:
    """Size bands in which a set is joined: its own, and the next if sets there may match it."""
    own = max(0, size.bit_length() - 1) // 2
    return [own, own + 1] if 4 * size // 3 >= 4 ** (own + 1) else [own]


def sketch(shingles: np.ndarray, band: int) -> bytes:
    """Parity bits of a set, as many as the band has parts."""
    bits = max(64, 4 ** (band + 1))
    places = (shingles >> np.uint64(64 - bits.bit_length() + 1)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=bits) & 1, bitorder="little").tobytes()


def part_keys(shingles: np.ndarray, band: int) -> np.ndarray:
    """Keys of the parts that hold a shingle."""
    if 4 ** (band + 1) <= SMALL:
        return mix(shingles + np.uint64(band + 1))
    part = shingles >> np.uint64(64 - 2 * (band + 1))
    starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
    return mix(np.bitwise_xor.reduceat(mix(shingles), starts) + part[starts] * np.uint64(64) + np.uint64(band + 1))


def common_parts(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Keys that many documents share, sorted, with rough counts: a hint of fixed size for the order of parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, window, used = Powers(), np.empty(WINDOW_KEYS, np.uint64), 0

        def count(keys: np.ndarray) -> pa.RecordBatch:
            keys.sort()  # in place: a window is most of what a task holds
            again = np.flatnonzero(keys[1:] == keys[:-1])
            found, counts = np.unique(keys[again], return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts + 1)], ["key", "n"])

        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column(0), RUN_BYTES):
                for shingles in shingle_sets(data, offsets, powers):
                    for band in bands(len(shingles)) if len(shingles) else ():
                        keys = part_keys(shingles, band)
                        if used + len(keys) > len(window):
                            yield count(window[:used])
                            used = 0
                        if len(keys) <= len(window):  # else a text alone, whose keys differ
                            window[used : used + len(keys)] = keys
                            used += len(keys)
        yield count(window[:used])

    counts = texts.select("text").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    rows = counts.orderBy(F.desc("n"), "key").limit(COMMON_PARTS).toArrow()
    keys, n = rows.column(0).to_numpy().view(np.uint64), rows.column(1).to_numpy()
    order = np.argsort(keys)
    return keys[order], n[order]


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps now: it does so once their plans are collected."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def connect(links: DataFrame) -> DataFrame:
    """``node`` and ``group`` (its smallest node) for the groups that ``links`` (a, b) join."""
    both = reliable_checkpoint(links.select("a", "b").union(links.select("b", "a")).distinct())
    groups = reliable_checkpoint(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("group")))
    while True:
        near = both.join(groups.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("group").alias("near"))
        lower = groups.join(near, "node").select("node", "group", F.least("group", "near").alias("new"))
        # A group's own smallest node may have moved on by now: follow it.
        roots = groups.select(F.col("node").alias("new"), F.col("group").alias("root"))
        moved = reliable_checkpoint(lower.join(roots, "new").select("node", "group", F.least("new", "root").alias("new")))
        groups = moved.select("node", F.col("new").alias("group"))
        if moved.where("group != new").isEmpty():
            return groups


def group_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    Words are separated by ASCII white space and compared without regard to the
    case of A-Z. Two documents are linked if their sets of five-word shingles have
    a Jaccard similarity of 3/4 or more. A text of one to four words is a single
    shingle; a null text or one without words is linked with nothing. A null id
    counts as the largest of all; equal ids are told apart by their texts.
    """
    last = F.lit(2**63 - 1)
    texts = docs.select(F.coalesce(F.col(doc_id).cast("long"), last).alias("id"), F.col(text).cast("string").alias("text"))
    spark = docs.sparkSession
    bound_batches(spark)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            for i, j, data, offsets in text_chunks(batch.column(1), RUN_BYTES):
                rows = []
                for shingles in shingle_sets(data, offsets, powers):
                    own = bands(len(shingles))
                    rows.append((node_of(shingles) if len(shingles) else None, len(shingles), own[0], *(sketch(shingles, b) for b in own), *[None] * (2 - len(own))))
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, j - i), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))], ["id", "node", "size", "band", "sketch", "next_sketch"])

    known = reliable_checkpoint(texts.mapInArrow(describe, "id long, node long, size long, band int, sketch binary, next_sketch binary"))
    common = spark.sparkContext.broadcast(common_parts(texts.select("text")))

    def kept_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, (common_keys, counts) = Powers(), common.value
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column(0), RUN_BYTES):
                rows: list[tuple[np.ndarray, int, int]] = []
                for shingles in shingle_sets(data, offsets, powers):
                    for band in bands(len(shingles)) if len(shingles) else ():
                        keys = np.sort(part_keys(shingles, band))
                        if len(common_keys):
                            at = np.minimum(np.searchsorted(common_keys, keys), len(common_keys) - 1)
                            often = np.where(common_keys[at] == keys, counts[at], 0)
                            keys = keys[np.argsort(often, kind="stable")]
                        rows.append((keys[: len(shingles) // 3 + 1], node_of(shingles), len(shingles) << 4 | band))
                if rows:
                    lengths = [len(k) for k, _, _ in rows]
                    columns = [np.concatenate([k for k, _, _ in rows]).view(np.int64), np.repeat(np.array([n for _, n, _ in rows], np.int64), lengths), np.repeat(np.array([b for _, _, b in rows], np.int64), lengths)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "node", "band_size"])

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of rows ordered by key, size and node: each node once for keys where another node's size allows a match.

        If any does, that of a neighbour in this order does.
        """
        rows, kept = np.zeros((3, 0), np.int64), np.zeros(0, bool)  # the last node so far
        for batch in batches:
            rows = np.concatenate([rows, np.stack([c.to_numpy() for c in batch.columns])], 1)
            rows = rows[:, np.flatnonzero(np.append(True, (rows[:2, 1:] != rows[:2, :-1]).any(0)))] if rows.size else rows
            (keys, _, band_size), before = rows, kept
            sizes = band_size >> 4
            near = (keys[1:] == keys[:-1]) & (4 * sizes[:-1] >= 3 * sizes[1:])
            kept = np.append(near, False) | np.append(False, near) if rows.size else before
            kept[: len(before)] |= before
            yield members_of(rows[:, :-1][:, kept[:-1]])
            rows, kept = rows[:, -1:], kept[-1:]
        yield members_of(rows[:, kept])

    def members_of(rows: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(rows[0]), pa.array(rows[1]), pa.array((rows[2] & 15).astype(np.int32))], ["key", "node", "band"])

    parts = texts.select("text").mapInArrow(kept_parts, "key long, node long, band_size long")
    ordered = parts.repartition(F.col("key")).sortWithinPartitions("key", "band_size", "node")
    members = reliable_checkpoint(ordered.mapInArrow(shared, "key long, node long, band int"))
    common.destroy()  # nothing is computed from it again
    free_shuffles(spark)
    large = members.groupBy("key").count().where(F.col("count") > LARGE).select("key")
    in_large = reliable_checkpoint(members.join(large, "key", "left_semi"))
    groups = connect(verified(reliable_checkpoint(close_pairs(pivot_pairs(members), known)), texts, known))
    free_shuffles(spark)
    for found_in, nearest in ((in_large, True), (in_large, True), (members, False)):
        pairs = reliable_checkpoint(across_groups(open_members(found_in, groups), known, nearest))
        if not pairs.isEmpty():
            links = verified(pairs, texts, known)
            free_shuffles(spark)
            if not links.isEmpty():
                groups = connect(links.union(groups.where("node != group").toDF("a", "b")))
    named = known.select("id", "node", "size").join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    least = named.where("node is not null").groupBy("group").agg(F.min("id").alias("component_id"))
    out = named.join(least, "group", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    return out.select(F.nullif("id", last).alias(doc_id), F.col("size").alias("n_shingles"), F.nullif("component_id", last).alias("component_id"))


def node_sketches(known: DataFrame) -> DataFrame:
    """``node``, ``size``, and a row with the ``sketch`` for each ``band`` the node is joined in."""
    named = known.where("node is not null")
    own = named.select("node", "size", "band", "sketch")
    following = named.where("next_sketch is not null").select("node", "size", F.col("band") + 1, "next_sketch")
    return own.union(following).dropDuplicates(["node", "band"])


def close_pairs(pairs: DataFrame, known: DataFrame) -> DataFrame:
    """The pairs (a, b, band) whose sizes and sketches allow a match, as (a, b)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            s, t = batch.column(2).to_numpy(), batch.column(4).to_numpy()
            differ = [int.from_bytes(x) ^ int.from_bytes(y) for x, y in zip(batch.column(3).to_pylist(), batch.column(5).to_pylist())]
            bits = np.array([d.bit_count() for d in differ], np.int64)
            yield batch.select([0, 1]).filter(pa.array((4 * np.minimum(s, t) >= 3 * np.maximum(s, t)) & (bits <= alike(s, t))))

    sketches = node_sketches(known)
    laid = pairs.join(sketches.toDF("a", "size_a", "band", "sketch_a"), ["a", "band"]).join(sketches.toDF("b", "size_b", "band", "sketch_b"), ["b", "band"])
    return laid.select("a", "b", "size_a", "sketch_a", "size_b", "sketch_b").mapInArrow(compare, "a long, b long")


def open_members(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The members of parts that nodes of different groups share, with their ``group`` and the number ``n`` of members."""
    named = members.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    shared = named.groupBy("key").agg(F.count("*").alias("n"), F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
    return named.join(shared.select("key", "n"), "key")


def pivot_pairs(members: DataFrame) -> DataFrame:
    """For each node, the pivot that it shares most parts with: (a, b, band). A part's pivot is its smallest node."""
    pivots = members.groupBy("key").agg(F.min("node").alias("b"))
    counted = members.join(pivots, "key").where("node != b").groupBy("node", "b", "band").agg(F.count("*").alias("shared"))
    best = F.max_by(F.struct("b", "band"), F.struct("shared", "b")).alias("best")
    return counted.groupBy(F.col("node").alias("a")).agg(best).select("a", "best.*")


def across_groups(members: DataFrame, known: DataFrame, nearest: bool) -> DataFrame:
    """Pairs (a, b) of nodes that share a part, are in different groups, and whose sketches are close enough.

    With ``nearest``, each node has a pair with the node of the nearest sketch only.

    The nodes of a part are dealt into blocks of bounded size, and each pair of
    blocks is compared on its own.
    """
    blocks = F.ceil(F.col("n") / BLOCK)
    members = members.withColumn("block", F.pmod(F.xxhash64("node"), blocks))
    other = F.explode(F.sequence(F.lit(0).cast("long"), blocks.cast("long") - 1)).alias("other")
    members = members.select("*", other).withColumns({"x": F.least("block", "other"), "y": F.greatest("block", "other")})
    rows = members.join(node_sketches(known), ["node", "band"])
    run = F.xxhash64("key", "x", "y").alias("run")
    rows = rows.select("band", run, "node", "group", "size", F.when(F.col("x") != F.col("y"), F.col("block")).alias("block"), "sketch")

    def close(table: pa.Table) -> pa.RecordBatch:
        """Close pairs of rows of one band that have the same run; ``block`` is set where equal blocks met elsewhere."""
        run, node, group, size, block = (table.column(c).to_numpy() for c in ("run", "node", "group", "size", "block"))
        bits = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(len(node), -1)
        i, step, found = np.arange(len(node)), 1, []
        while len(i := i[i + step < len(node)]) and len(i := i[run[i] == run[i + step]]):
            j = i + step
            fits = (group[i] != group[j]) & (block[i] != block[j]) & (4 * np.minimum(size[i], size[j]) >= 3 * np.maximum(size[i], size[j]))
            a, b = i[fits], j[fits]
            differ = np.bitwise_count(bits[a] ^ bits[b]).sum(1, dtype=np.int64)
            near = differ <= alike(size[a], size[b])
            found.append(np.stack([node[a[near]], node[b[near]], differ[near]]))
            step += 1
        a, b, differ = np.concatenate(found, 1) if found else np.zeros((3, 0), np.int64)
        if nearest:
            a, b, differ = np.concatenate([a, b]), np.concatenate([b, a]), np.concatenate([differ, differ])
            order = np.lexsort((b, differ, a))
            order = order[np.unique(a[order], return_index=True)[1]]
            a, b, differ = a[order], b[order], differ[order]
        else:
            a, b = np.minimum(a, b), np.maximum(a, b)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(differ)], ["a", "b", "differ"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None  # the last run so far, which may go on
        for batch in batches:
            table = pa.Table.from_batches([*(held.to_batches() if held else []), batch]).combine_chunks()
            band, run = table.column("band").to_numpy(), table.column("run").to_numpy()
            ends = np.flatnonzero((run[1:] != run[:-1]) | (band[1:] != band[:-1])) + 1
            last = int(ends[-1]) if len(ends) else 0
            edges = [0, *(e for e in ends.tolist() if band[e] != band[e - 1] and e < last), last]
            for i, j in zip(edges, edges[1:]):
                if j > i:
                    yield close(table.slice(i, j - i))
            held = table.slice(last)
        if held:
            yield close(held)

    ordered = rows.repartition(F.col("run")).sortWithinPartitions("band", "run")
    pairs = ordered.mapInArrow(compare, "a long, b long, differ long")
    if nearest:
        pairs = pairs.groupBy("a").agg(F.min_by("b", F.struct("differ", "b")).alias("b"))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def verified(pairs: DataFrame, texts: DataFrame, known: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes whose shingle sets really have a similarity of 3/4 or more; ``pairs`` is read several times.

    Each text a is sent to where b is. A text b with many pairs is in several places, each with a bounded number of them.
    """
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    owners = known.join(wanted, "node").groupBy("node").agg(F.min("id").alias("id"))
    bits = texts.sparkSession.sparkContext.broadcast(bit_filter(owners, "id"))

    def find_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Node and text of the rows that may be wanted; a join decides."""
        powers = Powers()
        for batch in batches:
            batch = batch.filter(pa.array(may_hold(bits.value, batch.column(0).to_numpy())))
            nodes = [node_of(s) for _, _, data, offsets in text_chunks(batch.column(1), RUN_BYTES) for s in shingle_sets(data, offsets, powers)]
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), batch.column(1)], ["node", "text"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of rows ordered by b, place and whether they are another text than b: the others that are like b."""
        powers, of_b = Powers(), np.zeros(0, np.uint64)
        for batch in batches:
            other, keep = batch.column(0).to_numpy() != batch.column(1).to_numpy(), np.zeros(batch.num_rows, bool)
            for i, _, data, offsets in text_chunks(batch.column(2), RUN_BYTES):
                for row, shingles in enumerate(shingle_sets(data, offsets, powers), i):
                    if other[row]:
                        both = len(np.intersect1d(of_b, shingles, assume_unique=True))
                        keep[row] = 4 * both >= 3 * (len(of_b) + len(shingles) - both)
                    else:
                        of_b = shingles
            yield batch.select([0, 1]).filter(pa.array(keep))

    counts = pairs.groupBy("b").agg(F.ceil(F.count("*") / BLOCK).alias("places"))
    dealt = pairs.join(counts, "b").select("a", "b", F.pmod(F.xxhash64("a"), "places").alias("place"))
    sent = dealt.union(dealt.select(F.col("b").alias("a"), "b", "place").distinct())
    found = texts.mapInArrow(find_nodes, "node long, text string").dropDuplicates(["node"])
    laid = found.withColumnRenamed("node", "a").join(sent, "a").repartition("b", "place").sortWithinPartitions("b", "place", F.col("a") != F.col("b"))
    like = reliable_checkpoint(laid.select("a", "b", "text").mapInArrow(measure, "a long, b long"))
    bits.destroy()  # nothing is computed from it again
    return like
