"""A Merkle manifest of a table: one digest that stands for all rows, and proofs for each of them.

The rows of each group (such as a source) are the leaves of a tree in which up to 16
neighbouring nodes share a parent; the trees' roots are the leaves of a last tree.
Only every second level is stored. Where a proof needs a level in between, it is
made again from the 256 stored nodes below one stored node, used, and forgotten.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.session import stored

FANOUT = 16
#: Stored nodes that share the next stored ancestor: two levels of the tree.
SUBTREE = FANOUT * FANOUT
DIGEST = 64


@dataclass
class Manifest:
    """The stored levels of the groups' trees and of the tree above them, leaves first."""

    groups: list[DataFrame]
    top: list[DataFrame]

    @property
    def root(self) -> str | None:
        """The digest that stands for the whole table; None for an empty one."""
        last = self.top[-1].first()
        return last and last.digest


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def field(value: Column) -> Column:
    """A value so that no two lists of values read the same: its length in bytes, a colon and its text; null is ``-``."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def numbered(nodes: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``nodes`` with their place ``at`` (from 0) in their group by ``order``, and the group's size ``n``.

    The nodes are sorted by range, so a large group spreads over many tasks. Only the
    number of nodes per task and group is added up across tasks.
    """
    ranged = nodes.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    ranged = stored(ranged.withColumns({"task": F.spark_partition_id(), "line": F.monotonically_increasing_id()}), "sorted-nodes")
    runs = ranged.groupBy("task", F.col(group).alias("run_group")).agg(F.min("line").alias("first"), F.count(F.lit(1)).alias("length"))
    tasks = Window.partitionBy("run_group")
    before = F.sum("length").over(tasks.orderBy("task").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("length")
    runs = runs.select(F.col("task").alias("run_task"), "run_group", "first", before.alias("before"), F.sum("length").over(tasks).alias("n"))
    same = (F.col("task") == F.col("run_task")) & F.col(group).eqNullSafe(F.col("run_group"))
    at = F.col("line") - F.col("first") + F.col("before")
    return ranged.join(runs, same).select(*nodes.columns, at.alias("at"), "n")


def subtrees(nodes: DataFrame, group: str) -> DataFrame:
    """One row per stored ancestor: the nodes below it, in order, and the levels between.

    ``runs`` holds the digests of each run of siblings as one text, ``parents`` the
    digests of the level between.
    """
    below = F.array_sort(F.collect_list(F.struct("at", *[c for c in nodes.columns if c not in ("at", "n", group)])))
    blocks = nodes.groupBy(group, F.floor(F.col("at") / SUBTREE).alias("up"), "n").agg(below.alias("below"))
    run = lambda i: F.array_join(F.slice("digests", i * FANOUT + 1, FANOUT), "")
    blocks = blocks.withColumn("digests", F.col("below.digest"))
    blocks = blocks.withColumn("runs", F.transform(F.sequence(F.lit(0), F.floor((F.size("digests") - 1) / FANOUT).cast("int")), run)).drop("digests")
    return blocks.withColumn("parents", F.array_join(F.transform("runs", lambda r: F.sha2(r, 256)), ""))


def climb(leaves: DataFrame, group: str) -> list[DataFrame]:
    """The stored levels of each group's tree, from ``leaves`` (with ``at``, ``n``, ``digest``) to its root."""
    levels = [leaves]
    while (levels[-1].agg(F.max("n")).first()[0] or 0) > 1:
        found = subtrees(levels[-1].select(group, "at", "n", "digest"), group)
        up = F.when(F.col("n") == 1, F.col("runs")[0]).when(F.col("n") <= FANOUT, F.col("parents")).otherwise(F.sha2("parents", 256))
        levels.append(stored(found.select(group, F.col("up").alias("at"), F.ceil(F.col("n") / SUBTREE).alias("n"), up.alias("digest")), "tree-level"))
    return levels


def build_manifest(leaves: DataFrame, group: str, order: list[str]) -> Manifest:
    """The manifest of ``leaves``, which hold a ``digest`` and any other columns.

    Within a group, leaves ascend by ``order`` (nulls first), and by digest where that
    is equal. Groups ascend likewise, the null group first.
    """
    leaves = stored(leaves, "leaves")
    trees = climb(stored(numbered(leaves, group, [*order, "digest"]), "numbered-leaves"), group)
    roots = trees[-1].select(F.lit(0).alias("tree"), group, "digest")
    return Manifest(trees, climb(stored(numbered(roots, "tree", [group]), "subroots"), "tree"))


def proofs(levels: list[DataFrame], group: str, above: DataFrame | None = None) -> DataFrame:
    """The leaves of ``levels`` with their ``path``: for each level up to the root the siblings ``before`` and ``after``.

    ``above`` holds, for each group, the ``path`` that leads on from its root, and any
    other columns for all its leaves.
    """
    none = F.array().cast("array<struct<before:string,after:string>>")
    if above is None:
        above = levels[-1].select(group, none.alias("path"))
    paths = above.withColumnRenamed(group, "path_group").withColumn("path_at", F.lit(0).cast("long"))
    more = [c for c in above.columns if c not in (group, "path")]
    here = F.col(group).eqNullSafe(F.col("path_group"))
    if len(levels) == 1:
        return levels[0].join(paths, here).drop("path_group", "path_at", "n")
    for level in reversed(levels[:-1]):
        # The path is joined to whole subtrees and spread only where it is used.
        found = subtrees(level, group).join(paths, here & (F.col("up") == F.col("path_at")))
        each = found.select(group, "n", "runs", "parents", "path", *more, F.explode("below").alias("node"))
        own, parent = (F.col("node.at") % SUBTREE).cast("int"), (F.floor(F.col("node.at") / FANOUT) % FANOUT).cast("int")
        siblings = F.when(F.col("n") == 1, none).when(F.col("n") <= FANOUT, F.array(beside(F.col("runs")[0], own)))
        siblings = siblings.otherwise(F.array(beside(F.element_at("runs", parent + 1), own % FANOUT), beside(F.col("parents"), parent)))
        result = each.select(group, "node.*", *more, F.concat(siblings, "path").alias("path"))
        paths = result.select(F.col(group).alias("path_group"), F.col("at").alias("path_at"), "path", *more)
    return result


def beside(run: Column, place: Column) -> Column:
    """The digests before and after the one at ``place`` in a run of siblings."""
    start = place * DIGEST
    return F.struct(F.substring(run, F.lit(1), start).alias("before"), F.substring(run, start + DIGEST + 1, F.length(run)).alias("after"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda node, level: digest(level["before"], node, level["after"]))


def proof_digest(path: Column) -> Column:
    """One digest of all siblings on a path."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def prove(manifest: Manifest, group: str) -> DataFrame:
    """Every leaf with the root of its group as ``subroot`` and its ``path`` to the root of all."""
    top = proofs(manifest.top, "tree").select(group, F.col("digest").alias("subroot"), "path")
    return proofs(manifest.groups, group, top)
