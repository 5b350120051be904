"""The trip flow network between community areas.

``area_flow_rank`` is PageRank over the directed, trip-weighted area graph:
the stationary distribution of a random walk that follows a trip out of its
current area with probability ``damping`` and otherwise jumps to a uniformly
chosen area (as it also does from an area no trip leaves).

The trips are aggregated once into a sparse edge table (one row per
directed area pair). Teleports and walks out of dead-end areas go through
one extra hub node: every area sends its teleport share (all of it, for a
dead end) to the hub, and the hub spreads what it receives evenly over the
areas. That keeps the chain sparse (edges plus two per area, never all
pairs) and every step a single join and grouped sum over the previous rank
vector. The chain's stationary distribution, with the hub removed and the
rest renormalised, is exactly the flow rank. Each step is checkpointed
(bounding plan and lineage), and iteration stops once the L1 change over
``check_every`` steps falls below ``tol``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import reliable_checkpoint


def flow_edges(fact: DataFrame) -> DataFrame:
    """Trip counts per directed (src, dst) area pair between different areas."""
    return (
        fact.filter(F.col("pickup_community_area") != F.col("dropoff_community_area"))
        .groupBy(F.col("pickup_community_area").alias("src"), F.col("dropoff_community_area").alias("dst"))
        .agg(F.count(F.lit(1)).alias("w"))
    )


HUB = -(2**63)  # node id of the hub; area ids are ints, so it cannot collide


def area_flow_rank(
    fact: DataFrame, damping: float = 0.85, tol: float = 1e-12, max_iter: int = 2000, check_every: int = 5
) -> DataFrame:
    """Stationary flow rank of every area seen as a pickup or drop-off (ranks sum to 1)."""
    nodes = reliable_checkpoint(
        fact.select(F.col("pickup_community_area").cast("bigint").alias("a"))
        .union(fact.select(F.col("dropoff_community_area").cast("bigint").alias("a")))
        .distinct()
    )
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("a").cast("int").alias("community_area"), F.lit(0.0).alias("flow_rank"))
    edges = flow_edges(fact)
    out = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    follow = edges.join(out, "src").select(
        F.col("src").cast("bigint").alias("src"),
        F.col("dst").cast("bigint").alias("dst"),
        (F.lit(damping) * F.col("w") / F.col("out_w")).alias("p"),
    )
    to_hub = nodes.join(out.select(F.col("src").cast("bigint").alias("a"), "out_w"), "a", "left").select(
        F.col("a").alias("src"),
        F.lit(HUB).cast("bigint").alias("dst"),
        F.when(F.col("out_w").isNull(), F.lit(1.0)).otherwise(F.lit(1.0 - damping)).alias("p"),
    )
    from_hub = nodes.select(F.lit(HUB).cast("bigint").alias("src"), F.col("a").alias("dst"), F.lit(1.0 / n).alias("p"))
    if edges.limit(1).count() == 0:
        # No trip links two areas: every area is a dead end and the walk is uniform.
        return nodes.select(F.col("a").cast("int").alias("community_area"), F.lit(1.0 / n).alias("flow_rank"))
    # With at least one edge u -> v the chain has cycles hub-u-hub and
    # hub-u-v-hub of lengths 2 and 3, so it is aperiodic and the walk converges.
    chain = reliable_checkpoint(follow.unionByName(to_hub).unionByName(from_hub))
    rank = reliable_checkpoint(nodes.select("a", F.lit(1.0 / n).alias("r")))
    previous = rank
    for step in range(1, max_iter + 1):
        # One sparse step per job: the plan stays one level deep, so planning
        # cost does not grow with the number of steps.
        rank = reliable_checkpoint(
            rank.join(chain, rank["a"] == chain["src"])
            .groupBy(F.col("dst").alias("a"))
            .agg(F.sum(F.col("r") * F.col("p")).alias("r"))
        )
        if step % check_every == 0:
            change = (
                rank.alias("c")
                .join(previous.alias("p"), "a", "full")
                .agg(F.sum(F.abs(F.coalesce(F.col("c.r"), F.lit(0.0)) - F.coalesce(F.col("p.r"), F.lit(0.0)))))
                .first()[0]
            )
            previous = rank
            if change is not None and change < tol:
                break
    else:
        raise RuntimeError(f"the flow rank still changes after {max_iter} steps")
    # The hub holds the teleport mass in transit; the areas' shares are the flow rank.
    areas = rank.filter(F.col("a") != F.lit(HUB))
    total = areas.agg(F.sum("r")).scalar()
    return areas.select(F.col("a").cast("int").alias("community_area"), (F.col("r") / total).alias("flow_rank"))
