"""Connected components with the alternating large-star / small-star method.

Callers linked through shared customer companies are first turned into a
caller graph without emitting all pairs within a company: every caller of a
company is linked to the company's smallest caller, one edge per (company,
caller).  The caller graph is then contracted by alternating two steps until
no edge changes (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014):

* large star: each node's larger neighbours are re-linked to the smallest
  node of its neighbourhood;
* small star: each node and its smaller neighbours are linked to the smallest
  of them.

Each step is a grouped minimum (partial before the shuffle, so a hub with a
third of all edges is reduced on the map side) and a join back; the number of
rounds grows with the logarithm of the component size, not its diameter.
Edges are checkpointed every round, which cuts the lineage and keeps a lost
executor from replaying earlier rounds.  At the end every component is a star
around its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesfloor.session import checkpoint_root


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _canonical(edges: DataFrame) -> DataFrame:
    return (
        edges.where(F.col("u") != F.col("v"))
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = _both_ways(edges)
    low = both.groupBy("u").agg(F.min("v").alias("_mv")).select("u", F.least("u", "_mv").alias("_m"))
    out = both.join(low, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("_m").alias("v"))
    return _canonical(out)


def _small_star(edges: DataFrame) -> DataFrame:
    both = _both_ways(edges).where(F.col("v") <= F.col("u"))
    low = both.groupBy("u").agg(F.min("v").alias("_mv")).select("u", F.least("u", "_mv").alias("_m"))
    neighbours = both.join(low, "u").select(F.col("v").alias("u"), F.col("_m").alias("v"))
    selves = low.select("u", F.col("_m").alias("v"))
    return _canonical(neighbours.unionByName(selves))


def star_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Component of every node: the smallest node id in it, and the component size.

    ``nodes`` has a column ``node``; ``edges`` has ``u`` and ``v`` (undirected).
    The result has ``node``, ``component_id`` and ``component_size``.
    """
    checkpoint_root(nodes.sparkSession)
    current = _canonical(edges).checkpoint()
    changed = True
    while changed:
        nxt = _small_star(_large_star(current)).checkpoint()
        changed = bool(
            nxt.join(current, ["u", "v"], "left_anti").limit(1).count()
            or current.join(nxt, ["u", "v"], "left_anti").limit(1).count()
        )
        current = nxt
    centre = current.groupBy("u").agg(F.min("v").alias("component_id"))
    labelled = nodes.select("node").distinct().join(centre, F.col("node") == F.col("u"), "left").select(
        "node", F.coalesce("component_id", "node").alias("component_id")
    )
    sizes = labelled.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component_id").select("node", "component_id", "component_size")


def bipartite_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Components of nodes linked through shared groups.

    ``edges`` has ``node`` and ``group``.  Each node of a group is linked to the
    group's smallest node, which keeps the node graph linear in the input.
    """
    pairs = edges.select("node", "group").distinct()
    hub = pairs.groupBy("group").agg(F.min("node").alias("_hub"))
    links = pairs.join(hub, "group").select(F.col("node").alias("u"), F.col("_hub").alias("v"))
    return star_components(nodes, links)
