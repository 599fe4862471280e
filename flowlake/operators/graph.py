"""Connected components of the undirected graph of positive flows between areas.

Components are found with the alternating large-star / small-star rounds of
Kiveris et al., "Connected Components in Map Reduce and Beyond" (SoCC 2014):
each round is a grouped minimum and a join on the node id, the edge set
shrinks towards stars around each component's smallest id, and the number of
rounds grows with log(n), not with the graph's diameter. The edge set is
checkpointed every round to keep lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlake.session import materialize


def _canonical(edges: DataFrame, a: str, b: str) -> DataFrame:
    return (
        edges.where(F.col(a) != F.col(b))
        .select(F.least(a, b).alias("u"), F.greatest(a, b).alias("v"))
        .distinct()
    )


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the smallest id around that node."""
    both = _both_ways(edges)
    mins = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    linked = both.where(F.col("v") > F.col("u")).join(mins, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return _canonical(linked, "a", "b")


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = _both_ways(edges).where(F.col("v") < F.col("u"))
    mins = down.groupBy("u").agg(F.min("v").alias("m"))
    linked = down.join(mins, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
        mins.select(F.col("u").alias("a"), F.col("m").alias("b"))
    )
    return _canonical(linked, "a", "b")


def _same(a: DataFrame, b: DataFrame) -> bool:
    return a.exceptAll(b).limit(1).count() == 0 and b.exceptAll(a).limit(1).count() == 0


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int = 200) -> DataFrame:
    """``id, component_id`` (smallest id of the component) for every id on a non-loop edge."""
    current = materialize(_canonical(edges.select(F.col(src).alias("a"), F.col(dst).alias("b")), "a", "b"))
    for _ in range(max_rounds):
        nxt = materialize(_small_star(_large_star(current)))
        if _same(current, nxt):
            break
        current = nxt
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    # At convergence every edge joins a node to its component's smallest id.
    members = current.select(F.col("v").alias("id"), F.col("u").alias("component_id"))
    centres = current.select(F.col("u").alias("id"), F.col("u").alias("component_id"))
    return members.unionByName(centres).distinct()


def flow_components(migration: DataFrame, remittance: DataFrame) -> DataFrame:
    """Areas grouped into networks of positive flows over both measures and all years.

    Output: ``id, component_id, component_size``.
    """
    edges = None
    for m, fact in (("migration", migration), ("remittance", remittance)):
        e = fact.where(
            F.col("country_origin_id").isNotNull()
            & F.col("country_destination_id").isNotNull()
            & (F.col(m) > 0)
        ).select(F.col("country_origin_id").cast("bigint").alias("src"), F.col("country_destination_id").cast("bigint").alias("dst"))
        edges = e if edges is None else edges.unionByName(e)
    comps = connected_components(edges)
    sizes = comps.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component_id").select("id", "component_id", "component_size")
