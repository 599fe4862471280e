"""Connected components of an undirected graph by repeated contraction, all in shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlake.session import materialize


def connected_components(edges: DataFrame) -> DataFrame | None:
    """(``node``, ``root``) for every node of ``edges`` (``a``, ``b``, longs); None if there are no edges.

    Each round every node joins its first neighbour in a random order, the
    edges are renamed to those parents, and loops and repeats are dropped. The
    graph shrinks by a constant factor a round whatever its shape, so long
    chains and large stars both end after a logarithmic number of rounds.
    """
    parents: list[DataFrame] = []
    left = materialize(edges.where("a != b").select("a", "b").distinct())
    while not left.isEmpty():
        salt = F.lit(len(parents))
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(F.struct(F.xxhash64("b", salt).alias("h"), "b")).alias("m"))
        own = F.struct(F.xxhash64("a", salt).alias("h"), F.col("a").alias("b"))
        parent = materialize(first.select(F.col("a").alias("node"), F.least("m", own)["b"].alias("root")))
        parents.append(parent)
        left = materialize(
            left.join(parent.select(F.col("node").alias("a"), F.col("root").alias("ra")), "a")
            .join(parent.select(F.col("node").alias("b"), F.col("root").alias("rb")), "b")
            .where("ra != rb")
            .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b"))
            .distinct()
        )
    if not parents:
        return None
    out = parents[0]
    for parent in parents[1:]:
        step = parent.select(F.col("node").alias("root"), F.col("root").alias("next"))
        out = out.join(step, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    return out
