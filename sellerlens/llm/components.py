"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlens.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for the nodes of the links (a, b), where root is the least node that can be reached.

    A root itself has no row.

    Each round points all neighbours of a node at the least of them, first for the
    larger and then for the smaller neighbours, until the graph is a set of stars.
    The number of rounds grows with the logarithm of the longest chain. Rounds are
    written to the shared folder, so a lost executor costs one round at most.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(),
        "links",
    )
    state = None
    while (now := _fingerprint(edges)) != state:
        state = now
        both = edges.select("high", "low").union(edges.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        larger = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
        root = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(root, "high").where("low <> least").select("low", "least")
        edges = stored(root.union(smaller).toDF("high", "low").distinct(), "links")
    return edges.toDF("node", "root")


def _fingerprint(edges: DataFrame) -> tuple:
    total = F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count("*"), total).first())
