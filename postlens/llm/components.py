"""Connected components of a graph too large for one machine, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for each node of ``links`` (columns ``a`` and ``b``).

    Each round first ties every node's larger neighbours to its smallest one, then
    its smaller neighbours, until only stars are left; their number is about the
    logarithm of the longest path.  Every round is stored in the checkpoint folder.
    """
    checkpoint_dir(links.sparkSession)
    edges = _downward(links.select("a", "b"))
    before = None
    while True:
        edges = edges.checkpoint()
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % (1 << 30))).first()
        if state == before:
            break
        before = state
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        edges = _downward(both.join(lowest, "a").where("b > a").select("b", "low"))
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = _downward(edges.join(lowest, "a").select("b", "low").union(lowest))
    roots = edges.select("b").distinct().select("b", F.col("b").alias("component"))
    return edges.union(roots).toDF("node", "component")


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node, without those of a node to itself."""
    one, other = links.columns
    return (links.select(F.greatest(one, other).alias("a"), F.least(one, other).alias("b"))
            .where("a <> b").distinct())
