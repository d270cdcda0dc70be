"""Connected components of links between ids, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """One row (node, component) per id in the links (a, b); component is the smallest id reachable.

    Each round hangs the neighbours of every node onto its smallest neighbour, first the larger
    neighbours, then the smaller ones, until all that is left is one star per component. The number of
    links never grows, no node's neighbours are gathered, and the rounds grow with the logarithm
    of the longest chain. Each round is checkpointed, so lost executors repeat one round.
    Links with a null end and links from a node to itself are ignored.
    """
    links = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
    links = checkpointed(links.filter("node <> to").distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        larger = _hang(both, both.filter("to > node"))
        links = checkpointed(_hang(larger, larger, keep_centre=True))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select("node", F.col("to").alias("component")).union(links.select("to", "to").distinct())
        before = state


def _hang(links: DataFrame, moved: DataFrame, keep_centre: bool = False) -> DataFrame:
    """Link the far end of each of ``moved`` to the smallest of its near end and that one's neighbours."""
    least = links.groupBy("node").agg(F.min("to").alias("least"))
    hung = moved.join(least, "node").select(F.col("to").alias("node"), F.least("node", "least").alias("to"))
    if keep_centre:
        hung = hung.union(least.select("node", "least"))
    return hung.filter("node <> to").distinct()
