"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespark.llm.tables import stored


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for every node of ``edges`` (a, b).

    Every round ties each node's larger neighbours to its smallest one, then each node's
    smaller neighbours to the smallest; chains shrink by half or more until only stars are
    left. The edges of a node are never gathered: minima are combined before the shuffle.
    As the minima grow with the graph, joins merge them; broadcasts would pass all of them
    through the driver in every round.
    """

    def tied(pairs: DataFrame) -> DataFrame:
        """Of each (node, other): other tied to the least of the node and its others."""
        least = pairs.groupBy("node").agg(F.min("other").alias("least"))
        return pairs.join(least.select("node", F.least("node", "least").alias("least")).hint("merge"), "node")

    def total(df: DataFrame):
        # Hashes over two seeds tell whether a round changed the set of edges.
        one, two = (F.bit_xor(F.xxhash64(F.lit(k), "node", "other")) for k in (0, 1))
        return tuple(df.agg(F.count("*"), one, two).first())

    stars = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct(),
        "links",
    )
    before = total(stars)
    while True:
        both = stars.union(stars.select("other", "node"))
        large = tied(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        small = tied(large.distinct())
        small = (
            small.select("other", "least")
            .union(small.select("node", "least"))
            .toDF("node", "other")
            .where("node <> other")
            .distinct()
        )
        stars = stored(small, "links")
        after = total(stars)
        if after == before:
            break
        before = after
    return stars.select("node", F.col("other").alias("root")).union(
        stars.select(F.col("other").alias("node"), F.col("other").alias("root")).distinct()
    )
