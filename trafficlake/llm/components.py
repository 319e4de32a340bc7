"""Connected components of a large graph by alternating star contraction.

Each round hooks every node's larger neighbours, then its smaller ones, to the
smallest node it knows.  The graph turns into stars whose centres are the
smallest nodes of their components, in about log^2(n) rounds at worst and a
handful on near-duplicate graphs.  Minima are combined before each shuffle, and
joins on a busy centre can be split, so a node with very many links is no
bottleneck.  Every round is written to the shared folder.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlake.llm.common import stored


def large_star(links: DataFrame) -> DataFrame:
    """Hooks each larger neighbour of a node to the smallest node next to it (links are a > b)."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    hooked = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return hooked.where("a != b").distinct()


def small_star(links: DataFrame) -> DataFrame:
    """Hooks each node and its smaller neighbours to the smallest of them (links are a > b)."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    hooked = links.join(smallest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return hooked.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); root is the smallest node it can reach."""
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stored(links, "components")
    while True:
        # Done when no node is hooked twice and no centre is hooked itself.
        centres = links.select(F.col("b").alias("a")).distinct()
        twice = links.groupBy("a").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("a")
        if links.join(centres, "a", "left_semi").select("a").unionByName(twice).isEmpty():
            break
        links = stored(small_star(large_star(links)), "components")
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
