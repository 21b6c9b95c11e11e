"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paneltide.llm.common import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Large-star and small-star steps take turns: each ties a node's neighbours to
    the smallest of them, until only stars are left. The links never outgrow
    their first number, and each round is written to the shared folder. Nodes
    without a link to another node are not returned.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links, before = checkpointed(links), None
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        tied = large.join(smallest, "a").select(F.explode(F.array(F.struct(F.col("a"), F.col("m")), F.struct(F.col("b").alias("a"), F.col("m")))).alias("l"))
        links = checkpointed(tied.select(F.col("l.a").alias("a"), F.col("l.m").alias("b")).where("a <> b").distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            tips = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return tips.union(links.select("b", "b").distinct())
        before = state
