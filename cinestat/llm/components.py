"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from cinestat.llm.common import stored


def fewer_links(links: DataFrame) -> DataFrame:
    """Links with the same connections, about one per node of a dense group.

    Where a node has several smaller neighbours, it keeps the link with the
    smallest, and the others are linked with that one instead. Nodes of a group
    share most of their neighbours, so these links are mostly the same.
    """
    down = links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    smallest = down.withColumn("least", F.min("b").over(Window.partitionBy("a")))
    return (smallest.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
            .where(F.col("a") != F.col("b")).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a and b), the
    component being its smallest node.

    Each round points every node, and all its neighbours, at the smallest node
    it knows of, which halves long chains. Minima are combined before they are
    shuffled, so a node with very many links is no burden, and each round is
    written to the shared work folder. It ends when a round changes nothing.
    """
    # Each link stands there once, from its greater node.
    ends = F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    links = stored(fewer_links(links).select(F.inline(F.array(*ends))), "links")
    known = stored(links.groupBy("a").agg(F.least("a", F.min("b")).alias("root")).select(
        F.col("a").alias("node"), "root"), "components")
    while True:
        heard = (links.join(known.withColumnRenamed("node", "b"), "b")
                 .groupBy(F.col("a").alias("node")).agg(F.min("root").alias("root")))
        # What a node learns is passed on to the root it had before, and every
        # node then takes over the root of its root.
        told = heard.join(known.withColumnRenamed("root", "old"), "node")
        offers = heard.unionByName(told.select(F.col("old").alias("node"), "root")).unionByName(known)
        best = offers.groupBy("node").agg(F.min("root").alias("root"))
        jumps = best.select(F.col("node").alias("root"), F.col("root").alias("next"))
        new = stored(best.join(jumps, "root").select("node", F.col("next").alias("root")), "components")
        changed = new.join(known.withColumnRenamed("root", "old"), "node").where(F.col("root") != F.col("old"))
        known = new
        if changed.isEmpty():
            return known.select("node", F.col("root").alias("component"))
