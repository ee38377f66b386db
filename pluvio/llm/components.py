"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.tables import join_measured, stored


def components(links: DataFrame) -> DataFrame:
    """node and component for every node of ``links(a, b)``; a component is named by one of its nodes.

    Each round moves every node to the smallest node next to it, and the links along
    with them, until no link is left between different nodes. Nodes are numbers
    without order in the graph (hashes), so a round leaves a fraction of them.
    """
    links = stored(links.where("a != b").distinct(), "links")
    labels = stored(links.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "nodes")
    labels = labels.withColumn("component", F.col("node"))
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        moves = both.groupBy(F.col("a").alias("component")).agg(F.least(F.min("b"), F.col("component")).alias("to"))
        moves = stored(moves, "moves")
        labels = join_measured(labels, moves, ["component"], "left")
        labels = stored(labels.select("node", F.coalesce("to", "component").alias("component")), "labels")
        for end in ("a", "b"):
            moved = join_measured(links.withColumnRenamed(end, "component"), moves, ["component"])
            links = moved.drop("component").withColumnRenamed("to", end)
        links = stored(links.select("a", "b").where("a != b").distinct(), "links")
    return labels
