"""Connected components of links between rows, found by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.storage import cut_lineage


def connect(links: DataFrame) -> DataFrame:
    """Link every node to the smallest node that it can reach.

    ``links`` has two long columns of nodes. Returns (node, root) for each node other than a root. Every round first
    links the larger neighbours of a node to its smallest one, then the smaller ones, until nothing changes; the number
    of links never grows, and rounds grow with the logarithm of the longest path.
    """
    first, second = links.columns
    links = links.select(F.greatest(first, second).alias("node"), F.least(first, second).alias("root"))
    links, before = cut_lineage(links.where("node <> root").distinct()), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return links
        before = now
        both = links.union(links.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("least")).withColumn("least", F.least("node", "least"))
        moved = F.col("root").alias("node"), F.col("least").alias("root")
        large = both.where("root > node").join(least, "node").select(*moved)
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").select(*moved)
        links = cut_lineage(small.where("node <> root").union(least).distinct())
