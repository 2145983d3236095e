"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.staging import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); a component is named by its smallest node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller ones. Each step keeps
    components whole and halves their depth, so long chains take few rounds,
    and a node with very many links is reduced before it is shuffled.
    """
    links = stage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        links = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        links = stage(links, "links")

        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        moved = links.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stage(lowest.withColumnRenamed("low", "b").unionByName(moved).distinct(), "links")

        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
