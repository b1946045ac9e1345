"""Connected components of a graph of links, by contraction to stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.text import checkpointed


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours to the smallest node around them: the larger ones or those that aren't."""
    turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = links.union(turned) if larger else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    centres = around.groupBy("a").agg(F.least("a", F.min("b")).alias("centre"))
    near = around.join(centres, "a")
    moved = near.where("b > a") if larger else near.union(centres.select("a", F.col("a").alias("b"), "centre"))
    return moved.select(F.col("b").alias("a"), F.col("centre").alias("b")).where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node can reach, for all nodes with links.

    ``links`` has columns a and b of type long; returns node and component.
    Nothing but counts reaches the driver, and a node with very many links
    is only ever summed over.
    """
    links = checkpointed(links.select("a", "b").where("a <> b").distinct())
    state = None
    while True:
        links = checkpointed(_stars(_stars(links, True), False))
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    found = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.union(links.select("b", "b").distinct())
