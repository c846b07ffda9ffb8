"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.frames import stored


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every node of ``links`` that is linked to another one.

    ``component`` is the smallest node reachable. Each round ties the larger, then the
    smaller neighbours of every node to its smallest one, until each component is a
    star around its smallest node; the number of rounds grows with the logarithm of
    the component's size. Only minima are taken over a node's neighbours, so a hub of
    any size is aggregated in parts. Nulls, links of a node to itself and repeated
    links are ignored. Each round is written to the shared folder.
    """
    edges = stored(
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("high") != F.col("low")))
        .distinct(),
        "component_links",
    )
    state = None
    while True:
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        larger = both.join(least, "node").where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "high")
        edges = stored(
            smaller.where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
            .union(least).distinct(),
            "component_links",
        )
        # Equal counts and sums of hashes in two rounds mean equal links.
        last, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == last:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                edges.select("low", "low").distinct()
            )
