"""Connected components of an undirected graph held in a DataFrame.

Alternates two steps until nothing changes: every node links its larger
neighbours to the smallest node it knows, then its smaller neighbours to the
smallest one. Both keep the components as they are and bend them into stars.
No node ever gathers its neighbours in memory: the steps are a minimum per node
and a join, so a hub with many links is only a skewed join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import stored


def _to_smallest(links: DataFrame, larger_side: bool) -> DataFrame:
    """Point neighbours at the smallest node among a node and its neighbours.

    ``links`` has rows (node, other). With ``larger_side`` only neighbours
    larger than the node move; otherwise those not larger, and the node itself.
    """
    smallest = (links.groupBy("node").agg(F.min("other").alias("low"))
                .select("node", F.least("node", "low").alias("low")))
    moved = links.join(smallest, "node")
    if larger_side:
        moved = moved.where(F.col("other") > F.col("node")).select(F.col("other").alias("node"), F.col("low").alias("other"))
    else:
        moved = (moved.where(F.col("other") < F.col("node")).select(F.col("other").alias("node"), F.col("low").alias("other"))
                 .unionByName(smallest.select("node", F.col("low").alias("other"))))
    return moved.where("node <> other").distinct()


def connected_components(edges: DataFrame, a: str, b: str, job: str = "components") -> DataFrame:
    """(node, component) for every node of ``edges``; component is its smallest node.

    Edges with a null end and loops are ignored; repeated edges count once. The
    rounds end when one changes no link; each is written to the shared folder,
    so a lost executor repeats one round at most.
    """
    def both_ways(links: DataFrame) -> DataFrame:
        return links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))

    def fingerprint(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())

    links = stored(edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
                   .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct(), job)
    state = fingerprint(links)
    while True:
        large = _to_smallest(both_ways(links), larger_side=True)
        links = stored(_to_smallest(large, larger_side=False), job)
        before, state = state, fingerprint(links)
        if state == before:
            break
    roots = links.select(F.col("other").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select("node", F.col("other").alias("component")).unionByName(roots)
