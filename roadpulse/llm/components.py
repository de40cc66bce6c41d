"""Connected components of a large graph, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.common import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b), ``root`` being its component's smallest node.

    Alternates two steps until nothing changes: every node passes the smallest
    neighbour it knows to its larger neighbours, then to its smaller ones.
    The number of rounds grows with the logarithm of a component's size.  The
    smallest neighbour comes from an aggregate that is joined back, so a node
    with very many links stays spread over many tasks.  Nodes are not null;
    an empty graph gives an empty table.
    """
    links = links.where("a != b")
    edges = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _star(both).where("a != b").distinct()
        edges = _star(edges).unionByName(edges.groupBy("a").agg(F.min("b").alias("b")))
        edges = checkpointed(edges.where("a != b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _star(edges: DataFrame) -> DataFrame:
    """Link each neighbour b of a node a to the smallest of a and its neighbours, larger node first."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    linked = edges.join(least, "a").where("b != least")
    return linked.select(F.greatest("b", "least").alias("a"), F.least("b", "least").alias("b"))
