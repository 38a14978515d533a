"""Connected components of a graph that is far larger than one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca.llm.lineage import cut

#: So many edges at most are kept in one partition, where Spark needs no shuffles to bring them together.
FEW_EDGES = 200_000


def _point_to_least(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Move the edges of every node to its least neighbour: those to larger nodes, or those to smaller ones."""
    if both_ways:
        around = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        around = around.withColumnsRenamed({"high": "node", "low": "other"})
    else:
        around = edges.withColumnsRenamed({"high": "node", "low": "other"})
    least = around.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    joined = around.join(least, "node")
    if both_ways:
        moved = joined.filter(F.col("other") > F.col("node")).select(F.col("other").alias("high"), F.col("least").alias("low"))
    else:
        moved = joined.select(F.col("other").alias("high"), F.col("least").alias("low")).unionByName(
            least.select(F.col("node").alias("high"), F.col("least").alias("low"))
        )
    return moved.filter(F.col("high") != F.col("low")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """The least node that each node of ``edges`` (``high`` > ``low``) can reach: ``node``, ``component``.

    Alternates two moves, both of which keep the components: every node ties
    its larger neighbours, then its smaller ones, to its least neighbour. The
    number of turns grows with the logarithm of the graph, not with the length
    of its chains. Nodes without an edge are not in the result.
    """

    def state(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())

    edges = cut(edges.select("high", "low").distinct())
    before, now = None, state(edges)
    while now != before:
        if now[0] <= FEW_EDGES:
            edges = edges.coalesce(1)
        edges = cut(_point_to_least(_point_to_least(edges, both_ways=True), both_ways=False))
        before, now = now, state(edges)
    tied = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    heads = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return tied.unionByName(heads)
