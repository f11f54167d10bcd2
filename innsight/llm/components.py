"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.frames import checkpointed


def smallest_neighbour(edges: DataFrame) -> DataFrame:
    """`edges` (a, b) with `least`: the smallest of a and its neighbours."""
    least = edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.min("a")).alias("least"))
    return edges.join(least, F.col("a") == F.col("node")).select("a", "b", "least")


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge: `node` and `component`, the smallest node of its component.

    `edges` has two columns of one type. Large-star and small-star steps alternate: each links neighbours to the
    smallest node they can see, until every component is a star around its smallest node. The number of steps
    grows with the logarithm of the component's size, and each is a join of the edges with one row per node, so
    no component has to fit in a task.
    """
    a, b = edges.columns
    edges = checkpointed(edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct())
    seen = None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = smallest_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
        small = smallest_neighbour(down)
        edges = checkpointed(
            small.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(small.select("a", F.col("least").alias("b")))
            .where("a <> b").distinct()
        )
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
