"""Connected components of large edge tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import stored


def _turn(node: str, step: int) -> Column:
    """The place of a node in this step's order: by id at first, then by a new hash each time."""
    return F.xxhash64(node, F.lit(step)) if step else F.col(node)


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b); the root is the component's smallest node.

    Each step moves every node to its first neighbour and keeps the edges between
    different places. In a random order that about halves a chain, so steps grow
    with the logarithm of the longest one. Groups around their smallest node are
    done after the first step. Only yes or no reaches Spark's driver.
    """
    edges = stored(edges.select("a", "b").filter("a <> b").distinct(), "edges")
    moves: list[DataFrame] = []
    while not moves or not edges.isEmpty():
        step = len(moves)
        both = edges.union(edges.select("b", "a")).withColumn("turn", _turn("b", step))
        first = both.groupBy("a").agg(F.min("turn").alias("turn"), F.min_by("b", "turn").alias("b"))
        moves.append(stored(first.select("a", F.when(F.col("turn") < _turn("a", step), F.col("b")).otherwise(F.col("a")).alias("to")), "moves"))
        ends = moves[-1].select(F.col("a").alias("b"), F.col("to").alias("end"))
        moved = edges.join(moves[-1], "a").join(ends, "b").select(F.col("to").alias("a"), F.col("end").alias("b"))
        edges = stored(moved.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    # Later tables are smaller, so places are followed from the last step back to the first.
    places = moves.pop()
    while moves:
        later = places.select(F.col("a").alias("to"), F.col("to").alias("end"))
        places = moves.pop().join(later, "to", "left").select("a", F.coalesce("end", "to").alias("to"))
    places = stored(places, "places")
    lowest = places.groupBy("to").agg(F.min("a").alias("root"))
    # Stored, so that Spark knows how small it is and needn't shuffle what it is joined with.
    return stored(places.join(lowest, "to").select(F.col("a").alias("node"), "root"), "components")
