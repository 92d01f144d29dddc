"""Connected components of a large undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def components(links: DataFrame) -> DataFrame:
    """Rows (``node``, ``component``) for every node of ``links`` (long columns
    ``a`` and ``b``); the component is its smallest node.

    In each round every node points to the smallest of itself and its
    neighbours, and the links are redrawn between what their ends point to.
    Each round merges at least every node that is not a local minimum, so the
    links run out after few rounds; the pointers are then followed back.
    """
    rounds = []
    edges = stored(links.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        points = stored(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("to")), "pointers")
        rounds.append(points)
        one = points.select(F.col("node").alias("a"), F.col("to").alias("x"))
        two = points.select(F.col("node").alias("b"), F.col("to").alias("y"))
        edges = stored(edges.join(one, "a").join(two, "b").filter("x <> y")
                       .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = rounds.pop()
    while rounds:
        later = found.select(F.col("node").alias("to"), F.col("to").alias("end"))
        found = rounds.pop().join(later, "to", "left").select("node", F.coalesce("end", "to").alias("to"))
    return found.select("node", F.col("to").alias("component"))
