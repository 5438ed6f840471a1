"""Connected components of a graph given as a table of edges.

Alternates two steps until the edges no longer change.  In the *large* step
each node points its larger neighbours at the smallest node it knows; in the
*small* step it does so with its smaller neighbours.  The edges shrink to stars
around the smallest node of each component within a logarithmic number of
turns.  Each step is one aggregation and one join on the node, so a node with
very many edges is combined before the shuffle and split by the adaptive join.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctflow.llm.tables import stored


def spanning_forest(pairs: Iterable[tuple[list, list]]) -> list[tuple]:
    """The links of ``pairs``, given as lists of both ends, that join what no earlier one joined."""
    parent: dict = {}

    def top(x):
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    links = []
    for xs, ys in pairs:
        for x, y in zip(xs, ys):
            if x != y and (a := top(x)) != (b := top(y)):
                parent[a] = b
                links.append((x, y))
    return links


def _large_step(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_step(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    smallest = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(smallest.select("u", F.col("m").alias("v"))).where("u <> v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges (u, v)`` that is not itself the smallest of its component.

    ``root`` is the smallest node reachable.  Edges may repeat, run either way
    or be loops; those with a null end are ignored.
    """
    edges = edges.select("u", "v").where("u <> v")
    state = None
    while True:
        edges = stored(_small_step(_large_step(edges)), "components")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now
