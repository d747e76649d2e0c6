"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylens.llm.text import shared_table


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) is connected to:
    node, component.

    Edges are rewired to ever smaller neighbours until every node points at
    the smallest of its component. Each step is a grouped minimum and a join;
    no node's neighbours are gathered in one place. Steps grow with the
    logarithm of the longest path, and each is written to the shared folder.
    """
    edges = shared_table(edges.where("a != b").selectExpr("greatest(a, b) a", "least(a, b) b").distinct(), "edges")
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.join(least, "a").where("b > a").selectExpr("b a", "least b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        new = shared_table(small.selectExpr("b a", "least b").union(least.select("a", "least"))
                           .where("a != b").distinct(), "edges")
        if new.exceptAll(edges).isEmpty() and edges.exceptAll(new).isEmpty():
            return new.selectExpr("a node", "b component").union(new.selectExpr("b", "b").distinct())
        edges = new
