"""Connected components by alternating large-star and small-star steps.

Each step replaces the edges around a node by a star whose centre is the
smallest node in reach. Alternating the two forms shrinks every component to a
single star around its smallest node in a logarithmic number of rounds. Steps
are joins and minimum aggregations on edges, so a node with millions of
neighbours is combined on each task first and its join partition can be split.
The rounds end as soon as all edges form such stars, as each costs several
shuffles however few edges there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.sources.storage import written


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node around it."""
    both = edges.union(edges.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
    smallest = both.groupBy("node").agg(F.least("node", F.min("parent")).alias("centre"))
    return (
        both.join(smallest, "node")
        .where(F.col("parent") > F.col("node"))
        .select(F.col("parent").alias("node"), F.col("centre").alias("parent"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("node").agg(F.min("parent").alias("centre"))
    return (
        edges.join(smallest, "node")
        .select(F.explode(F.array("node", "parent")).alias("node"), F.col("centre").alias("parent"))
        .where("node <> parent")
        .distinct()
    )


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node has one parent, and no parent has one itself."""
    ends = edges.select(F.posexplode(F.array("node", "parent")).alias("is_parent", "id"))
    parents = ends.groupBy("id").agg(F.sum(1 - F.col("is_parent")).alias("parents"), F.max("is_parent").alias("is_parent"))
    return parents.where("parents + is_parent > 1").agg(F.count(F.lit(1))).first()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest member) for each linked node but the smallest.

    ``links`` has two columns of node ids, in any direction; rows with a NULL
    and loops are ignored. No links give no rows.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent"))
    edges = written(edges.where(f"`{a}` <> `{b}`").distinct(), "component_edges")
    while not _are_stars(edges):
        edges = written(_small_star(_large_star(edges)), "component_edges")
    return edges.select("node", F.col("parent").alias("component"))
