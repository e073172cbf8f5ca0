"""Connected components of a large graph by alternating star contractions.

Each round points the neighbours of a node at the smallest node nearby, first
the larger neighbours and then the smaller ones, until every node points
straight at the smallest node of its component.  The number of rounds grows
with the logarithm of the graph, and no component is gathered in one task:
minima are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardscope.llm.corpus import materialise


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Point each node's larger neighbours at its smallest neighbour (or itself)."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return (both.where("b > a").join(smallest, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours at the smallest of them; edges run downwards."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every linked node but the roots themselves.

    ``links`` has two columns of node ids in any direction; loops, repeated
    links and links with a missing end are ignored.  ``root`` is the smallest
    id of the component.
    """
    x, y = (F.col(f"`{c}`") for c in links.columns[:2])
    edges = materialise(links.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b"))
                        .where(x.isNotNull() & y.isNotNull() & (x != y)).distinct())
    before = _checksum(edges)
    while before[0]:
        edges = materialise(_small_star(_large_star(edges)))
        after = _checksum(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
