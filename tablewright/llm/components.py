"""Connected components of a link table, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tablewright.runtime import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two columns of node ids; direction, repeats, self-links and rows with a
    null don't matter. Returns ``node, component`` for every node with a link to another.

    Each round hangs all neighbours of a node under the smallest of them, first the larger
    ones, then the smaller ones (the "two-phase star" scheme). Links never grow in number,
    only minima are aggregated, and the end is one star per component.
    """
    a, b = links.columns
    edges = materialize(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct())
    state = _state(edges)
    while state[0]:
        edges = materialize(_hang_smaller(_hang_larger(edges)))
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))


def _hang_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("lo", "hi")).toDF("at", "other")
    least = both.groupBy("at").agg(F.min("other").alias("least"))
    return (both.where("other > at").join(least, "at")
            .select(F.col("other").alias("hi"), F.least("at", "least").alias("lo")).distinct())


def _hang_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("hi").agg(F.min("lo").alias("least"))
    moved = edges.join(least, "hi").where("lo > least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
    return moved.union(least).distinct()


def _state(edges: DataFrame) -> tuple:
    """Count and checksum: equal for two rounds only when nothing moved."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())
