"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.plans.warehouse import written_once


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a``, ``b``); the root is the component's smallest node.

    Alternates two steps until nothing changes: larger neighbours are tied to a node's smallest
    neighbour, then smaller ones. Each round is written, only minima are aggregated, and the number
    of edges never grows, so neither a large component nor a lost executor is a problem.
    """
    columns = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    edges = written_once(edges.where("a != b").select(*columns).distinct(), "edges")
    state = None
    while (now := _state(edges)) != state:
        state = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = written_once(large.where("a != b").distinct(), "edges")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = small.unionByName(least.withColumnRenamed("least", "b")).where("a != b").distinct()
        edges = written_once(edges, "edges")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())
