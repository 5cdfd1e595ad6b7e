"""Connected components of a large undirected graph, as DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftlens.llm.storage import stored


def connected_components(edges: DataFrame, job: str) -> DataFrame:
    """Every node of ``edges`` (a long, b long) but the roots, with the least node it can reach.

    Each round points a node's neighbours, and the node itself, at the least of them; the number
    of edges never grows and the graph ends as one star per component.  Minima are combined before
    the shuffle and the joins are ones that Spark can split, so a node with very many neighbours
    is no task of its own.  Returns (node long, root long); an isolated node is not listed.
    """
    now = stored(_oriented(edges.select("a", "b")), job)
    mark = _mark(now)
    while mark[0]:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        moved = both.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
            F.struct(F.col("a").alias("a"), F.col("m").alias("b")),
        )).alias("e")).select("e.*")
        now = stored(_oriented(moved), job)
        before, mark = mark, _mark(now)
        if before == mark:
            break
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _oriented(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _mark(edges: DataFrame) -> tuple:
    """Size and content hash of an edge table; equal marks mean that nothing moved."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
