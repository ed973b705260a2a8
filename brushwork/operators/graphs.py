"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brushwork.session import stored

#: The edges of one node are dealt over so many parts, so that a node with very many does not fill one task.
PARTS = 32


def with_least(edges: DataFrame) -> DataFrame:
    """Add to each edge (a, b) the smallest b of all edges from a, as `least`."""
    dealt = edges.select("a", "b", F.pmod(F.xxhash64("b"), F.lit(PARTS)).alias("part"))
    per_part = dealt.groupBy("a", "part").agg(F.min("b").alias("least"))
    whole = per_part.groupBy("a").agg(F.min("least").alias("least"), F.collect_list("part").alias("parts"))
    return dealt.join(whole.select("a", "least", F.explode("parts").alias("part")), ["a", "part"]).select("a", "b", "least")


def _ordered(edges: DataFrame) -> DataFrame:
    """Distinct edges with the larger node first, without loops."""
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def connected(edges: DataFrame) -> DataFrame:
    """The smallest member of each node's component: node and component, for nodes with an edge to another.

    `edges` has a and b. Every round links each node's larger neighbours, then
    its smaller ones, to the smallest node around it, which ends with one star
    per component after a number of rounds that grows with the logarithm of
    its size. Each round's edges are written and read again.
    """
    edges = stored(_ordered(edges), "edges")
    before = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = with_least(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))))
        larger = both.where("b > a").select(F.col("b").alias("a"), F.least("least", "a").alias("b"))
        smaller = with_least(_ordered(larger))
        ends = F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))
        edges = stored(_ordered(smaller.select(F.inline(ends))), "edges")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
