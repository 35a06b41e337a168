"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.session import ScratchTables


def connected_components(links: DataFrame, scratch: ScratchTables, name: str) -> DataFrame:
    """(node, component) for every node of the links (a, b); the component is its smallest node.

    Rounds of two steps bring every node next to the smallest one of its
    component. First each node passes the smallest node it knows to its larger
    neighbours, then to its smaller ones; the number of rounds grows with the
    logarithm of the graph's size. Minima are aggregated before the shuffle and
    no neighbour list is ever gathered, so a node with very many links is no
    burden on one task. Loops and repeated links are harmless.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges = scratch.store(edges, f"{name}-0")
    before, k = None, 0
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(lowest, "a")
        edges = smaller.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        edges = edges.unionByName(lowest.select("a", F.col("m").alias("b"))).distinct()
        k += 1
        edges = scratch.store(edges, f"{name}-{k}")
        scratch.drop(f"{name}-{k - 1}")
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
