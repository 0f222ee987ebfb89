"""Connected components of a graph that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darna.session import materialize, release


def _towards_least(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Link every ``v`` next to ``u`` to the least node around ``u``."""
    return edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node of the undirected ``edges`` (u, v): columns node and component.

    A component is named by its least node.  Nulls and links of a node to
    itself make no link; a node that occurs in neither column isn't listed.

    Alternating star operations link every node to the least node around it
    until nothing changes, in a number of rounds that grows with the logarithm
    of a component's size.  Minima are taken before the shuffle, and a node
    with very many neighbours is split as a skewed join.
    """
    edges = edges.select("u", "v").where("u <> v")
    now, state = materialize(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links"), None
    while True:
        now_state = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now_state == state:
            break
        state = now_state
        # Large star: the neighbours above u move to the least node of u's neighbourhood.
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = materialize(_towards_least(both.where("v > u"), least).distinct(), "links")
        # Small star: u and its neighbours below move to the least of them.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = materialize(_towards_least(large, least).unionByName(least.withColumnRenamed("m", "v")).where("u <> v").distinct(), "links")
        release(now, large)
        now = small
    roots = now.select(F.col("v").alias("node"), F.col("v").alias("component"))
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots).distinct()
