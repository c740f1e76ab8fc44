"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shelfrank.llm.text import saved


def _smallest_neighbour(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a").agg(F.min("b").alias("root"))


def _state(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """One row (node, root) for each node that has a link; root is the component's smallest node.

    Each step points every node at the smallest node it can see, first across
    its larger neighbours, then across its smaller ones, so that a component
    becomes a star in a number of steps that grows with the logarithm of its
    size.  Only links move between tasks; nothing is gathered on the driver.
    Links with a null end and links from a node to itself are ignored.
    """
    pairs = links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
    pairs = saved(pairs.where("a is not null and b is not null and a > b").distinct())
    state = _state(pairs)
    while state[0]:
        both = pairs.union(pairs.select("b", "a"))
        roots = _smallest_neighbour(both).select("a", F.least("a", "root").alias("root"))
        large = (both.join(roots, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("root").alias("b")).distinct())
        roots = _smallest_neighbour(large)
        small = large.join(roots, "a").select(
            F.explode(F.array(F.struct("a", "root"), F.struct(F.col("b").alias("a"), "root"))).alias("pair"))
        pairs = saved(small.select(F.col("pair.a").alias("a"), F.col("pair.root").alias("b"))
                      .where("a > b").distinct())
        before, state = state, _state(pairs)
        if before == state:
            break
    stars = pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.union(stars.select("root", "root").distinct())
