"""Connected components of a link table, by alternating star contractions.

Each step points every node's neighbours at the smallest of them, first the
larger neighbours, then the smaller ones, until every node points at its
component's smallest node. Steps are grouped minima and joins, so a node with
very many links is summed before the shuffle and split in the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.store import staged


def stars(links: DataFrame) -> DataFrame:
    """One contraction of the links (a, b), a > b; returns links of the same form."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    lowest = large.groupBy("a").agg(F.min("b").alias("low"))
    small = large.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return small.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()


def components(pairs: DataFrame) -> DataFrame:
    """node, component (its smallest member) of each node that ``pairs`` (a, b) link.

    Pairs with a null end or of a node with itself link nothing.
    """
    ordered = pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = staged(ordered.distinct(), "links"), None
    while True:
        mark = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == before or not mark[0]:
            break
        links, before = staged(stars(links), "links"), mark
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
