"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloader.llm.storage import stored


def _ranked(node: Column) -> Column:
    """A node with a hash before it: the order of nodes is random, so long chains shrink fast."""
    return F.struct(F.xxhash64(node).alias("rank"), node.alias("node"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (columns ``a`` and ``b``, long); one root for each component.

    Every round merges each node into the first node, in random order, among
    itself and its neighbours, and keeps the links between merged nodes. The
    number of rounds grows with the logarithm of the longest chain. Only one
    count a round reaches the driver. Null ends are ignored.
    """
    links = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    merged = []
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(_ranked(F.col("b"))).alias("first"))
        parents = stored(first.select(F.col("a").alias("node"), F.least("first", _ranked(F.col("a")))["node"].alias("parent")), "parents")
        merged.append(parents)
        for end in ("a", "b"):
            links = links.join(parents.select(F.col("node").alias(end), F.col("parent").alias(f"{end}_parent")), end)
        ends = F.least("a_parent", "b_parent").alias("a"), F.greatest("a_parent", "b_parent").alias("b")
        links = stored(links.where("a_parent <> b_parent").select(*ends).distinct(), "links")
    if not merged:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = merged.pop().withColumnRenamed("parent", "root")
    while merged:
        later = roots.select(F.col("node").alias("parent"), "root")
        roots = merged.pop().join(later, "parent", "left").select("node", F.coalesce("root", "parent").alias("root"))
    return roots
