"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortix.sources.workspace import materialize


def _to_smallest(pairs: DataFrame, label: str) -> DataFrame:
    """Adds ``low``, the smaller of ``a`` and its smallest ``b``.

    The smallest neighbours are written first: the join then reads two plain
    shuffles, so Spark can split a node with very many links.
    """
    low = materialize(pairs.groupBy("a").agg(F.min("b").alias("low")), label)
    return pairs.join(low, "a").withColumn("low", F.least("a", "low"))


def components(links: DataFrame) -> DataFrame:
    """The smallest member of each linked node's component.

    ``links`` has two columns of one orderable type, one row for each link.
    Returns ``node`` and ``root`` for every linked node but the roots themselves.
    Nodes are attached to their smallest neighbour, first all larger and then
    all smaller neighbours in turn, until every node points to its root; this
    takes about log(longest path) steps and keeps the number of links.
    """
    a, b = (F.col(c) for c in links.columns)
    links = materialize(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = materialize(_to_smallest(both, "low").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "links")
        small = _to_smallest(large, "low")
        links = materialize(
            small.select(F.col("b").alias("a"), F.col("low").alias("b")).union(small.select("a", F.col("low").alias("b"))).where("a > b").distinct(), "links"
        )
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
