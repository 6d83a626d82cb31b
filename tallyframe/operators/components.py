"""Connected components of a graph kept as a Spark table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.joins import join_dimension
from tallyframe.operators.lineage import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node: ``root`` is the smallest node it can reach.

    ``links`` has the bigint columns ``a`` and ``b``, each link once or more, in any direction.
    Every pass points the larger neighbours of a node, then its smaller ones, at the smallest
    node near it.  Links that reach a fixed state form one star per component; the number of
    passes grows with the logarithm of the longest chain.
    """

    def least(pairs: DataFrame) -> DataFrame:
        return cut_lineage(pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("least")))

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    before, now = None, state(links)
    while now != before:
        both = links.union(links.select("b", "a"))
        large = join_dimension(both, least(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = cut_lineage(large.where("a > b").distinct())
        near = join_dimension(large, least(large), "a")
        small = near.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        links = cut_lineage(small.where("a > b").distinct())
        before, now = now, state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
