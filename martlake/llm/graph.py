"""Connected components of links that Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node it is linked to over any number of ``links`` (columns ``a``, ``b``).

    Only nodes with a link to another node are returned.  Each step links every
    node's neighbours to its smallest neighbour, first the larger ones and then
    the smaller ones, until all links point at the smallest node of their
    component.  The number of steps grows with the logarithm of the longest path.
    """
    spark = links.sparkSession

    def towards_least(pairs: DataFrame, larger: bool) -> DataFrame:
        if larger:
            pairs = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = pairs.groupBy(F.col("a").alias("own")).agg(F.least(F.min("b"), F.col("own")).alias("least"))
        moved = pairs.join(least, F.col("a") == F.col("own"))
        if larger:
            return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        return (
            moved.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a != b").distinct()
        )

    pairs = stored(spark, links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        pairs = stored(spark, towards_least(towards_least(pairs, larger=True), larger=False))
