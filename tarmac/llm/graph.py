"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it can reach) for links ``a``, ``b``.

    Alternates two steps until nothing changes: every node points its larger
    neighbours, then its smaller ones, at the smallest node it knows. The
    number of rounds grows with the logarithm of the longest path.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a")).toDF("node", "near")
        least = both.groupBy("node").agg(F.min("near").alias("low"))
        low = F.least("node", "low")
        larger = (both.join(least, "node").where("near > node").select(F.col("near").alias("a"), low.alias("b"))
                  .where("a <> b").distinct())
        smallest = larger.groupBy("a").agg(F.min("b").alias("low"))
        links = stored(larger.join(smallest, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x"))
            .select("x.*").where("a <> b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
