"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.tables import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``root`` for every linked node, where ``root`` is the smallest node it reaches.

    ``links`` has two integer columns ``a`` and ``b``.  Each step moves links to smaller
    neighbours until only stars are left.  Minima are combined before the shuffle, and written
    before they are joined: Spark splits a hot key only where neither side of a join is the
    aggregate itself.  So a node may have any number of links.
    """
    star = staged(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    state = F.struct(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")))
    before = star.select(state).first()[0]
    while True:
        both = star.union(star.select("v", "u"))
        least = staged(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), "least-neighbours")
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = staged(large, "large-stars")
        low = staged(large.groupBy("u").agg(F.min("v").alias("m")), "least-neighbours")
        small = large.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        star = staged(small.union(low).distinct(), "links")
        after = star.select(state).first()[0]
        if after == before:
            return star.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                star.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        before = after
