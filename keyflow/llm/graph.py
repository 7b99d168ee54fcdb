"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from keyflow.llm.documents import stored

#: Links for each file that a turn stores.
FILE_LINKS = 200_000


def _turned(links: DataFrame) -> DataFrame:
    """Links ``a > b`` rewired towards smaller nodes: first past ``b`` to its smallest neighbour, then to the smallest of ``a``."""
    lows = links.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("low"))
    past = links.join(lows, "b", "left").select("a", F.coalesce("low", "b").alias("b"))
    smallest = past.withColumn("low", F.min("b").over(Window.partitionBy("a")))
    moved = F.when(F.col("b") > F.col("low"), F.array("a", "b")).otherwise(F.array("a"))
    return smallest.select(F.explode(moved).alias("a"), F.col("low").alias("b"))


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b`` but those that are their own component.

    ``component`` is the smallest node that can be reached. Links are rewired towards
    smaller nodes, in turn for larger and for smaller neighbours, until every
    component is a star around its smallest node; each turn is stored, and the
    number of turns grows with the logarithm of the component's size.
    """
    def kept(df: DataFrame) -> tuple[DataFrame, dict]:
        """The distinct links, stored, and what tells them from those of another turn."""
        seen = Observation()
        return stored(df.observe(seen, F.count("*").alias("links"), F.sum(
            F.xxhash64("a", "b").cast("decimal(38,0)")).alias("hashes")), "components"), seen.get

    now, after = kept(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct())
    before = None
    while before != after:
        before = after
        # Turns over few links cost by their files.
        now, after = kept(_turned(now).distinct().coalesce(12 + after["links"] // FILE_LINKS))
    return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
