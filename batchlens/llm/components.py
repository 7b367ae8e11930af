"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.llm.stored import stored


def connected_components(links: DataFrame, name: str) -> DataFrame:
    """For links (``a``, ``b``), the smallest reachable value (``root``) of each value (``node``) but the roots.

    Every round links each value's larger neighbours, then its smaller ones, to its smallest neighbour.
    The links stay as many as before at most, and after a number of rounds that grows with the
    logarithm of the values they all point straight to a root.  Each round is written as a table.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), name)
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a")
        small = small.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").union(smallest.select("a", F.col("m").alias("b")))
        links = stored(small.distinct(), name)
        new = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = new
