"""Connected components of a table of links, without gathering a component anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.session import saved


def connected_components(links: DataFrame) -> DataFrame:
    """For each id in links (a, b) that is not the least of its component: id and component, the least id.

    Alternates two steps until nothing changes: every id hands its larger neighbours to its least
    one, then its smaller neighbours. Long chains shrink fast, and ids with many links are only ever
    counted and joined.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        edges = small.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = saved(edges.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = state
