"""Connected components of links between ids, without collecting them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessflow.llm.tables import stored


def _nearest(links: DataFrame) -> DataFrame:
    """Every id with its smallest neighbour."""
    return links.groupBy("a").agg(F.min("b").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a, b) as (id, component): the smallest id that each linked id reaches.

    Alternates two steps until nothing changes: every id hands its larger, then
    its smaller neighbours to the smallest one. The number of rounds grows with
    the logarithm of a component's size, and rows never exceed the links given.
    """
    current = stored(links.filter("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(_nearest(both), "a").filter("b > a").select(
            F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        low = _nearest(larger)
        smaller = larger.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            low.select("a", F.col("low").alias("b"))).filter("a != b").distinct()
        current = stored(smaller, "links")
        after = tuple(current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if after == before:
            return current.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = after
