"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signet.session import Stored, release, store


def _state(links: Stored) -> tuple:
    """A fingerprint of a set of links, to see when a round changes nothing."""
    return tuple(links.df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every end of a link ``a, b``; a component is its smallest id.

    Each round first points the larger neighbours of every document at its
    smallest neighbour, then its smaller ones, until all links point at their
    component's smallest id. Only minima are gathered per document, and they are
    stored before links are joined to them, so Spark can split the links of a
    document with very many. Ends must not be null.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now = store(links.where("a != b").distinct(), "links")
    before = None
    while (state := _state(now)) != before:
        before = state
        both = now.df.unionAll(now.df.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = store(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m")), "least")
        large = both.join(least.df, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = store(large.where("a != b").distinct(), "large")
        lower = store(large.df.groupBy("a").agg(F.min("b").alias("m")), "lower")
        small = large.df.join(lower.df, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        after = store(small.unionAll(lower.df.select("a", F.col("m").alias("b"))).distinct(), "links")
        for table in (now, least, large, lower):
            release(table)
        now = after
    stars = now.df.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.unionAll(stars.select(F.col("component").alias("id"), "component").distinct())
