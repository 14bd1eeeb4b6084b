"""Connected components of a distributed set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfeed.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """For links ``(a long, b long)``: every linked ``node`` with the least node it reaches, ``root``.

    Alternates two steps until nothing changes: each node hands its larger neighbours, then its
    smaller ones, to the least of them. Every chain shortens by a factor in each round, and
    nodes with very many links are only aggregated or joined on, never gathered.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while (now := _signature(edges)) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
        larger = (both.join(least, F.col("a") == F.col("node")).where("b > a")
                  .select(F.col("b").alias("a"), F.least("m", "a").alias("b")))
        larger = stored(larger.distinct(), "links-large")
        least = larger.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
        smaller = (larger.join(least, F.col("a") == F.col("node"))
                   .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                             F.struct(F.col("b").alias("a"), F.col("m").alias("b")))
                                     ).alias("link")).select("link.*").where("a <> b"))
        edges = stored(smaller.distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct())


def _signature(edges: DataFrame) -> tuple:
    # The decimal sum of hashes stands for the set of links, which has no repeats.
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
