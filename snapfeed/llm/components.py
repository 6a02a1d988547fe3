"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """Give every linked id its component's smallest id: ``id``, ``component``.

    ``links`` holds pairs ``a``, ``b``. Two steps alternate until nothing
    changes: each id hands its larger, then its smaller neighbours to its
    smallest neighbour. Paths at least halve in a round, the number of rows
    never grows, and each round is a checkpoint, so a lost executor costs
    one round at most.
    """
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    edges = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where("a <> b").distinct().checkpoint())
    before = None
    while True:
        mirrored = edges.select(both.alias("e")).select("e.*")
        least = mirrored.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        edges = (mirrored.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .where("a <> b").distinct())
        least = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = (edges.join(least, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
                 .select("e.*").where("a <> b").distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    # Every edge now leads from an id to the smallest of its component.
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
