"""Connected components of a graph that is spread over a cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.sizing import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id of the edges (a, b); a component is its smallest id.

    Each round links all larger neighbours of an id, then all smaller ones, to
    the smallest neighbour known. The number of rounds grows with the logarithm
    of the longest path. Neighbours are never gathered in one row, and rounds
    are cut by checkpoints. Ids must not be null.
    """
    links = stored(edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
             .where("high <> low").distinct())
    while True:
        both = links.union(links.select("low", "high")).toDF("id", "other")
        least = both.groupBy("id").agg(F.least(F.min("other"), F.first("id")).alias("least"))
        larger = (both.where("other > id").join(least, "id").select(F.col("other").alias("high"), F.col("least").alias("low"))
                  .distinct())
        lowest = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = stored(larger.join(lowest, "high")
                   .select(F.explode(F.array(F.struct(F.col("high"), F.col("least").alias("low")),
                                             F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("x"))
                   .select("x.high", "x.low").where("high <> low").distinct())
        state = lambda df: df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        done = state(smaller) == state(links)
        links = smaller
        if done:
            break
    roots = links.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("id"), F.col("low").alias("component")).union(roots)
