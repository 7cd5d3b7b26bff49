"""Connected components of a graph given by its links, as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.session import work_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that later steps and lost executors read it there."""
    work_dir(df.sparkSession)
    return df.checkpoint()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Each linked node with the smallest node of its component: ``node`` and ``root``.

    Alternates two steps until the links stay the same: every node points its larger neighbours, then
    its smaller ones, to its smallest neighbour. The number of turns grows with the logarithm of the longest path.
    """
    now = stored(links.where(F.col(left) != F.col(right))
                 .select(F.greatest(left, right).alias("node"), F.least(left, right).alias("root")).distinct())
    mark = None
    while True:
        both = now.unionByName(now.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("_least")).select(
            "node", F.least("node", "_least").alias("_least"))
        larger = (both.join(least, "node").where("root > node")
                  .select(F.col("root").alias("node"), F.col("_least").alias("root")).distinct())
        least = larger.groupBy("node").agg(F.min("root").alias("_least"))
        joined = larger.join(least, "node")
        now = stored(joined.where("root != _least").select(F.col("root").alias("node"), F.col("_least").alias("root"))
                     .unionByName(least.withColumnRenamed("_least", "root")).distinct())
        before, mark = mark, now.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if mark == before:
            return now
