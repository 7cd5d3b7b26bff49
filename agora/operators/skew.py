"""Joins that stay balanced when a single key holds a large share of the rows.

A shared anonymous account or a pinned topic can hold a third of a table. A plain shuffle join
sends all of that key's rows to one task. Here the few keys whose row count exceeds one shuffle
partition's fair share are found first (a bounded list: at most one key per partition can exceed
it), their rows join a broadcast of the matching rows of the other side without moving, and only
the remaining rows are shuffled. Results are exact; only the physical split changes.
"""

from __future__ import annotations

from math import ceil

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TASK_ROWS = 500_000  # rows of one table that a task holds by key, about


def task_count(df: DataFrame, rows: int) -> int:
    """Tasks for ``rows`` rows dealt out by key: enough for every core, and for at most about ``TASK_ROWS`` rows each."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(ceil(rows / TASK_ROWS), min(2 * cores, ceil(rows * 10 / TASK_ROWS)), 1)


def spread(df: DataFrame, key: str, rows: int | None = None) -> DataFrame:
    """Deal ``df`` out by ``key`` so that a task's rows, and so its memory, stay bounded while the table grows.

    Adaptive execution merges shuffle partitions by their compressed size, and ids compress so well that one task would hold
    many millions of them. Partitions of a given number are not merged. ``rows`` is the row count if known; both sides of a join
    take the same one. Rows are not counted by key first, which saves memory where few repeat; keys with a large share belong to :func:`hot_keys`.
    """
    return df.repartition(task_count(df, df.count() if rows is None else rows), key)


def hot_keys(df: DataFrame, key: str, min_rows: int = 100_000, max_keys: int | None = None) -> list:
    """Keys of ``df`` holding more rows than a fair shuffle partition and at least ``min_rows``.

    The returned list is bounded by the shuffle partition count (``max_keys`` defaults to it),
    since only that many keys can each exceed ``total / partitions`` rows.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    max_keys = max_keys or parts
    # One row per key; kept for the two small actions below so the table is scanned once.
    counts = df.where(F.col(key).isNotNull()).groupBy(key).count().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total = counts.agg(F.sum("count")).first()[0] or 0
        threshold = max(total / max(parts, 1), min_rows)
        rows = (counts.where(F.col("count") > F.lit(threshold))
                .orderBy(F.desc("count")).limit(max_keys).collect())
    finally:
        counts.unpersist()
    return [r[0] for r in rows]


def join_hot_split(big: DataFrame, small: DataFrame, key: str, how: str = "inner",
                   hot: list | None = None, rows: int | None = None) -> DataFrame:
    """``big.join(small, key, how)`` with the rows of ``hot`` keys joined by broadcast.

    ``small`` must hold few rows per key (a dimension table keyed by ``key``), so its hot part
    is at most ``len(hot)`` times that many rows. Supports inner, left, left_semi and left_anti.
    With ``rows`` the rest of ``big`` is dealt out as by :func:`spread`, and ``small`` comes dealt out by the same number.
    """
    if not hot:
        return (big if rows is None else spread(big, key, rows)).join(small, key, how)
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    hot_part = big.where(is_hot).join(F.broadcast(small.where(is_hot)), key, how)
    cold = big.where(~is_hot)
    cold_part = (cold if rows is None else spread(cold, key, rows)).join(small.where(~is_hot), key, how)
    return hot_part.unionByName(cold_part)
