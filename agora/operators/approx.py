"""Estimates with bounded memory: distinct counts, heavy hitters, quantiles and samples."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.expressions import calendar_date, seeded_unit
from agora.operators.content import message_lengths
from agora.schema import Tables


def approx_daily_active_users(logs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct users per calendar date by HyperLogLog++ (relative standard deviation ``rsd``).

    Sketches merge map-side, so the shuffle carries one small sketch per date and partition.
    Duplicate log rows do not change a HyperLogLog sketch.
    """
    return (logs.where(F.col("created_at").isNotNull())
            .groupBy(calendar_date("created_at").alias("date"))
            .agg(F.approx_count_distinct("user_id", rsd).alias("approx_active_users")))


def _misra_gries(counters: int):
    """Per-partition Misra-Gries summary of ``topic_id``: at most ``counters`` (id, count) pairs.

    Each Arrow batch is counted, merged into the running summary, and the summary is cut back
    to ``counters`` entries by subtracting the next-largest count, so memory stays bounded by
    the summary plus one batch however many distinct ids a partition holds.
    """
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch["topic_id"].dropna().astype("int64").value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame({"topic_id": summary.index.astype("int64"), "counter": summary.values.astype("int64")})
    return summarize


def approx_heavy_topics(messages: DataFrame, share: float = 0.01, counters: int = 1000) -> DataFrame:
    """Topic ids drawing at least ``share`` of all messages, found with Misra-Gries summaries.

    Summaries of the partitions are added up; an id's summed counter undercounts it by at most
    N / (counters + 1), so every heavy id survives a threshold lowered by that much. The few
    candidates (fewer than 1 / (share - 1 / counters)) are then counted exactly by a broadcast
    semi join, and those at or above the share are reported.
    """
    ids = messages.select("topic_id")
    total = ids.count()
    if total == 0:
        return messages.sparkSession.createDataFrame([], "topic_id bigint, approx_messages bigint")
    summaries = ids.mapInPandas(_misra_gries(counters), "topic_id bigint, counter bigint")
    floor = share * total - total / (counters + 1)
    candidates = (summaries.groupBy("topic_id").agg(F.sum("counter").alias("counter"))
                  .where(F.col("counter") >= F.lit(max(floor, 1.0))).select("topic_id"))
    counted = (ids.join(F.broadcast(candidates), "topic_id", "left_semi")
               .groupBy("topic_id").agg(F.count("*").alias("approx_messages")))
    return counted.where(F.col("approx_messages") >= F.lit(share * total))


def approx_message_length_quantiles(tables: Tables, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of message length per date, by Greenwald-Khanna summaries.

    ``percentile_approx`` returns observed values with rank error at most n / ``accuracy``.
    """
    q = F.percentile_approx("chars", [0.5, 0.9, 0.99], accuracy)
    return (message_lengths(tables).groupBy("date").agg(q.alias("q"))
            .select("date", F.col("q")[0].cast("bigint").alias("p50_chars"),
                    F.col("q")[1].cast("bigint").alias("p90_chars"), F.col("q")[2].cast("bigint").alias("p99_chars")))


def sample_messages_by_day(tables: Tables, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each message with a content row kept independently with probability ``fraction``.

    The coin is a hash of (seed, content_id), so the sample does not depend on partitioning and
    every date is sampled at the same rate.
    """
    rows = message_lengths(tables)
    return (rows.where(seeded_unit(seed, "sample", "content_id") < F.lit(fraction))
            .select("content_id", "date", "topic_id", "message_content"))
