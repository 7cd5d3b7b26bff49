"""Dealing documents into shards of near-equal size, equal texts together.

Longest-processing-time scheduling: units go from the largest to the smallest to the least loaded
shard. Every group of equal texts above a small share of a shard is a unit of its own; smaller groups
are bundled by the hash of their text into a fixed number of units. So the heap sees a number of units
that depends on the shard count only, however many documents there are.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUNDLES_PER_SHARD = 1024
OVERHEAD_BYTES = 16
LEAST_RUNS = 64
ROWS_PER_RUN = 1 << 18


def least_loaded(sizes: list[tuple[int, int]], shards: int) -> dict[int, int]:
    """The shard of each (unit, size): largest first, to the least loaded shard, ties to the lower number."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for unit, size in sorted(sizes, key=lambda each: (-each[1], each[0])):
        load, shard = loads[0]
        placed[unit] = shard
        heapq.heapreplace(loads, (load + size, shard))
    return placed


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text",
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """The shard of every document: ``key``, the columns of ``keep``, ``size``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes plus ``OVERHEAD_BYTES``; a null text has no bytes, and null texts
    count as equal. ``slot`` numbers a shard's documents from 0 without gaps. Repeated rows stay. A group
    larger than a shard's fair share stays whole and has a shard nearly to itself.
    """
    bundles = BUNDLES_PER_SHARD * shards
    sized = docs.select(
        key, *keep, F.xxhash64(text, F.col(text).isNull()).alias("_text"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + F.lit(OVERHEAD_BYTES)).cast("bigint").alias("size"))
    groups = sized.groupBy("_text").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    total, rows = groups.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.sum("rows"), F.lit(0))).first()
    # At most ``bundles`` groups can hold a part in ``bundles`` of all bytes each.
    alone = F.col("size") * bundles >= total
    bundle = F.pmod("_text", F.lit(bundles))
    units = sorted(tuple(row) for row in groups.select(
        alone.alias("alone"), F.when(alone, F.col("_text")).otherwise(bundle).alias("unit"), "size")
        .groupBy("alone", "unit").agg(F.sum("size").alias("size")).collect())
    placed = least_loaded([(place, size) for place, (_, _, size) in enumerate(units)], shards)
    table = docs.sparkSession.createDataFrame(
        [(single, unit, placed[place]) for place, (single, unit, _) in enumerate(units)],
        "_alone boolean, _unit bigint, _shard int")
    singles = table.where("_alone").select(F.col("_unit").alias("_text"), F.col("_shard").alias("_single"))
    bundled = table.where("NOT _alone").select(F.col("_unit").alias("_bundle"), F.col("_shard").alias("_bundled"))
    dealt = (sized.withColumn("_bundle", bundle)
             .join(F.broadcast(singles), "_text", "left").join(F.broadcast(bundled), "_bundle", "left")
             .select(key, *keep, "size", F.coalesce("_single", "_bundled").alias("shard")))
    return _number_slots(dealt, key, max(LEAST_RUNS, rows // ROWS_PER_RUN))


def _number_slots(dealt: DataFrame, key: str, runs: int) -> DataFrame:
    """Number each shard's rows from 0: within runs cut by the key's hash, plus the rows of earlier runs."""
    cut = dealt.withColumn("_run", F.pmod(F.xxhash64(key), F.lit(runs)))
    before = Window.partitionBy("shard").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (cut.groupBy("shard", "_run").agg(F.count("*").alias("_rows"))
               .select("shard", "_run", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")))
    place = F.row_number().over(Window.partitionBy("shard", "_run").orderBy(key)) - 1
    return (cut.withColumn("_place", place).join(F.broadcast(offsets), ["shard", "_run"])
            .withColumn("slot", (F.col("_before") + F.col("_place")).cast("bigint")).drop("_run", "_before", "_place"))
