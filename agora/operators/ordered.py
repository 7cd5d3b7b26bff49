"""Per-key ordered operations (neighbour rows, running counts) that survive one huge key.

``Window.partitionBy(user)`` puts every row of a user in one task; a shared account holding a
third of all logs would make that one task hold a third of the data. Here rows are windowed
per ``(key, bucket)``, and the links between consecutive buckets of a key go through a
per-bucket summary. The bucket adapts to the key (:func:`time_bucket`): the few hot keys
split by the minute of their timestamp, so one window group holds one minute of one key and
the key's summary is bounded by the minutes in the time span; every other key stays whole
(its bucket is NULL) and needs no summary. The results equal the plain per-key window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def minute_bucket(ts: str | Column) -> Column:
    """Whole minutes since 1970-01-01 of a zone-free timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return ((F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("bigint") * 24
             + F.hour(c).cast("bigint")) * 60 + F.minute(c).cast("bigint"))


def time_bucket(key: str, ts: str, hot: list) -> Column:
    """The window bucket of a row: the timestamp's minute for a key of ``hot``, else NULL.

    A key outside ``hot`` holds at most a fair partition's share of rows (see
    :func:`agora.operators.skew.hot_keys`), so its whole history fits one window group.
    """
    if not hot:
        return F.lit(None).cast("bigint")
    return F.when(F.col(key).isin(hot), minute_bucket(ts))


def with_neighbours(df: DataFrame, key: str, order: list[str], values: list[str],
                    bucket: str = "_bucket") -> DataFrame:
    """Add ``prev`` and ``next``: structs of ``order + values`` of the key's neighbouring rows.

    ``order`` must be unique within a key. ``df`` must carry the ``bucket`` column, within a key
    a non-decreasing function of ``order`` (for instance :func:`time_bucket` of the timestamp)
    or NULL in all its rows.
    """
    fields = list(dict.fromkeys(order + values))
    row = F.struct(*fields)
    local = Window.partitionBy(key, bucket).orderBy(*order)
    rows = df.select("*", F.lag(row).over(local).alias("_prev_local"), F.lead(row).over(local).alias("_next_local"))
    summary = df.where(F.col(bucket).isNotNull()).groupBy(key, bucket).agg(F.min(row).alias("_first"), F.max(row).alias("_last"))
    across = Window.partitionBy(key).orderBy(bucket)
    links = summary.select(key, bucket, F.lag("_last").over(across).alias("_prev_bucket"),
                           F.lead("_first").over(across).alias("_next_bucket"))
    return (rows.join(links, [key, bucket], "left")
            .withColumn("prev", F.coalesce("_prev_local", "_prev_bucket"))
            .withColumn("next", F.coalesce("_next_local", "_next_bucket"))
            .drop("_prev_local", "_next_local", "_prev_bucket", "_next_bucket"))


def running_count(df: DataFrame, key: str, order: list[str], flag: str, out: str,
                  bucket: str = "_bucket") -> DataFrame:
    """Add ``out``: the number of rows of the key up to and including this one where ``flag`` holds."""
    local = Window.partitionBy(key, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    as_int = F.col(flag).cast("bigint")
    rows = df.withColumn("_local", F.sum(as_int).over(local))
    totals = df.where(F.col(bucket).isNotNull()).groupBy(key, bucket).agg(F.sum(as_int).alias("_total"))
    before = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(key, bucket, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    return (rows.join(offsets, [key, bucket], "left")
            .withColumn(out, F.coalesce("_offset", F.lit(0)) + F.col("_local"))
            .drop("_local", "_offset"))
