"""Consecutive surrogate keys and running figures in a global order, without a single-task sort.

``row_number()`` over an unpartitioned window numbers every row in one task, and
``monotonically_increasing_id`` leaves gaps that depend on the partitioning. Instead the first
order column's approximate quantiles cut the rows into ordered buckets (equal values always
share a bucket), rows are numbered within their bucket, and each bucket adds the total of the
buckets before it. The offsets table has one row per bucket (bounded by the shuffle partition
count), so it is broadcast. Results equal the global ones and do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agora.functions.expressions import wall_micros
from agora.operators.skew import task_count

TASK_BUCKETS = 8  # on average, so that tasks get similar shares


def max_id(df: DataFrame, column: str) -> int:
    """The largest value of ``column``, 0 for an empty table."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def _as_number(df: DataFrame, column: str) -> Column:
    kind = df.schema[column].dataType
    if isinstance(kind, T.TimestampNTZType):
        return wall_micros(column).cast("double")
    if isinstance(kind, T.TimestampType):
        return F.unix_micros(column).cast("double")
    if isinstance(kind, T.DateType):
        return F.datediff(F.col(column), F.lit("1970-01-01").cast("date")).cast("double")
    return F.col(column).cast("double")


def _bucketed(df: DataFrame, order_by: str, buckets: int) -> DataFrame:
    keyed = df.withColumn("_order_num", _as_number(df, order_by))
    cuts = keyed.approxQuantile("_order_num", [i / buckets for i in range(1, buckets)], 1.0 / (4 * buckets))
    cuts = sorted(set(float(c) for c in cuts))
    if not cuts:
        return keyed.drop("_order_num").withColumn("_bucket", F.lit(0))
    splits = [float("-inf")] + cuts + [float("inf")]
    return (Bucketizer(splits=splits, inputCol="_order_num", outputCol="_bucket", handleInvalid="keep")
            .transform(keyed).drop("_order_num").withColumn("_bucket", F.col("_bucket").cast("int")))


def _order(order_by: str | list[str]) -> list[str]:
    return [order_by] if isinstance(order_by, str) else list(order_by)


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    return max(buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def running_counts(df: DataFrame, order_by: str | list[str], flags: dict[str, Column | None],
                   buckets: int | None = None, rows: int | None = None) -> DataFrame:
    """Add one running count per entry of ``flags``, all from one bucketing of the rows.

    Each output column counts the rows up to and including this one, in ``order_by`` order,
    where its flag holds; a flag of None counts every row, which gives the row's 1-based rank.
    With ``rows``, the row count, there are enough buckets and tasks for each task to sort a bounded number of rows.
    """
    order = _order(order_by)
    names = list(flags)
    tasks = None if rows is None else task_count(df, rows)
    buckets = buckets or (tasks and tasks * TASK_BUCKETS)
    numbered = df
    for i, name in enumerate(names):
        flag = flags[name]
        numbered = numbered.withColumn(f"_flag{i}", (flag if flag is not None else F.lit(True)).cast("bigint"))
    numbered = _bucketed(numbered, order[0], _bucket_count(df, buckets))
    dealt = numbered.repartition(tasks, "_bucket") if tasks else numbered
    upto = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = dealt.select("*", *[F.sum(f"_flag{i}").over(upto).alias(f"_local{i}") for i in range(len(names))])
    sizes = numbered.groupBy("_bucket").agg(*[F.sum(f"_flag{i}").alias(f"_size{i}") for i in range(len(names))])
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", *[F.coalesce(F.sum(f"_size{i}").over(before), F.lit(0)).alias(f"_offset{i}")
                                        for i in range(len(names))])
    out = local.join(F.broadcast(offsets), "_bucket")
    temps = ["_bucket"]
    for i, name in enumerate(names):
        out = out.withColumn(name, (F.col(f"_offset{i}") + F.col(f"_local{i}")).cast("bigint"))
        temps += [f"_flag{i}", f"_local{i}", f"_offset{i}"]
    return out.drop(*temps)


def running_count(df: DataFrame, order_by: str | list[str], flag: Column | None, out: str,
                  buckets: int | None = None) -> DataFrame:
    """Add ``out``: rows up to and including this one, in ``order_by`` order, where ``flag`` holds.

    With ``flag`` None every row counts, which makes ``out`` the row's 1-based rank.
    """
    return running_counts(df, order_by, {out: flag}, buckets)


def assign_ids(df: DataFrame, name: str, order_by: str | list[str], start: int = 1,
               buckets: int | None = None) -> DataFrame:
    """Add ``name`` = ``start`` + (rank of the row in ``order_by`` order) - 1; the order must be unique."""
    ranked = running_count(df, order_by, None, "_rank", buckets)
    return ranked.withColumn(name, (F.lit(start) + F.col("_rank") - 1).cast("bigint")).drop("_rank")


def running_max_before(df: DataFrame, order_by: str, value: str, out: str, buckets: int | None = None) -> DataFrame:
    """Add ``out``: the largest ``value`` over all rows with a smaller ``order_by`` (NULL for the first)."""
    rows = _bucketed(df, order_by, _bucket_count(df, buckets))
    earlier = Window.partitionBy("_bucket").orderBy(order_by).rowsBetween(Window.unboundedPreceding, -1)
    local = rows.withColumn("_local", F.max(value).over(earlier))
    tops = rows.groupBy("_bucket").agg(F.max(value).alias("_top"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = tops.select("_bucket", F.max("_top").over(before).alias("_prefix"))
    return (local.join(F.broadcast(prefix), "_bucket")
            .withColumn(out, F.greatest("_local", "_prefix")).drop("_bucket", "_local", "_prefix"))
