"""The scale helpers give exactly the plain single-task answers on skewed inputs.

The inputs are small frames built here with one key holding a third of the rows, NULL keys,
ties in the order and keys missing on one side, so the hot-key and bucketed paths all run.
"""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from agora.operators import quality, relations, skew
from agora.operators.ids import assign_ids, running_count, running_counts, running_max_before
from agora.operators.ordered import time_bucket, with_neighbours
from agora.operators.skew import hot_keys, join_hot_split, spread
from agora.schema import MESSAGE, STORE_TABLES, Tables


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(7)
    rows = []
    for i in range(600):
        key = 1 if i % 3 == 0 else (None if i % 17 == 0 else rng.randint(2, 40))
        rows.append((i, key, rng.randint(0, 50)))
    return spark.createDataFrame(rows, "id bigint, k bigint, v bigint")


@pytest.fixture(scope="module")
def dim(spark):
    # Keys 1..30 only, so keys 31..40 of the skewed side find no partner.
    return spark.createDataFrame([(k, f"name{k}") for k in range(1, 31)], "k bigint, name string")


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_hot_keys_finds_the_key_with_a_third_of_the_rows(skewed):
    assert hot_keys(skewed, "k", min_rows=1) == [1]
    assert hot_keys(skewed, "k", min_rows=10_000) == []


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_split_join_equals_the_plain_join(skewed, dim, how):
    cols = ["id", "k", "v"] + ([] if how in ("left_semi", "left_anti") else ["name"])
    plain = skewed.join(dim, "k", how)
    split = join_hot_split(skewed, dim, "k", how, hot=[1, 35])
    assert _rows(split, cols) == _rows(plain, cols)


def test_assign_ids_numbers_in_global_order_with_ties_in_the_first_column(skewed):
    got = assign_ids(skewed, "n", ["v", "id"], start=101, buckets=5)
    brute = skewed.withColumn("n", F.row_number().over(Window.orderBy("v", "id")) + 100)
    assert _rows(got, ["id", "n"]) == _rows(brute, ["id", "n"])


def test_running_count_and_running_max_match_a_global_window(skewed):
    flag = F.col("k").isNull() | (F.col("k") == 1)
    got = running_count(skewed, "id", flag, "c", buckets=6)
    brute = skewed.withColumn("c", F.sum(flag.cast("bigint")).over(
        Window.orderBy("id").rowsBetween(Window.unboundedPreceding, 0)))
    assert _rows(got, ["id", "c"]) == _rows(brute, ["id", "c"])
    high = running_max_before(skewed, "id", "v", "high", buckets=6)
    brute = skewed.withColumn("high", F.max("v").over(Window.orderBy("id").rowsBetween(Window.unboundedPreceding, -1)))
    assert _rows(high, ["id", "high"]) == _rows(brute, ["id", "high"])


def test_neighbours_with_minute_buckets_for_hot_keys_match_a_per_key_window(spark, skewed):
    events = skewed.where(F.col("k").isNotNull()).withColumn(
        "ts", F.timestamp_seconds(F.lit(1_735_689_600) + F.col("v") * 37 + F.col("id") % 5).cast("timestamp_ntz"))
    rows = events.withColumn("_bucket", time_bucket("k", "ts", [1, 2]))
    got = with_neighbours(rows, "k", ["ts", "id"], ["v"]).select(
        "id", F.col("prev.id").alias("p"), F.col("next.id").alias("n"))
    w = Window.partitionBy("k").orderBy("ts", "id")
    brute = events.select("id", F.lag("id").over(w).alias("p"), F.lead("id").over(w).alias("n"))
    assert _rows(got, ["id", "p", "n"]) == _rows(brute, ["id", "p", "n"])


def test_two_running_counts_from_one_bucketing_match_global_windows(skewed):
    hot = F.col("k") == 1
    got = running_counts(skewed, "id", {"rank": None, "hot_rank": hot}, buckets=7)
    upto = Window.orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    brute = skewed.select("id", F.count("*").over(upto).alias("rank"),
                          F.sum(F.coalesce(hot, F.lit(False)).cast("bigint")).over(upto).alias("hot_rank"))
    assert _rows(got, ["id", "rank", "hot_rank"]) == _rows(brute, ["id", "rank", "hot_rank"])


def test_tasks_hold_a_bounded_number_of_rows_by_key(spark, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 1000)
    dealt = spread(spark.range(40_000), "id").distinct()
    per_task = dealt.groupBy(F.spark_partition_id()).count().collect()
    assert len(per_task) == 40 and max(r["count"] for r in per_task) < 2000


def test_schema_checks_spread_their_keys(spark, monkeypatch):
    """Small tables are merged into few tasks only as long as these stay small."""
    monkeypatch.setattr(skew, "TASK_ROWS", 1000)
    frames = {name: spark.createDataFrame([], schema) for name, schema in STORE_TABLES.items()}
    links = spark.range(40_000).select("id", F.col("id").alias("log_id"), (F.col("id") % 39_999).alias("content_id"))
    tables = Tables.from_names(frames | {"content_links": links})
    for check in (quality.check_unique, quality.check_foreign_keys):
        assert check(tables).rdd.getNumPartitions() >= 40
    missing = quality.check_foreign_keys(tables).where("column_name = 'content_id'")
    assert sorted(r.n for r in missing.collect())[-2:] == [1, 2] and missing.count() == 39_999


def test_counted_rows_are_numbered_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 1000)
    numbered = running_counts(spark.range(40_000), "id", {"rank": None}, rows=40_000)
    per_task = numbered.groupBy(F.spark_partition_id()).count().collect()
    assert len(per_task) > 30 and max(r["count"] for r in per_task) < 5000
    assert numbered.where("rank != id + 1").isEmpty()


def test_authors_of_messages_are_looked_up_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 1000)
    frames = {name: spark.createDataFrame([], schema) for name, schema in STORE_TABLES.items()}
    rows = spark.range(40_000)
    now = F.lit("2025-01-05 10:00:00").cast("timestamp_ntz")
    tables = Tables.from_names(frames | {
        "forum_content": rows.select(F.col("id").alias("content_id"), F.lit(MESSAGE).alias("type"), now.alias("created_at"), F.lit(None).cast("timestamp_ntz").alias("deleted_at")),
        "content_links": rows.select("id", (F.col("id") + 7).alias("log_id"), F.col("id").alias("content_id")),
        "activity_logs": rows.select((F.col("id") + 7).alias("log_id"), (F.col("id") % 100).alias("user_id"), F.lit(8).cast("bigint").alias("action_id"),
                                     F.lit(True).alias("is_success"), now.alias("created_at"))})
    per_task = relations.message_chains(tables).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in per_task) == 40_000 and max(r["count"] for r in per_task) < 2000
