"""Seeded generators: reference SQL for the draws, and the laws of a generated month."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from agora.operators import quality, sampling
from agora.plans import queries
from agora.sources.store import read_table
from conftest import ODD, SMALL, assert_same_rows

CASES = [
    ("expand_rows", queries.expand_rows, sampling.EXPAND_ROWS_SQL),
    ("sample_keys", queries.sample_keys, sampling.SAMPLE_KEYS_SQL),
    ("top_up_failures", queries.top_up_failures, sampling.TOP_UP_FAILURES_SQL),
]


@pytest.mark.parametrize("root", [SMALL, ODD], ids=["sf0.001", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_draws_match_reference_sql(spark, root, name, query, sql):
    assert_same_rows(query(spark, root), sql, root)


def test_sampled_user_never_newer_than_event(spark):
    sampled = queries.sample_keys(spark, ODD)
    users = read_table(spark, ODD, "forum_users").select("user_id", F.col("created_at").alias("user_at")).distinct()
    bad = sampled.join(users, sampled.sampled_user_id == users.user_id).where(F.col("user_at") > F.col("created_at"))
    assert bad.count() == 0


def test_generated_month_is_valid_and_repeatable(spark):
    cat = read_table(spark, SMALL, "action_catalogue")
    month = (dt.date(2025, 1, 1), dt.date(2025, 1, 31))
    one = sampling.synthetic_forum_tables(cat, *month, seed=3)
    assert quality.integrity_report(one).count() == 0
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        two = sampling.synthetic_forum_tables(cat, *month, seed=3)
        for name, df in one.by_name().items():
            assert sorted(df.collect()) == sorted(two.by_name()[name].collect()), name
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    users = one.users.groupBy(F.to_date("created_at").alias("d")).agg(
        F.count_if(F.col("username").isNotNull()).alias("reg"), F.count_if(F.col("username").isNull()).alias("anon"))
    assert all(5 <= r.reg <= 10 and r.reg == r.anon for r in users.collect())
    refused = one.logs.where((F.col("action_id") == 5) & ~F.col("is_success")).groupBy(
        F.to_date("created_at")).count().collect()
    assert len(refused) == 31 and all(r["count"] >= 2 for r in refused)
    assert one.logs.where(F.hour("created_at") + F.minute("created_at") + F.second("created_at") > 0).count() == 0


def test_generation_starts_in_many_partitions(spark):
    days = sampling.date_shards(spark, dt.date(2025, 1, 1), dt.date(2025, 1, 31), 100)
    sizes = [len(part) for part in days.rdd.glom().collect()]
    assert len(sizes) >= 4 and max(sizes) - min(sizes) <= 1
    assert days.distinct().count() == 3100 and days.agg(F.max("date")).first()[0] == dt.date(2025, 1, 31)
