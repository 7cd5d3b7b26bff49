"""Filters, projections and joins over the forum store.

Rows that repeat a table's key are exact copies in the store, so "count once" is a
``distinct`` of the rows after a shuffle on the key alone. Grouping on whole rows keeps the
aggregation hash-based (``dropDuplicates`` on a key keeps string columns through ``first``,
which forces a sort-based aggregate and two sorts of the table), and the output stays
hash-partitioned on the key, so a following join or aggregation on it needs no new shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.functions.expressions import day_key
from agora.operators.skew import hot_keys, join_hot_split, spread, task_count
from agora.schema import MESSAGE, TOPIC, Tables


def once(df: DataFrame, key: str | list[str], rows: int | None = None) -> DataFrame:
    """Keep one row per key (repeated keys are copies of one row); with ``rows``, their number, in tasks of bounded size."""
    keys = [key] if isinstance(key, str) else list(key)
    return (df.repartition(*keys) if rows is None else df.repartition(task_count(df, rows), *keys)).distinct()


def once_within(df: DataFrame, key: str, cluster: str, rows: int | None = None) -> DataFrame:
    """Keep one row per ``key`` where each key has one ``cluster`` value, partitioned by ``cluster``; ``rows`` as for :func:`once`.

    The dedup then shares its shuffle with a following join or aggregation on ``cluster``.
    """
    return once(df, cluster, rows)


def registered_users(users: DataFrame) -> DataFrame:
    """Users with a username; the empty string counts as one."""
    return users.where(F.col("username").isNotNull())


def anonymous_users(users: DataFrame) -> DataFrame:
    """Users without a username."""
    return users.where(F.col("username").isNull())


def content_of_type(content: DataFrame, kind: str) -> DataFrame:
    """Content rows whose type equals ``kind`` exactly."""
    return content.where(F.col("type") == F.lit(kind))


def content_on_day(content: DataFrame, kind: str, day: int) -> DataFrame:
    """Content of ``kind`` created on day-of-month ``day``."""
    return content_of_type(content, kind).where(day_key("created_at") == F.lit(day))


def content_before_day(content: DataFrame, kind: str, day: int) -> DataFrame:
    """Content of ``kind`` created on a day-of-month strictly below ``day``."""
    return content_of_type(content, kind).where(day_key("created_at") < F.lit(day))


def key_pool(df: DataFrame, key: str) -> DataFrame:
    """The ids other rows may refer to, with their creation time."""
    return df.select(key, "created_at")


def user_flags(users: DataFrame, rows: int | None = None) -> DataFrame:
    """One row per user_id with ``is_registered`` (username present); ``rows`` as for :func:`once`."""
    return once(users.select("user_id", "username"), "user_id", rows).select(
        "user_id", F.col("username").isNotNull().alias("is_registered"))


def message_chains(tables: Tables) -> DataFrame:
    """Every link of a message to an existing log: link_id, content_id, day, created_at, log_id, user_id.

    The user is not joined here, so callers can pre-aggregate by user before touching the users
    table (the shared anonymous account would otherwise pile into one join task). Rows are dealt
    out by the largest table's row count, so a task's share does not grow with the store.
    """
    rows = max(table.count() for table in (tables.content, tables.links, tables.logs))
    msgs = once(content_of_type(tables.content, MESSAGE).select("content_id", "created_at"), "content_id", rows)
    links = once_within(tables.links.select(F.col("id").alias("link_id"), "log_id", "content_id"),
                        "link_id", "content_id", rows)
    logs = once(tables.logs.select("log_id", "user_id"), "log_id", rows)
    return (spread(msgs.join(links, "content_id"), "log_id", rows).join(logs, "log_id")
            .select("link_id", "content_id", day_key("created_at").alias("day"), "created_at",
                    "log_id", "user_id"))


def chains_by_day(tables: Tables) -> DataFrame:
    """Per day of month: chains (message -> link -> log -> user) and those by anonymous users."""
    per_user = message_chains(tables).groupBy("day", "user_id").agg(F.count("*").alias("n"))
    rows = max(tables.users.count(), tables.links.count())
    return (spread(per_user, "user_id", rows).join(user_flags(tables.users, rows), "user_id")
            .groupBy("day").agg(F.sum("n").alias("chains"),
                                F.sum(F.when(~F.col("is_registered"), F.col("n")).otherwise(0)).alias("anonymous_chains")))


def message_authors(tables: Tables) -> DataFrame:
    """The author account behind every link of every message, repeats of a message kept."""
    chains = message_chains(tables)
    users = once(tables.users, "user_id").select(
        "user_id", "username", "password_hash", "email", F.col("created_at").alias("user_created_at"))
    hot = hot_keys(tables.logs.select("user_id"), "user_id")
    joined = join_hot_split(chains, users, "user_id", "inner", hot)
    return joined.select("link_id", "day", "content_id", "log_id", "user_id", "username",
                         "password_hash", "email", "user_created_at")


def day_spine(spark: SparkSession, min_day: int = 1, max_day: int = 31) -> DataFrame:
    """The inclusive axis of days ``min_day..max_day`` as BIGINT ``day``."""
    return spark.range(min_day, max_day + 1).toDF("day")


def align_to_days(metrics: DataFrame, min_day: int, max_day: int, fill: dict | None = None) -> DataFrame:
    """Attach per-day metrics to the full day axis by day, filling empty days."""
    spine = day_spine(metrics.sparkSession, min_day, max_day)
    out = spine.join(metrics, "day", "left")
    if fill is None:
        fill = {c: 0 for c in metrics.columns if c != "day"}
    return out.fillna(fill) if fill else out


def order_by_day(df: DataFrame, col: str = "day") -> DataFrame:
    """Sort by day ascending, NULL last."""
    return df.orderBy(F.asc_nulls_last(col))


def day_range(df: DataFrame, min_day: int, max_day: int) -> DataFrame:
    """Keep days ``min_day..max_day`` inclusive."""
    return df.where(F.col("day").between(min_day, max_day))


def combine_users(registered: DataFrame, anonymous: DataFrame) -> DataFrame:
    """Concatenate two user batches; identical anonymous rows are kept."""
    return registered.unionByName(anonymous, allowMissingColumns=True)


def topic_ids(content: DataFrame) -> DataFrame:
    """Distinct content ids of topics."""
    return once(content_of_type(content, TOPIC).select("content_id"), "content_id")
