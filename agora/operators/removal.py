"""Taking rows out of the store for good: deleted content with all that hangs on it, and rows that break the schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.functions.expressions import code_points
from agora.operators.quality import value_counts
from agora.operators.relations import once
from agora.operators.skew import hot_keys, join_hot_split, spread
from agora.schema import FOREIGN_KEYS, MAX_LENGTH, NOT_NULL, PRIMARY_KEYS, UNIQUE, VARCHAR_LIMIT, Tables
from agora.session import work_dir


def _checkpoint(df: DataFrame) -> DataFrame:
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def purged_content(tables: Tables) -> DataFrame:
    """The ids to remove: ``content_id`` and ``reason``, ``deleted`` for marked content and ``parent`` for what was posted to removed ids.

    Most messages are settled by their own topic. Only those posted to other messages are followed further: each turn they jump
    to where their target points, which doubles the distance, so a chain of any length takes a few turns. Messages that
    point at each other in a circle are kept, unless one of them is removed.
    """
    deleted = tables.content.where(F.col("deleted_at").isNotNull()).select("content_id").distinct()
    messages = once(tables.messages.select("content_id", F.col("topic_id").alias("target")), "content_id")
    ends = (deleted.select(F.col("content_id").alias("target"), F.lit(True).alias("gone"))
            .unionByName(messages.select(F.col("content_id").alias("target"), F.lit(False).alias("gone")))
            .groupBy("target").agg(F.max("gone").alias("gone")))
    hot = hot_keys(messages, "target")
    # gone: true once a removed id stands above the message, false once none does, null while the way up is open.
    state = _checkpoint(join_hot_split(messages, ends, "target", "left", hot).select(
        "content_id", "target", F.when(F.col("gone"), True).when(F.col("gone").isNull(), False).alias("gone")))
    open_ones = state.where("gone IS NULL")
    above = state.join(open_ones.select(F.col("target").alias("content_id")).distinct(), "content_id", "left_semi")
    chained = _checkpoint(open_ones.unionByName(above).distinct())
    covered, longest = 1, chained.count()
    while covered <= longest and not chained.where("gone IS NULL").isEmpty():
        step = chained.select(F.col("content_id").alias("target"), F.col("target").alias("further"), F.col("gone").alias("found"))
        jumped = chained.where("gone IS NULL").join(step, "target").select("content_id", F.col("further").alias("target"), F.col("found").alias("gone"))
        chained = _checkpoint(chained.where("gone IS NOT NULL").unionByName(jumped))
        covered *= 2
    below = state.where("gone").select("content_id").unionByName(chained.where("gone").select("content_id")).distinct()
    return (deleted.withColumn("reason", F.lit("deleted"))
            .unionByName(below.join(deleted, "content_id", "left_anti").withColumn("reason", F.lit("parent"))))


def without_content(tables: Tables, removed: DataFrame) -> dict[str, DataFrame]:
    """The content, topic, message and link tables without the rows of the removed ids."""
    frames = tables.by_name()
    return {name: frames[name].join(removed.select("content_id"), "content_id", "left_anti").select(*frames[name].columns)
            for name in ("forum_content", "forum_topics", "forum_messages", "content_links")}


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions, F.lit(False))


def judged_rows(name: str, rows: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """The distinct rows of one table with ``reason``: why a row can't stay, or null.

    ``parents`` holds the kept rows of the tables that this one refers to. The first reason counts: ``not_null``, ``max_length``,
    ``foreign_key``, and ``unique`` for a value that a row with a smaller key holds which none of the others hits.
    References and repeated values are looked up by value, so a value that many rows hold is one row by then.
    """
    key = PRIMARY_KEYS[name]
    missing = _any([F.col(column).isNull() for table, column in NOT_NULL if table == name])
    too_long = _any([F.coalesce(code_points(column) > VARCHAR_LIMIT, F.lit(False)) for table, column in MAX_LENGTH if table == name])
    count = rows.count()
    judged = spread(rows, key, count).distinct().withColumn("reason", F.when(missing, "not_null").when(too_long, "max_length"))
    for table, column, parent, parent_column in FOREIGN_KEYS:
        if table == name:
            both = max(count, parents[parent].count())
            known = spread(parents[parent].select(F.col(parent_column).alias("value")), "value", both)
            orphans = value_counts(rows, name, column, both).join(known, "value", "left_anti").select(F.col("value").alias(column))
            judged = (judged.join(orphans.withColumn("_orphan", F.lit("foreign_key")), column, "left")
                      .withColumn("reason", F.coalesce("reason", "_orphan")).drop("_orphan"))
    sound = judged
    for table, column in UNIQUE:
        if table == name and column != key:
            repeated = (spread(sound.where(F.col("reason").isNull() & F.col(column).isNotNull()).select(column, key), column, count).groupBy(column)
                        .agg(F.min(key).alias("_first"), F.count("*").alias("_rows")).where("_rows > 1").drop("_rows"))
            judged = (judged.join(repeated, column, "left")
                      .withColumn("reason", F.coalesce("reason", F.when(F.col(key) > F.col("_first"), "unique"))).drop("_first"))
    return judged.select(*rows.columns, "reason")


# Reference SQL (DuckDB) over tables registered under their store names.
PURGE_DELETED_CONTENT_SQL = """
WITH RECURSIVE d AS (SELECT DISTINCT content_id FROM forum_content WHERE deleted_at IS NOT NULL),
r(content_id) AS (SELECT content_id FROM d UNION SELECT m.content_id FROM r JOIN forum_messages m ON m.topic_id = r.content_id)
SELECT content_id, CASE WHEN content_id IN (SELECT content_id FROM d) THEN 'deleted' ELSE 'parent' END AS reason FROM r
"""
REPAIR_FORUM_TABLES_SQL = """
WITH a AS (SELECT *, CASE WHEN type IS NULL THEN 'not_null' WHEN length(type) > 255 THEN 'max_length' END AS r FROM (SELECT DISTINCT * FROM action_types)),
a2 AS (SELECT *, coalesce(r, CASE WHEN EXISTS (SELECT 1 FROM a b WHERE b.r IS NULL AND b.type = a.type AND b.action_id < a.action_id) THEN 'unique' END) AS reason FROM a),
u AS (SELECT *, CASE WHEN greatest(length(username), length(password_hash), length(email)) > 255 THEN 'max_length' END AS r FROM (SELECT DISTINCT * FROM forum_users)),
un AS (SELECT username, min(user_id) AS lo FROM u WHERE r IS NULL GROUP BY 1), ue AS (SELECT email, min(user_id) AS lo FROM u WHERE r IS NULL GROUP BY 1),
u2 AS (SELECT u.user_id, coalesce(r, CASE WHEN user_id > un.lo OR user_id > ue.lo THEN 'unique' END) AS reason
       FROM u LEFT JOIN un ON un.username = u.username LEFT JOIN ue ON ue.email = u.email),
c AS (SELECT content_id, CASE WHEN type IS NULL OR created_at IS NULL THEN 'not_null' WHEN length(type) > 255 THEN 'max_length' END AS reason
      FROM (SELECT DISTINCT * FROM forum_content)),
ck AS (SELECT content_id FROM c WHERE reason IS NULL),
l AS (SELECT log_id, CASE WHEN user_id IS NULL OR action_id IS NULL OR is_success IS NULL OR created_at IS NULL THEN 'not_null'
        WHEN user_id NOT IN (SELECT user_id FROM u2 WHERE reason IS NULL) OR action_id NOT IN (SELECT action_id FROM a2 WHERE reason IS NULL)
        THEN 'foreign_key' END AS reason FROM (SELECT DISTINCT * FROM activity_logs)),
t AS (SELECT *, CASE WHEN title IS NULL THEN 'not_null' WHEN length(title) > 255 THEN 'max_length'
        WHEN content_id NOT IN (SELECT content_id FROM ck) THEN 'foreign_key' END AS r FROM (SELECT DISTINCT * FROM forum_topics)),
tt AS (SELECT title, min(content_id) AS lo FROM t WHERE r IS NULL GROUP BY 1),
t2 AS (SELECT t.content_id, coalesce(r, CASE WHEN t.content_id > tt.lo THEN 'unique' END) AS reason FROM t LEFT JOIN tt USING (title)),
m AS (SELECT content_id, CASE WHEN topic_id IS NULL OR message_content IS NULL THEN 'not_null'
        WHEN content_id NOT IN (SELECT content_id FROM ck) OR topic_id NOT IN (SELECT content_id FROM ck) THEN 'foreign_key' END AS reason
      FROM (SELECT DISTINCT * FROM forum_messages)),
k AS (SELECT *, CASE WHEN log_id IS NULL OR content_id IS NULL THEN 'not_null'
        WHEN content_id NOT IN (SELECT content_id FROM ck) OR log_id NOT IN (SELECT log_id FROM l WHERE reason IS NULL) THEN 'foreign_key' END AS r
      FROM (SELECT DISTINCT * FROM content_links)),
kk AS (SELECT log_id, min(id) AS lo FROM k WHERE r IS NULL GROUP BY 1),
k2 AS (SELECT k.id, coalesce(r, CASE WHEN k.id > kk.lo THEN 'unique' END) AS reason FROM k LEFT JOIN kk USING (log_id))
SELECT * FROM (
  SELECT 'action_types' AS table_name, action_id AS key, reason FROM a2 UNION ALL SELECT 'forum_users', user_id, reason FROM u2
  UNION ALL SELECT 'forum_content', content_id, reason FROM c UNION ALL SELECT 'activity_logs', log_id, reason FROM l
  UNION ALL SELECT 'forum_topics', content_id, reason FROM t2 UNION ALL SELECT 'forum_messages', content_id, reason FROM m
  UNION ALL SELECT 'content_links', id, reason FROM k2) WHERE reason IS NOT NULL
"""
