"""Wide tables for readers outside the jobs: whole discussions in order, and every logged action with what it concerned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.operators.graph import message_root_topics
from agora.operators.ordered import running_count, time_bucket
from agora.operators.relations import once, user_flags
from agora.operators.skew import hot_keys, join_hot_split
from agora.schema import Tables
from agora.session import work_dir

UNDATED = "9999-12-31 23:59:59"


def thread_places(tables: Tables, hot: list | None = None) -> DataFrame:
    """Each message's thread and place in it, without its text: topic_id, position, title, content_id, author_id, author_name, created_at, deleted_at.

    Answers to messages stand in the thread of the topic at the top. Messages are numbered from 1 by time, undated ones last, then
    by id; ``hot`` topics (by default those with more than a fair partition's share of messages) are numbered minute by minute.
    The author is the user of the smallest link's existing log.
    """
    roots = message_root_topics(tables).where("root_topic_id IS NOT NULL").select("content_id", F.col("root_topic_id").alias("topic_id"))
    stamps = once(tables.content.select("content_id", "created_at", "deleted_at"), "content_id")
    authors = (tables.links.select("id", "log_id", "content_id").join(once(tables.logs.select("log_id", "user_id"), "log_id"), "log_id")
               .groupBy("content_id").agg(F.min_by("user_id", "id").alias("user_id")))
    names = once(tables.users.select("user_id", F.col("username").alias("author_name")), "user_id")
    titles = once(tables.topics.select(F.col("content_id").alias("topic_id"), "title"), "topic_id")
    work_dir(roots.sparkSession)
    found = roots.join(stamps, "content_id", "left").join(authors, "content_id", "left").checkpoint()
    crowded = hot_keys(found, "topic_id") if hot is None else hot
    named = join_hot_split(found, names, "user_id", "left", hot_keys(found, "user_id"))
    titled = join_hot_split(named, titles, "topic_id", "left", crowded)
    ordered = titled.withColumns({"_at": F.coalesce("created_at", F.lit(UNDATED).cast("timestamp_ntz")), "_one": F.lit(True)})
    placed = running_count(ordered.withColumn("_bucket", time_bucket("topic_id", "_at", crowded)), "topic_id", ["_at", "content_id"], "_one", "position")
    return placed.select("topic_id", "position", "title", "content_id", F.col("user_id").alias("author_id"), "author_name", "created_at", "deleted_at")


def activity_fact(tables: Tables) -> DataFrame:
    """Every logged action once, with the kind of account, the action's name and the content and topic concerned, where known.

    A log tied to several content rows has the smallest. A topic row is its own topic. Accounts and topics that hold a large share of the rows join by broadcast.
    """
    logs = once(tables.logs, "log_id")
    actions = once(tables.actions.select("action_id", F.col("type").alias("action_name")), "action_id")
    made = tables.links.groupBy("log_id").agg(F.min("content_id").alias("content_id"))
    kinds = once(tables.content.select("content_id", F.col("type").alias("content_type")), "content_id")
    posted = once(tables.messages.select("content_id", F.col("topic_id").alias("_posted_to")), "content_id")
    own = once(tables.topics.select("content_id", F.col("content_id").alias("_own")), "content_id")
    titles = once(tables.topics.select(F.col("content_id").alias("topic_id"), F.col("title").alias("topic_title")), "topic_id")
    # Only logs that made content meet the content tables.
    content = (made.join(kinds, "content_id", "left").join(posted, "content_id", "left").join(own, "content_id", "left")
               .select("log_id", "content_id", "content_type", F.coalesce("_posted_to", "_own").alias("topic_id")))
    titled = join_hot_split(content, titles, "topic_id", "left", hot_keys(tables.messages, "topic_id"))
    known = join_hot_split(logs, user_flags(tables.users), "user_id", "left", hot_keys(tables.logs, "user_id"))
    # The action table is the fixed catalogue (a handful of rows), so broadcasting it is bounded.
    return known.join(F.broadcast(actions), "action_id", "left").join(titled, "log_id", "left").select(
        "log_id", "created_at", "user_id", "is_registered", "action_id", "action_name", "is_success",
        "content_id", "content_type", "topic_id", "topic_title")


# Reference SQL (DuckDB) over tables registered under their store names.
TOPIC_THREADS_SQL = """
WITH RECURSIVE c AS (SELECT DISTINCT * FROM forum_content), u AS (SELECT DISTINCT user_id, username FROM forum_users),
l AS (SELECT DISTINCT log_id, user_id FROM activity_logs),
r(topic_id, content_id) AS (
  SELECT m.topic_id, m.content_id FROM forum_messages m JOIN c ON c.content_id = m.topic_id AND c.type = 'Тема'
  UNION SELECT r.topic_id, m.content_id FROM r JOIN forum_messages m ON m.topic_id = r.content_id
  WHERE m.topic_id NOT IN (SELECT content_id FROM c WHERE type = 'Тема')),
a AS (SELECT k.content_id, arg_min(l.user_id, k.id) AS user_id FROM content_links k JOIN l USING (log_id) GROUP BY 1)
SELECT r.topic_id, CAST(row_number() OVER (PARTITION BY r.topic_id ORDER BY c.created_at NULLS LAST, r.content_id) AS BIGINT) AS position,
       t.title, r.content_id, a.user_id AS author_id, u.username AS author_name, c.created_at, c.deleted_at, m.message_content
FROM r JOIN forum_messages m USING (content_id) LEFT JOIN c USING (content_id) LEFT JOIN a USING (content_id)
LEFT JOIN u ON u.user_id = a.user_id LEFT JOIN forum_topics t ON t.content_id = r.topic_id
"""
ACTIVITY_FACT_SQL = """
WITH l AS (SELECT DISTINCT * FROM activity_logs), u AS (SELECT DISTINCT user_id, username IS NOT NULL AS reg FROM forum_users),
k AS (SELECT log_id, min(content_id) AS content_id FROM content_links GROUP BY log_id),
c AS (SELECT DISTINCT content_id, type FROM forum_content),
f AS (SELECT k.*, c.type AS content_type, coalesce(m.topic_id, t.content_id) AS topic_id FROM k LEFT JOIN c USING (content_id)
      LEFT JOIN forum_messages m USING (content_id) LEFT JOIN forum_topics t USING (content_id))
SELECT l.log_id, l.created_at, l.user_id, u.reg AS is_registered, l.action_id, a.type AS action_name, l.is_success,
       f.content_id, f.content_type, f.topic_id, t.title AS topic_title
FROM l LEFT JOIN u USING (user_id) LEFT JOIN action_types a USING (action_id) LEFT JOIN f USING (log_id)
LEFT JOIN forum_topics t ON t.content_id = f.topic_id
"""
