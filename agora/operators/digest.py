"""What an account has missed in its topics since it was last there."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.operators.graph import topic_participation
from agora.operators.relations import content_of_type, once, registered_users
from agora.schema import TOPIC, Tables


def later_messages(visits: DataFrame, messages: DataFrame) -> DataFrame:
    """Each visit (``topic_id``, ``user_id``, ``seen_at``) with the number of ``messages`` (``topic_id``, ``sent_at``) after it and the first of them.

    Visits don't meet messages in a join, which would pair all members of a busy topic with all its messages. Both are put in one order
    instead, and counted from the newest back: within each hour by rows, and over whole hours by their totals. So a busy topic
    is spread over as many tasks as it has hours. A message at the very moment of the visit isn't later.
    """
    moments = (messages.select("topic_id", F.col("sent_at").alias("at"), F.lit(None).cast("bigint").alias("user_id"), F.lit(1).alias("sent"))
               .unionByName(visits.select("topic_id", F.col("seen_at").alias("at"), "user_id", F.lit(0).alias("sent")))
               .withColumn("hour", F.date_trunc("hour", "at")))
    sent_at = F.when(F.col("sent") == 1, F.col("at"))
    newer_hours = Window.partitionBy("topic_id").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = (moments.groupBy("topic_id", "hour").agg(F.sum("sent").alias("sent"), F.min(sent_at).alias("first"))
             .select("topic_id", "hour", F.coalesce(F.sum("sent").over(newer_hours), F.lit(0)).alias("newer"),
                     F.min("first").over(newer_hours).alias("first_newer")))
    so_far = (Window.partitionBy("topic_id", "hour").orderBy(F.desc("at"), "sent")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (moments.withColumns({"same_hour": F.sum("sent").over(so_far), "first_same": F.min(sent_at).over(so_far)})
            .where("sent = 0").join(hours, ["topic_id", "hour"])
            .select("topic_id", "user_id", F.col("at").alias("seen_at"), (F.col("same_hour") + F.col("newer")).alias("later"),
                    F.coalesce("first_same", "first_newer").alias("first_later_at")))


def unread_digest(tables: Tables) -> DataFrame:
    """For each registered account and topic it takes part in: the messages written since the account's last logged action.

    Deleted topics and messages are left out, as are accounts without a dated action and topics without news.
    """
    accounts = once(registered_users(tables.users).select("user_id"), "user_id")
    last_seen = (tables.logs.where("created_at IS NOT NULL").groupBy("user_id").agg(F.max("created_at").alias("seen_at"))
                 .join(accounts, "user_id", "left_semi"))
    standing = tables.content.where("deleted_at IS NULL")
    topics = once(content_of_type(standing, TOPIC).select(F.col("content_id").alias("topic_id")), "topic_id")
    visits = topic_participation(tables).join(last_seen, "user_id").join(topics, "topic_id", "left_semi")
    dated = once(standing.select("content_id", F.col("created_at").alias("sent_at")), "content_id")
    messages = (once(tables.messages.select("content_id", "topic_id"), "content_id").join(dated, "content_id")
                .join(topics, "topic_id", "left_semi").where("sent_at IS NOT NULL"))
    titles = once(tables.topics.select(F.col("content_id").alias("topic_id"), "title"), "topic_id")
    return (later_messages(visits, messages).where("later > 0").join(titles, "topic_id", "left")
            .select("user_id", "topic_id", "title", F.col("seen_at").alias("last_seen_at"), F.col("later").alias("unread"),
                    F.col("first_later_at").alias("first_unread_at")))


UNREAD_DIGEST_SQL = """
WITH u AS (SELECT DISTINCT user_id FROM forum_users WHERE username IS NOT NULL),
c AS (SELECT DISTINCT content_id, type, created_at, deleted_at FROM forum_content),
m AS (SELECT DISTINCT content_id, topic_id FROM forum_messages),
a AS (SELECT DISTINCT k.content_id, l.user_id FROM content_links k JOIN activity_logs l USING (log_id)),
p AS (SELECT a.content_id AS topic_id, a.user_id FROM a UNION SELECT m.topic_id, a.user_id FROM m JOIN a USING (content_id)),
s AS (SELECT user_id, max(created_at) AS seen FROM activity_logs JOIN u USING (user_id) GROUP BY 1 HAVING max(created_at) IS NOT NULL)
SELECT p.user_id, p.topic_id, t.title, s.seen AS last_seen_at, count(*) AS unread, min(w.created_at) AS first_unread_at
FROM p JOIN s USING (user_id) JOIN c AS o ON o.content_id = p.topic_id AND o.type = 'Тема' AND o.deleted_at IS NULL
JOIN m ON m.topic_id = p.topic_id JOIN c AS w ON w.content_id = m.content_id AND w.deleted_at IS NULL AND w.created_at > s.seen
LEFT JOIN (SELECT DISTINCT content_id, title FROM forum_topics) AS t ON t.content_id = p.topic_id
GROUP BY ALL
"""
