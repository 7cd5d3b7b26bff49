"""Topics, messages and accounts: per-topic statistics, rankings and text checks.

The pinned topic draws a large share of messages and the shared anonymous account writes a
large share of them, so per-topic and per-user figures are aggregated before any join on those
keys, and the one row-level join on user_id splits off the hot accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.expressions import (
    WHITE_SPACE, calendar_date, code_points, guarded_pct, round_tenth_exact, simple_lower, squash_space, strip_space, wall_micros)
from agora.operators.relations import content_of_type, once, once_within, topic_ids, user_flags
from agora.operators.skew import hot_keys, join_hot_split
from agora.schema import MESSAGE, TOPIC, Tables


def _link_authors(tables: Tables) -> DataFrame:
    """(content_id, user_id) for every link of a content row to an existing log."""
    links = once_within(tables.links.select("id", "log_id", "content_id"), "id", "content_id")
    logs = once(tables.logs.select("log_id", "user_id"), "log_id")
    return links.join(logs, "log_id").select("id", "content_id", "user_id")


def _message_counts(messages: DataFrame) -> DataFrame:
    return messages.groupBy("topic_id").agg(F.count("*").alias("messages"))


def topic_stats(tables: Tables) -> DataFrame:
    """Per topic: title, creation time, messages posted to it, distinct authors, first and last message."""
    topics = once(content_of_type(tables.content, TOPIC).select("content_id", "created_at"), "content_id")
    titles = once(tables.topics.select("content_id", "title"), "content_id")
    messages = tables.messages.select("content_id", "topic_id")
    counts = _message_counts(messages)
    authors = (messages.join(_link_authors(tables).select("content_id", "user_id"), "content_id")
               .select("topic_id", "user_id").distinct()
               .groupBy("topic_id").agg(F.count("*").alias("distinct_authors")))
    content_times = once(tables.content.select("content_id", "created_at"), "content_id").withColumnRenamed(
        "created_at", "message_at")
    times = (messages.join(content_times, "content_id").groupBy("topic_id")
             .agg(F.min("message_at").alias("first_message_at"), F.max("message_at").alias("last_message_at")))
    per_topic = (counts.join(authors, "topic_id", "full").join(times, "topic_id", "full")
                 .withColumnRenamed("topic_id", "content_id"))
    return (topics.join(titles, "content_id", "left").join(per_topic, "content_id", "left")
            .select("content_id", "title", "created_at",
                    F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
                    F.coalesce("distinct_authors", F.lit(0)).cast("bigint").alias("distinct_authors"),
                    "first_message_at", "last_message_at"))


def topic_lifetime(tables: Tables) -> DataFrame:
    """Per topic: creation, deletion, messages posted to it, its last message and how long it was active.

    ``active_seconds`` runs from the topic's creation to its last dated message (NULL without
    one), the figure moderators sort by to find topics that died early or run on. Messages are
    counted per topic before the join, so the pinned topic is one row when it meets the topics.
    """
    topics = once(content_of_type(tables.content, TOPIC).select("content_id", "created_at", "deleted_at"),
                  "content_id")
    messages = tables.messages.select("content_id", "topic_id")
    content_times = once(tables.content.select("content_id", "created_at"), "content_id").withColumnRenamed(
        "created_at", "message_at")
    last = (messages.join(content_times, "content_id").groupBy("topic_id")
            .agg(F.max("message_at").alias("last_message_at")))
    per_topic = (_message_counts(messages).join(last, "topic_id", "full")
                 .withColumnRenamed("topic_id", "content_id"))
    active = F.floor((wall_micros("last_message_at") - wall_micros("created_at")) / F.lit(1_000_000)).cast("bigint")
    return topics.join(per_topic, "content_id", "left").select(
        "content_id", "created_at", "deleted_at", F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
        "last_message_at", active.alias("active_seconds"), F.col("deleted_at").isNotNull().alias("is_deleted"))


def _top(df: DataFrame, by: str, tie: str, n: int) -> DataFrame:
    """The first ``n`` rows by ``by`` descending, ``tie`` ascending, with a gapless rank.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n followed by one merge of at most
    ``n`` rows per partition, so the rank window runs over ``n`` rows only.
    """
    top = df.orderBy(F.desc(by), F.asc(tie)).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc(by), F.asc(tie))).cast("bigint")
    return top.select(rank.alias("rank"), *df.columns)


def _attach(top: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Left-join a few ranked rows to a large dimension without shuffling the dimension.

    The dimension is first cut to the ranked keys by a semi join against their broadcast
    (at most ``n`` keys), and the remaining handful of rows is broadcast back.
    """
    picked = dim.join(F.broadcast(top.select(key)), key, "left_semi")
    return top.join(F.broadcast(picked), key, "left")


def top_topics(tables: Tables, n: int = 10) -> DataFrame:
    """The ``n`` topics with the most messages posted to them."""
    counts = _message_counts(tables.messages.select("topic_id")).withColumnRenamed("topic_id", "content_id")
    topics = topic_ids(tables.content).join(counts, "content_id", "left").select(
        "content_id", F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"))
    top = _top(topics, "messages", "content_id", n)
    titles = once(tables.topics.select("content_id", "title"), "content_id")
    return _attach(top, titles, "content_id").select("rank", "content_id", "title", "messages")


def top_posters(tables: Tables, n: int = 10) -> DataFrame:
    """The ``n`` accounts that wrote the most messages, traced through links and logs."""
    msgs = once(content_of_type(tables.content, MESSAGE).select("content_id"), "content_id")
    wrote = (msgs.join(_link_authors(tables), "content_id").select("user_id", "content_id").distinct()
             .groupBy("user_id").agg(F.count("*").alias("messages")))
    top = _top(wrote, "messages", "user_id", n)
    names = once(tables.users.select("user_id", "username"), "user_id")
    return _attach(top, names, "user_id").select("rank", "user_id", "username", "messages")


def anonymous_share_by_topic(tables: Tables) -> DataFrame:
    """Per topic: messages posted to it, their authorship chains and the anonymous share."""
    messages = tables.messages.select("content_id", "topic_id")
    counts = _message_counts(messages)
    chains = messages.join(_link_authors(tables), "content_id").groupBy("topic_id", "user_id").agg(
        F.count("*").alias("n"))
    hot = hot_keys(tables.logs.select("user_id"), "user_id")
    flagged = join_hot_split(chains, user_flags(tables.users), "user_id", "inner", hot)
    per_topic = flagged.groupBy("topic_id").agg(
        F.sum("n").alias("chains"),
        F.sum(F.when(~F.col("is_registered"), F.col("n")).otherwise(0)).alias("anonymous_chains"))
    joined = (topic_ids(tables.content)
              .join(counts.withColumnRenamed("topic_id", "content_id"), "content_id", "left")
              .join(per_topic.withColumnRenamed("topic_id", "content_id"), "content_id", "left")
              .fillna(0, ["messages", "chains", "anonymous_chains"]))
    return joined.select(
        "content_id", F.col("messages").cast("bigint"), F.col("chains").cast("bigint"),
        F.col("anonymous_chains").cast("bigint"),
        round_tenth_exact(guarded_pct(F.col("anonymous_chains"), F.col("chains"))).alias("anonymous_pct"))


def deletions_by_day(content: DataFrame) -> DataFrame:
    """Content marked deleted per calendar date of deletion, by kind."""
    deleted = once(content.select("content_id", "type", "deleted_at"), "content_id").where(
        F.col("deleted_at").isNotNull())
    ty = F.col("type")
    return deleted.groupBy(calendar_date("deleted_at").alias("date")).agg(
        F.count_if(ty == TOPIC).alias("topics_deleted"),
        F.count_if(ty == MESSAGE).alias("messages_deleted"),
        F.count_if(ty.isNull() | ((ty != TOPIC) & (ty != MESSAGE))).alias("other_deleted"))


def message_lengths(tables: Tables) -> DataFrame:
    """(content_id, date, topic_id, message_content, chars) for messages with a content row."""
    dated = once(tables.content.select("content_id", "created_at"), "content_id")
    return (tables.messages.join(dated, "content_id")
            .select("content_id", calendar_date("created_at").alias("date"), "topic_id", "message_content",
                    code_points("message_content").alias("chars")))


def message_length_by_day(tables: Tables) -> DataFrame:
    """Per calendar date: messages written and their body lengths in characters."""
    return message_lengths(tables).groupBy("date").agg(
        F.count("*").alias("messages"), F.sum("chars").cast("bigint").alias("total_chars"),
        (F.sum("chars") / F.count("*")).alias("avg_chars"), F.max("chars").alias("max_chars"),
        F.count_if(F.col("chars") == 0).alias("empty_messages"))


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Message bodies posted more than once, ignoring case and white space."""
    normalized = messages.select("content_id", squash_space("message_content").alias("normalized_text")).where(
        F.col("normalized_text") != "")
    return (normalized.groupBy("normalized_text").agg(
        F.count_distinct("content_id").alias("messages"),
        F.min("content_id").alias("first_content_id"), F.max("content_id").alias("last_content_id"))
        .where(F.col("messages") >= 2))


def email_domain_counts(users: DataFrame) -> DataFrame:
    """Accounts per e-mail domain, case-insensitively."""
    with_email = once(users.select("user_id", "email"), "user_id").where(F.col("email").isNotNull())
    after_at = F.when(F.col("email").contains("@"), F.substring_index("email", "@", -1)).otherwise(F.lit(""))
    return (with_email.select("user_id", simple_lower(strip_space(after_at)).alias("domain"))
            .groupBy("domain").agg(F.count("*").alias("users")))


def username_collisions(users: DataFrame) -> DataFrame:
    """Usernames that differ only by case or surrounding white space."""
    named = once(users.select("user_id", "username"), "user_id").where(F.col("username").isNotNull())
    normalized = named.select("user_id", "username", simple_lower(strip_space("username")).alias("normalized_name"))
    return (normalized.where(F.col("normalized_name") != "").groupBy("normalized_name")
            .agg(F.count("*").alias("users"), F.count_distinct("username").alias("spellings"))
            .where(F.col("users") >= 2))


_WS = WHITE_SPACE
_LINK_AUTHORS_SQL = """
links AS (SELECT DISTINCT id, log_id, content_id FROM content_links),
logs AS (SELECT DISTINCT log_id, user_id FROM activity_logs),
la AS (SELECT l.id, l.content_id, g.user_id FROM links l JOIN logs g USING (log_id))
"""

# Reference SQL (DuckDB) over tables registered under their store names.
TOPIC_STATS_SQL = f"""
WITH {_LINK_AUTHORS_SQL},
c AS (SELECT DISTINCT content_id, type, created_at FROM forum_content),
t AS (SELECT content_id, created_at FROM c WHERE type = 'Тема')
SELECT t.content_id, (SELECT any_value(title) FROM forum_topics x WHERE x.content_id = t.content_id) AS title,
       t.created_at,
       CAST((SELECT count(*) FROM forum_messages m WHERE m.topic_id = t.content_id) AS BIGINT) AS messages,
       CAST((SELECT count(DISTINCT la.user_id) FROM forum_messages m JOIN la ON la.content_id = m.content_id
             WHERE m.topic_id = t.content_id) AS BIGINT) AS distinct_authors,
       (SELECT min(c2.created_at) FROM forum_messages m JOIN c c2 ON c2.content_id = m.content_id
        WHERE m.topic_id = t.content_id) AS first_message_at,
       (SELECT max(c2.created_at) FROM forum_messages m JOIN c c2 ON c2.content_id = m.content_id
        WHERE m.topic_id = t.content_id) AS last_message_at
FROM t
"""
TOP_TOPICS_SQL = """
WITH t AS (SELECT DISTINCT content_id FROM forum_content WHERE type = 'Тема'),
n AS (SELECT t.content_id, (SELECT count(*) FROM forum_messages m WHERE m.topic_id = t.content_id) AS messages FROM t)
SELECT CAST(row_number() OVER (ORDER BY messages DESC, content_id) AS BIGINT) AS rank, n.content_id,
       (SELECT any_value(title) FROM forum_topics x WHERE x.content_id = n.content_id) AS title,
       CAST(messages AS BIGINT) AS messages
FROM n ORDER BY messages DESC, content_id LIMIT 10
"""
TOP_POSTERS_SQL = f"""
WITH {_LINK_AUTHORS_SQL},
m AS (SELECT DISTINCT content_id FROM forum_content WHERE type = 'Сообщение'),
w AS (SELECT la.user_id, count(DISTINCT la.content_id) AS messages FROM la JOIN m USING (content_id) GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY messages DESC, user_id) AS BIGINT) AS rank, w.user_id,
       (SELECT any_value(username) FROM forum_users u WHERE u.user_id = w.user_id) AS username,
       CAST(messages AS BIGINT) AS messages
FROM w ORDER BY messages DESC, user_id LIMIT 10
"""
ANONYMOUS_SHARE_BY_TOPIC_SQL = f"""
WITH {_LINK_AUTHORS_SQL},
u AS (SELECT DISTINCT user_id, username FROM forum_users),
t AS (SELECT DISTINCT content_id FROM forum_content WHERE type = 'Тема'),
ch AS (SELECT m.topic_id, u.username FROM forum_messages m JOIN la ON la.content_id = m.content_id
       JOIN u ON u.user_id = la.user_id),
g AS (SELECT t.content_id, (SELECT count(*) FROM forum_messages m WHERE m.topic_id = t.content_id) AS messages,
             (SELECT count(*) FROM ch WHERE ch.topic_id = t.content_id) AS chains,
             (SELECT count(*) FROM ch WHERE ch.topic_id = t.content_id AND ch.username IS NULL) AS anon
      FROM t)
SELECT content_id, CAST(messages AS BIGINT) AS messages, CAST(chains AS BIGINT) AS chains,
       CAST(anon AS BIGINT) AS anonymous_chains,
       CAST(printf('%.1f', CAST(anon AS DOUBLE) / greatest(chains, 1) * 100) AS DOUBLE) AS anonymous_pct
FROM g
"""
DELETIONS_BY_DAY_SQL = """
WITH c AS (SELECT DISTINCT content_id, type, deleted_at FROM forum_content WHERE deleted_at IS NOT NULL)
SELECT CAST(deleted_at AS DATE) AS date,
       CAST(count(*) FILTER (WHERE type = 'Тема') AS BIGINT) AS topics_deleted,
       CAST(count(*) FILTER (WHERE type = 'Сообщение') AS BIGINT) AS messages_deleted,
       CAST(count(*) FILTER (WHERE type IS NULL OR type NOT IN ('Тема', 'Сообщение')) AS BIGINT) AS other_deleted
FROM c GROUP BY 1
"""
MESSAGE_LENGTH_BY_DAY_SQL = """
WITH c AS (SELECT DISTINCT content_id, created_at FROM forum_content),
m AS (SELECT CAST(c.created_at AS DATE) AS date, length(m.message_content) AS n
      FROM forum_messages m JOIN c USING (content_id))
SELECT date, CAST(count(*) AS BIGINT) AS messages, CAST(sum(n) AS BIGINT) AS total_chars,
       sum(n) / count(*) AS avg_chars, CAST(max(n) AS BIGINT) AS max_chars,
       CAST(count(*) FILTER (WHERE n = 0) AS BIGINT) AS empty_messages
FROM m GROUP BY date
"""
DUPLICATE_MESSAGES_SQL = f"""
WITH n AS (SELECT content_id,
                  regexp_replace(regexp_replace(lower(message_content), '{_WS}+', ' ', 'g'),
                                 '^{_WS}+|{_WS}+$', '', 'g') AS normalized_text
           FROM forum_messages)
SELECT normalized_text, CAST(count(DISTINCT content_id) AS BIGINT) AS messages,
       min(content_id) AS first_content_id, max(content_id) AS last_content_id
FROM n WHERE normalized_text <> '' GROUP BY 1 HAVING count(DISTINCT content_id) >= 2
"""
EMAIL_DOMAIN_COUNTS_SQL = f"""
WITH u AS (SELECT DISTINCT user_id, email FROM forum_users WHERE email IS NOT NULL)
SELECT lower(regexp_replace(CASE WHEN strpos(email, '@') > 0 THEN split_part(email, '@', -1) ELSE '' END,
                            '^{_WS}+|{_WS}+$', '', 'g')) AS domain,
       CAST(count(*) AS BIGINT) AS users
FROM u GROUP BY 1
"""
USERNAME_COLLISIONS_SQL = f"""
WITH u AS (SELECT DISTINCT user_id, username FROM forum_users WHERE username IS NOT NULL),
n AS (SELECT user_id, username, lower(regexp_replace(username, '^{_WS}+|{_WS}+$', '', 'g')) AS normalized_name FROM u)
SELECT normalized_name, CAST(count(*) AS BIGINT) AS users, CAST(count(DISTINCT username) AS BIGINT) AS spellings
FROM n WHERE normalized_name <> '' GROUP BY 1 HAVING count(*) >= 2
"""
TOPIC_LIFETIME_SQL = """
WITH t AS (SELECT DISTINCT content_id, created_at, deleted_at FROM forum_content WHERE type = 'Тема'),
c AS (SELECT DISTINCT content_id, created_at FROM forum_content),
n AS (SELECT topic_id, count(*) AS messages FROM forum_messages GROUP BY 1),
m AS (SELECT f.topic_id, max(c.created_at) AS last_message_at FROM forum_messages f JOIN c USING (content_id) GROUP BY 1)
SELECT t.content_id, t.created_at, t.deleted_at, CAST(coalesce(n.messages, 0) AS BIGINT) AS messages, m.last_message_at,
       CAST(floor(date_diff('microsecond', t.created_at, m.last_message_at) / 1000000.0) AS BIGINT) AS active_seconds,
       t.deleted_at IS NOT NULL AS is_deleted
FROM t LEFT JOIN n ON n.topic_id = t.content_id LEFT JOIN m ON m.topic_id = t.content_id
"""
