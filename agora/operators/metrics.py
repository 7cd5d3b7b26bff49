"""The daily forum report and its parts.

Days are days of the month (N.B. two months fold together; see ``rows_outside_month`` and
``daily_report_by_date``). Every per-day metric is one grouped aggregation over a whole table
instead of one query per day, so the plan's size does not grow with the day range. The per-day
results hold at most 31 rows, so joining them onto the day axis is a broadcast of bounded size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.expressions import (
    calendar_date, day_key, guarded_pct, round_tenth_exact, round_tenth_scaled)
from agora.operators.relations import (
    align_to_days, chains_by_day, content_before_day, content_of_type, content_on_day, day_range, day_spine, message_chains, once,
    order_by_day, registered_users, user_flags)
from agora.operators.skew import spread
from agora.schema import CREATE_TOPIC, MESSAGE, TOPIC, Tables

# Days of the month: topic growth always looks at every earlier day, even below ``min_day``.
MONTH_DAYS = (1, 31)


def new_accounts_by_day(users: DataFrame) -> DataFrame:
    """Registered users created per day of month, with a last NULL-day row for undated ones."""
    reg = spread(registered_users(users).select(day_key("created_at").alias("day"), "user_id"), "user_id", users.count())
    return order_by_day(reg.groupBy("day").agg(F.count_distinct("user_id").alias("new_accounts")))


def content_counts_by_day(content: DataFrame) -> DataFrame:
    """New messages and new topics per day of month from one scan of the content table."""
    kinds = once(content.where(F.col("type").isin(MESSAGE, TOPIC))
                 .select("content_id", "type", day_key("created_at").alias("day")), "content_id", content.count())
    return kinds.groupBy("day").agg(
        F.count_if(F.col("type") == MESSAGE).alias("new_messages"),
        F.count_if(F.col("type") == TOPIC).alias("new_topics"))


def _count_by_day(content: DataFrame, kind: str, name: str) -> DataFrame:
    rows = content_of_type(content, kind).select("content_id", day_key("created_at").alias("day"))
    return rows.groupBy("day").agg(F.count_distinct("content_id").alias(name))


def new_messages_by_day(content: DataFrame) -> DataFrame:
    """Distinct message content rows per day of month (the messages table is not read)."""
    return _count_by_day(content, MESSAGE, "new_messages")


def new_topics_by_day(content: DataFrame) -> DataFrame:
    """Distinct topic content rows per day of month; deleted topics still count."""
    return _count_by_day(content, TOPIC, "new_topics")


def _prior(counts: DataFrame, col: str, order: str) -> F.Column:
    frame = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(col).over(frame), F.lit(0)).cast("bigint")


def topics_before_day(content: DataFrame) -> DataFrame:
    """For each day 1..31, topics created on strictly earlier days of the month.

    The running total is a window over the 31-row day axis, so its single partition is tiny.
    """
    counts = align_to_days(new_topics_by_day(content), *MONTH_DAYS)
    return counts.select("day", _prior(counts, "new_topics", "day").alias("prior_topics"))


def topic_growth_on(content: DataFrame, day: int) -> DataFrame:
    """One row for one day of the month: its ``new_topics``, the ``prior_topics`` of earlier days, and their ratio ``new_topics_pct``."""
    stored = once(content.select("content_id", "type", "created_at"), "content_id")
    counted = (content_on_day(stored, TOPIC, day).select(F.lit(True).alias("new"))
               .unionByName(content_before_day(stored, TOPIC, day).select(F.lit(False).alias("new")))
               .agg(F.count_if("new").alias("new_topics"), F.count_if(~F.col("new")).alias("prior_topics")))
    return counted.select(F.lit(day).cast("bigint").alias("day"), "new_topics", "prior_topics",
                                  round_tenth_scaled(guarded_pct(F.col("new_topics"), F.col("prior_topics"))).alias("new_topics_pct"))


def anonymous_messages_pct(tables: Tables, min_day: int = 1, max_day: int = 31) -> DataFrame:
    """Per day: anonymous message authorship chains over all chains, in percent."""
    chains = align_to_days(chains_by_day(tables), min_day, max_day)
    return chains.select("day", round_tenth_exact(
        guarded_pct(F.col("anonymous_chains"), F.col("chains"))).alias("anonymous_messages_pct"))


def _topic_growth(new: str, prior: str) -> F.Column:
    return round_tenth_scaled(guarded_pct(F.col(new), F.col(prior)))


def new_topics_pct(content: DataFrame, min_day: int = 1, max_day: int = 31) -> DataFrame:
    """Per day: that day's topics over all topics of earlier days, in percent (may exceed 100)."""
    counts = align_to_days(new_topics_by_day(content), *MONTH_DAYS)
    growth = counts.select("day", "new_topics", _prior(counts, "new_topics", "day").alias("prior"))
    return day_range(growth.select("day", _topic_growth("new_topics", "prior").alias("new_topics_pct")),
                     min_day, max_day)


def daily_report(tables: Tables, min_day: int = 1, max_day: int = 31) -> DataFrame:
    """The five report columns for each day ``min_day..max_day``, ordered by day.

    One lazy plan: a users scan, one content scan for both message and topic counts, and one
    chain join; all per-day pieces are at most 31 rows before they meet on the day axis.
    """
    accounts = new_accounts_by_day(tables.users).where(F.col("day").isNotNull())
    content = content_counts_by_day(tables.content)
    chains = chains_by_day(tables)
    spark = tables.users.sparkSession
    full = (day_spine(spark, *MONTH_DAYS)
            .join(F.broadcast(accounts), "day", "left")
            .join(F.broadcast(content), "day", "left")
            .join(F.broadcast(chains), "day", "left")
            .fillna(0, ["new_accounts", "new_messages", "new_topics", "chains", "anonymous_chains"]))
    full = full.withColumn("prior_topics", _prior(full, "new_topics", "day"))
    report = full.select(
        "day", "new_accounts", "new_messages",
        round_tenth_exact(guarded_pct(F.col("anonymous_chains"), F.col("chains"))).alias("anonymous_messages_pct"),
        _topic_growth("new_topics", "prior_topics").alias("new_topics_pct"))
    return day_range(report, min_day, max_day).orderBy("day")


def daily_report_by_date(tables: Tables) -> DataFrame:
    """The daily report keyed by calendar date, from the first to the last dated user or content row."""
    users = once(tables.users.select("user_id", "username", "created_at"), "user_id")
    content = once(tables.content.select("content_id", "type", "created_at"), "content_id")
    accounts = (registered_users(users).where(F.col("created_at").isNotNull())
                .groupBy(calendar_date("created_at").alias("date")).agg(F.count("*").alias("new_accounts")))
    counts = (content.where(F.col("type").isin(MESSAGE, TOPIC))
              .groupBy(calendar_date("created_at").alias("date"))
              .agg(F.count_if(F.col("type") == MESSAGE).alias("new_messages"),
                   F.count_if(F.col("type") == TOPIC).alias("new_topics")))
    per_user = (message_chains(tables).groupBy(calendar_date("created_at").alias("date"), "user_id")
                .agg(F.count("*").alias("n")))
    chains = (per_user.join(user_flags(tables.users), "user_id").groupBy("date")
              .agg(F.sum("n").alias("chains"),
                   F.sum(F.when(~F.col("is_registered"), F.col("n")).otherwise(0)).alias("anonymous_chains")))
    bounds = (users.select("created_at").unionByName(content.select("created_at"))
              .agg(F.min(calendar_date("created_at")).alias("lo"), F.max(calendar_date("created_at")).alias("hi")))
    dates = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date")).where(F.col("date").isNotNull())
    full = (dates.join(accounts, "date", "left").join(counts, "date", "left").join(chains, "date", "left")
            .fillna(0, ["new_accounts", "new_messages", "new_topics", "chains", "anonymous_chains"]))
    full = full.withColumn("prior_topics", _prior(full, "new_topics", "date"))
    return full.select(
        "date", "new_accounts", "new_messages",
        round_tenth_exact(guarded_pct(F.col("anonymous_chains"), F.col("chains"))).alias("anonymous_messages_pct"),
        _topic_growth("new_topics", "prior_topics").alias("new_topics_pct")).orderBy("date")


def report_totals(tables: Tables) -> DataFrame:
    """Whole-period totals behind the report: accounts, messages, topics and chains.

    The three sources are tagged, unioned and summed in one aggregation, so no join is needed.
    """
    zero = F.lit(0).cast("bigint")
    names = ["registered_users", "anonymous_users", "messages", "topics", "message_chains", "anonymous_chains"]

    def part(**cols):
        return [cols.get(n, zero).cast("bigint").alias(n) for n in names]

    users = once(tables.users.select("user_id", "username"), "user_id").select(*part(
        registered_users=F.col("username").isNotNull().cast("bigint"),
        anonymous_users=F.col("username").isNull().cast("bigint")))
    content = once(tables.content.where(F.col("type").isin(MESSAGE, TOPIC)).select("content_id", "type"),
                   "content_id").select(*part(
                       messages=(F.col("type") == MESSAGE).cast("bigint"),
                       topics=(F.col("type") == TOPIC).cast("bigint")))
    per_user = message_chains(tables).groupBy("user_id").agg(F.count("*").alias("n"))
    chains = per_user.join(user_flags(tables.users), "user_id").select(*part(
        message_chains=F.col("n"),
        anonymous_chains=F.when(~F.col("is_registered"), F.col("n")).otherwise(0)))
    both = users.unionByName(content).unionByName(chains)
    return both.agg(*[F.coalesce(F.sum(n), zero).cast("bigint").alias(n) for n in names])


def failed_topic_attempts(logs: DataFrame) -> DataFrame:
    """Per calendar date with any log: topic creation attempts and refused ones."""
    dated = once(logs.select("log_id", "action_id", "is_success", "created_at"), "log_id").where(
        F.col("created_at").isNotNull())
    is_topic = F.col("action_id") == CREATE_TOPIC
    return dated.groupBy(calendar_date("created_at").alias("date")).agg(
        F.count_if(is_topic).alias("attempts"),
        F.count_if(is_topic & (F.col("is_success") == F.lit(False))).alias("failures"))


def rows_outside_month(users: DataFrame, content: DataFrame, logs: DataFrame, raw_events: DataFrame,
                       year: int = 2025, month: int = 1) -> DataFrame:
    """Per table: dated rows outside the report's month, undated rows and the outside range."""
    start = F.make_timestamp_ntz(F.lit(year), F.lit(month), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    end = F.make_timestamp_ntz(F.lit(year + month // 12), F.lit(month % 12 + 1), F.lit(1),
                               F.lit(0), F.lit(0), F.lit(0))
    frames = []
    for name, df, key in (("forum_users", users, "user_id"), ("forum_content", content, "content_id"),
                          ("activity_logs", logs, "log_id"), ("raw_events", raw_events, "event_seq")):
        ts = F.col("created_at")
        outside = ts.isNotNull() & ((ts < start) | (ts >= end))
        frames.append(once(df.select(key, "created_at"), key).agg(
            F.count_if(outside).alias("outside_rows"),
            F.count_if(ts.isNull()).alias("null_rows"),
            F.min(F.when(outside, ts)).alias("first_outside"),
            F.max(F.when(outside, ts)).alias("last_outside")).select(F.lit(name).alias("table_name"), "*"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


_DEDUPED_VIEWS = """
users AS (SELECT DISTINCT user_id, username, created_at FROM forum_users),
content AS (SELECT DISTINCT content_id, type, created_at FROM forum_content),
links AS (SELECT DISTINCT id, log_id, content_id FROM content_links),
logs AS (SELECT DISTINCT log_id, user_id FROM activity_logs),
chains AS (
  SELECT l.id, c.created_at, u.username
  FROM content c JOIN links l ON l.content_id = c.content_id
  JOIN logs g ON g.log_id = l.log_id JOIN users u ON u.user_id = g.user_id
  WHERE c.type = 'Сообщение')
"""

# Reference SQL (DuckDB) for each report piece, over tables registered under their store names.
NEW_ACCOUNTS_BY_DAY_SQL = """
SELECT CAST(extract(day FROM created_at) AS BIGINT) AS day, CAST(count(DISTINCT user_id) AS BIGINT) AS new_accounts
FROM forum_users WHERE username IS NOT NULL GROUP BY 1 ORDER BY 1 NULLS LAST
"""
NEW_MESSAGES_BY_DAY_SQL = """
SELECT CAST(extract(day FROM created_at) AS BIGINT) AS day, CAST(count(DISTINCT content_id) AS BIGINT) AS new_messages
FROM forum_content WHERE type = 'Сообщение' GROUP BY 1
"""
NEW_TOPICS_BY_DAY_SQL = """
SELECT CAST(extract(day FROM created_at) AS BIGINT) AS day, CAST(count(DISTINCT content_id) AS BIGINT) AS new_topics
FROM forum_content WHERE type = 'Тема' GROUP BY 1
"""
TOPICS_BEFORE_DAY_SQL = """
WITH t AS (SELECT DISTINCT content_id, extract(day FROM created_at) AS day FROM forum_content WHERE type = 'Тема')
SELECT CAST(d.range AS BIGINT) AS day,
       CAST((SELECT count(*) FROM t WHERE t.day < d.range) AS BIGINT) AS prior_topics
FROM range(1, 32) d
"""
ANONYMOUS_MESSAGES_PCT_SQL = f"""
WITH {_DEDUPED_VIEWS},
per_day AS (SELECT extract(day FROM created_at) AS day, count(*) AS n,
                   count(*) FILTER (WHERE username IS NULL) AS a FROM chains GROUP BY 1)
SELECT CAST(d.range AS BIGINT) AS day,
       CAST(printf('%.1f', CAST(coalesce(p.a, 0) AS DOUBLE) / greatest(coalesce(p.n, 0), 1) * 100) AS DOUBLE)
         AS anonymous_messages_pct
FROM range(1, 32) d LEFT JOIN per_day p ON p.day = d.range
"""
NEW_TOPICS_PCT_SQL = """
WITH t AS (SELECT DISTINCT content_id, extract(day FROM created_at) AS day FROM forum_content WHERE type = 'Тема'),
g AS (SELECT d.range AS day, (SELECT count(*) FROM t WHERE t.day = d.range) AS n,
             (SELECT count(*) FROM t WHERE t.day < d.range) AS b FROM range(1, 32) d)
SELECT CAST(day AS BIGINT) AS day,
       round_even(CAST(n AS DOUBLE) / greatest(b, 1) * 100 * 10, 0) / 10 AS new_topics_pct
FROM g
"""
DAILY_REPORT_SQL = f"""
WITH {_DEDUPED_VIEWS},
t AS (SELECT content_id, extract(day FROM created_at) AS day FROM content WHERE type = 'Тема'),
g AS (
  SELECT d.range AS day,
    (SELECT count(*) FROM users u WHERE u.username IS NOT NULL AND extract(day FROM u.created_at) = d.range) AS acc,
    (SELECT count(*) FROM content c WHERE c.type = 'Сообщение' AND extract(day FROM c.created_at) = d.range) AS msg,
    (SELECT count(*) FROM chains h WHERE extract(day FROM h.created_at) = d.range) AS ch,
    (SELECT count(*) FROM chains h WHERE extract(day FROM h.created_at) = d.range AND h.username IS NULL) AS an,
    (SELECT count(*) FROM t WHERE t.day = d.range) AS n,
    (SELECT count(*) FROM t WHERE t.day < d.range) AS b
  FROM range(1, 32) d)
SELECT CAST(day AS BIGINT) AS day, CAST(acc AS BIGINT) AS new_accounts, CAST(msg AS BIGINT) AS new_messages,
       CAST(printf('%.1f', CAST(an AS DOUBLE) / greatest(ch, 1) * 100) AS DOUBLE) AS anonymous_messages_pct,
       round_even(CAST(n AS DOUBLE) / greatest(b, 1) * 100 * 10, 0) / 10 AS new_topics_pct
FROM g ORDER BY day
"""
MESSAGE_AUTHORS_SQL = """
WITH users AS (SELECT DISTINCT * FROM forum_users),
content AS (SELECT DISTINCT content_id, type, created_at FROM forum_content),
links AS (SELECT DISTINCT id, log_id, content_id FROM content_links),
logs AS (SELECT DISTINCT log_id, user_id FROM activity_logs)
SELECT l.id AS link_id, CAST(extract(day FROM c.created_at) AS BIGINT) AS day, c.content_id, g.log_id, u.user_id,
       u.username, u.password_hash, u.email, u.created_at AS user_created_at
FROM content c JOIN links l ON l.content_id = c.content_id JOIN logs g ON g.log_id = l.log_id
JOIN users u ON u.user_id = g.user_id WHERE c.type = 'Сообщение'
"""
FAILED_TOPIC_ATTEMPTS_SQL = """
WITH logs AS (SELECT DISTINCT * FROM activity_logs WHERE created_at IS NOT NULL)
SELECT CAST(created_at AS DATE) AS date, CAST(count(*) FILTER (WHERE action_id = 5) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE action_id = 5 AND is_success = false) AS BIGINT) AS failures
FROM logs GROUP BY 1
"""
DAILY_REPORT_BY_DATE_SQL = f"""
WITH {_DEDUPED_VIEWS},
t AS (SELECT content_id, CAST(created_at AS DATE) AS date FROM content WHERE type = 'Тема'),
dates AS (
  SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS date FROM (
    SELECT CAST(created_at AS DATE) AS d FROM users UNION ALL SELECT CAST(created_at AS DATE) FROM content)),
g AS (
  SELECT CAST(x.date AS DATE) AS date,
    (SELECT count(*) FROM users u WHERE u.username IS NOT NULL AND CAST(u.created_at AS DATE) = CAST(x.date AS DATE)) AS acc,
    (SELECT count(*) FROM content c WHERE c.type = 'Сообщение' AND CAST(c.created_at AS DATE) = CAST(x.date AS DATE)) AS msg,
    (SELECT count(*) FROM chains h WHERE CAST(h.created_at AS DATE) = CAST(x.date AS DATE)) AS ch,
    (SELECT count(*) FROM chains h WHERE CAST(h.created_at AS DATE) = CAST(x.date AS DATE) AND h.username IS NULL) AS an,
    (SELECT count(*) FROM t WHERE t.date = CAST(x.date AS DATE)) AS n,
    (SELECT count(*) FROM t WHERE t.date < CAST(x.date AS DATE)) AS b
  FROM dates x)
SELECT date, CAST(acc AS BIGINT) AS new_accounts, CAST(msg AS BIGINT) AS new_messages,
       CAST(printf('%.1f', CAST(an AS DOUBLE) / greatest(ch, 1) * 100) AS DOUBLE) AS anonymous_messages_pct,
       round_even(CAST(n AS DOUBLE) / greatest(b, 1) * 100 * 10, 0) / 10 AS new_topics_pct
FROM g ORDER BY date
"""
REPORT_TOTALS_SQL = f"""
WITH {_DEDUPED_VIEWS}
SELECT CAST((SELECT count(*) FROM users WHERE username IS NOT NULL) AS BIGINT) AS registered_users,
       CAST((SELECT count(*) FROM users WHERE username IS NULL) AS BIGINT) AS anonymous_users,
       CAST((SELECT count(*) FROM content WHERE type = 'Сообщение') AS BIGINT) AS messages,
       CAST((SELECT count(*) FROM content WHERE type = 'Тема') AS BIGINT) AS topics,
       CAST((SELECT count(*) FROM chains) AS BIGINT) AS message_chains,
       CAST((SELECT count(*) FROM chains WHERE username IS NULL) AS BIGINT) AS anonymous_chains
"""
ROWS_OUTSIDE_MONTH_SQL = """
WITH t AS (
  SELECT 'forum_users' AS table_name, created_at FROM (SELECT DISTINCT user_id, created_at FROM forum_users)
  UNION ALL SELECT 'forum_content', created_at FROM (SELECT DISTINCT content_id, created_at FROM forum_content)
  UNION ALL SELECT 'activity_logs', created_at FROM (SELECT DISTINCT log_id, created_at FROM activity_logs)
  UNION ALL SELECT 'raw_events', created_at FROM (SELECT DISTINCT event_seq, created_at FROM raw_events)),
f AS (SELECT table_name, created_at,
             created_at IS NOT NULL AND (created_at < TIMESTAMP '2025-01-01' OR created_at >= TIMESTAMP '2025-02-01') AS o
      FROM t)
SELECT table_name, CAST(count(*) FILTER (WHERE o) AS BIGINT) AS outside_rows,
       CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS null_rows,
       min(created_at) FILTER (WHERE o) AS first_outside, max(created_at) FILTER (WHERE o) AS last_outside
FROM f GROUP BY table_name
"""
