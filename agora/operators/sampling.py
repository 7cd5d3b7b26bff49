"""Seeded generation of forum data: row expansion, key sampling, failure padding and whole months.

Every random choice is a hash of (seed, purpose, row keys), never ``rand()``, so the output is
the same however the input is partitioned. Data grows through ``shards`` (independent copies
of each day's activity), not through longer arrays, so no single row explodes into many.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agora.functions.expressions import day_start, seeded_hash
from agora.operators.ids import assign_ids, max_id, running_count
from agora.operators.ingest import flatten_catalogue
from agora.operators.relations import anonymous_users, combine_users, key_pool, once
from agora.operators.skew import hot_keys, join_hot_split
from agora.schema import CREATE_TOPIC, MESSAGE, TOPIC, WRITE_MESSAGE, Tables
from agora.session import work_dir

# Syllables that generated names and text are built from: Latin, then Cyrillic.
SYLLABLES = ("ka", "lo", "mi", "ra", "to", "ne", "su", "vi", "da", "pe", "gor", "lin",
             "ба", "ро", "ки", "му", "ле", "на", "ти", "со", "ве", "зу", "дор", "лин")


def _stage(df: DataFrame) -> DataFrame:
    """Materialize a generation stage with a reliable checkpoint, keeping later plans short."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _draw(seed: int, purpose: str, n: int | Column, *keys: Column | str) -> Column:
    """A uniform integer in 0..n-1 from the seeded hash."""
    return F.pmod(seeded_hash(seed, purpose, *keys), n if isinstance(n, Column) else F.lit(n))


def _word(seed: int, purpose: str, *keys: Column | str) -> Column:
    syl = F.array(*[F.lit(s) for s in SYLLABLES])
    parts = [F.element_at(syl, (_draw(seed, f"{purpose}:{i}", len(SYLLABLES), *keys) + 1).cast("int"))
             for i in range(3)]
    return F.initcap(F.concat(*parts))


def _sentence(seed: int, purpose: str, words: int, *keys: Column | str) -> Column:
    return F.concat_ws(" ", *[_word(seed, f"{purpose}:{w}", *keys) for w in range(words)])


def date_range(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per calendar date from ``start`` to ``end`` inclusive."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY")))
                                 .alias("date"))


def date_shards(spark: SparkSession, start: dt.date, end: dt.date, shards: int) -> DataFrame:
    """Every date with every shard number from 0, spread over the session's partitions from the start."""
    slot = F.col("id")
    return spark.range((end - start).days * shards + shards).select(
        F.date_add(F.lit(start), F.floor(slot / shards).cast("int")).alias("date"), (slot % shards).alias("shard"))


def expand_rows(df: DataFrame, keys: list[str], seed: int, lo: int = 5, hi: int = 10,
                purpose: str = "expand") -> DataFrame:
    """Repeat each row k times, k uniform in ``lo..hi`` drawn from (seed, keys); add ``copy`` = 1..k."""
    k = (F.lit(lo) + _draw(seed, purpose, hi - lo + 1, *keys)).cast("bigint")
    return df.select("*", F.explode(F.sequence(F.lit(1).cast("bigint"), k)).alias("copy"))


def expand_dates_and_actions(actions: DataFrame, start: dt.date, end: dt.date, seed: int,
                             lo: int = 5, hi: int = 10) -> DataFrame:
    """The event skeleton of a generated month: each date and action repeated ``lo..hi`` times."""
    pairs = actions.select("action_id").distinct().select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("date"), "action_id")
    return expand_rows(pairs, ["date", "action_id"], seed, lo, hi).select("date", "action_id", "copy")


def sample_keys(events: DataFrame, users: DataFrame, seed: int) -> DataFrame:
    """Give every event a user drawn uniformly from those created at or before the event's time.

    Users and events are put on one timeline (users first on equal times); a global running
    count of users gives both each user's rank in the pool and each event's pool size. The draw
    ``1 + hash(seed, event_seq) mod size`` then meets the pool on rank, an equi-join.
    """
    pool = once(key_pool(users, "user_id"), "user_id").where(F.col("created_at").isNotNull())
    timeline = (pool.select(F.col("created_at").alias("t"), F.lit(0).alias("prio"), F.col("user_id").alias("id"))
                .unionByName(once(events.select("event_seq", "created_at"), "event_seq")
                             .select(F.col("created_at").alias("t"), F.lit(1).alias("prio"),
                                     F.col("event_seq").alias("id"))))
    counted = running_count(timeline.where(F.col("t").isNotNull()), ["t", "prio", "id"], F.col("prio") == 0, "size")
    ranks = counted.where(F.col("prio") == 0).select(F.col("size").alias("rank"), F.col("id").alias("sampled_user_id"))
    drawn = counted.where(F.col("prio") == 1).select(
        F.col("id").alias("event_seq"), F.col("t").alias("created_at"),
        F.when(F.col("size") > 0, _draw(seed, "user", F.col("size"), "id") + 1).alias("rank"))
    undated = once(events.select("event_seq", "created_at"), "event_seq").where(F.col("created_at").isNull()).select(
        "event_seq", "created_at", F.lit(None).cast("bigint").alias("rank"))
    drawn = drawn.unionByName(undated)
    hot = hot_keys(drawn.select("rank"), "rank")
    return join_hot_split(drawn, ranks, "rank", "left", hot).select("event_seq", "created_at", "sampled_user_id")


def top_up_failures(logs: DataFrame, users: DataFrame, start: dt.date, end: dt.date, seed: int,
                    minimum: int = 2) -> DataFrame:
    """New refused topic creations padding every date to at least ``minimum`` of them.

    Users are drawn from anonymous accounts created on or before the date. The padding holds
    at most ``minimum`` rows per date, so it is numbered and broadcast as a small table.
    """
    spark = logs.sparkSession
    dates = date_range(spark, start, end)
    refused = (once(logs, "log_id").where((F.col("action_id") == CREATE_TOPIC) & (F.col("is_success") == F.lit(False))
                                          & F.col("created_at").isNotNull())
               .groupBy(F.to_date("created_at").alias("date")).agg(F.count("*").alias("f")))
    anon = once(key_pool(anonymous_users(users), "user_id"), "user_id").where(F.col("created_at").isNotNull())
    ranked = assign_ids(anon, "rank", ["created_at", "user_id"])
    per_date = ranked.groupBy(F.to_date("created_at").alias("date")).agg(F.max("rank").alias("top"))
    sizes = (dates.select("date", F.lit(0).cast("bigint").alias("top")).unionByName(per_date)
             .withColumn("size", F.max("top").over(Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy("date").agg(F.max("size").alias("size")))
    gaps = (dates.join(refused, "date", "left").join(sizes, "date", "left")
            .select("date", F.greatest(F.lit(minimum) - F.coalesce("f", F.lit(0)), F.lit(0)).alias("missing"),
                    F.coalesce("size", F.lit(0)).alias("size")))
    pads = gaps.where(F.col("missing") > 0).select(
        "date", "size", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("missing").cast("bigint"))).alias("draw"))
    pads = pads.withColumn("rank", F.when(F.col("size") > 0, _draw(seed, "pad", F.col("size"), "date", "draw") + 1))
    start_id = max_id(logs, "log_id")
    numbered = pads.withColumn("log_id", (F.lit(start_id) + F.row_number().over(Window.orderBy("date", "draw"))).cast("bigint"))
    picked = ranked.select("rank", "user_id").join(F.broadcast(numbered.where(F.col("rank").isNotNull())), "rank")
    empty = numbered.where(F.col("rank").isNull()).withColumn("user_id", F.lit(None).cast("bigint"))
    return picked.unionByName(empty.select(*picked.columns)).select(
        "log_id", "user_id", F.lit(CREATE_TOPIC).cast("bigint").alias("action_id"),
        F.lit(False).alias("is_success"), day_start(F.year("date"), F.month("date"), F.dayofmonth("date")).alias("created_at"))


def synthetic_forum_tables(catalogue: DataFrame, start: dt.date, end: dt.date, seed: int, shards: int = 1,
                           lo: int = 5, hi: int = 10, minimum_failures: int = 2) -> Tables:
    """A seeded month of forum activity as the seven tables, valid under every schema rule.

    Per date and shard: ``lo..hi`` registered users and as many anonymous ones; per date,
    action and shard ``lo..hi`` events by users that exist by then. Anonymous topic attempts are
    logged as refused without content; a message goes to a topic drawn from those created by
    then, or is not written when there is none. Dates are padded to ``minimum_failures``
    refused attempts. Every timestamp is midnight and nothing is deleted.
    """
    spark = catalogue.sparkSession
    actions = flatten_catalogue(catalogue)
    day_no = F.datediff("date", F.lit("1970-01-01").cast("date")).cast("bigint")
    days = date_shards(spark, start, end, shards)
    midnight = day_start(F.year("date"), F.month("date"), F.dayofmonth("date"))

    # Row keys leave room for every copy number and action id.
    action_ids = sorted(r.action_id for r in actions.select("action_id").distinct().collect())
    copies, kinds = max(16, hi + 1), max(16, max(action_ids, default=0) + 1)

    # Users: n registered and n anonymous per date and shard, numbered in (date, shard, kind, i) order.
    n = (F.lit(lo) + _draw(seed, "users", hi - lo + 1, "date", "shard")).cast("bigint")
    people = days.select("date", "shard", F.explode(F.sequence(F.lit(1).cast("bigint"), n)).alias("i"),
                         F.explode(F.array(F.lit(0), F.lit(1))).alias("kind"))
    people = people.withColumn("ukey", ((day_no * shards + F.col("shard")) * 2 + F.col("kind")) * copies + F.col("i"))
    people = _stage(assign_ids(people, "user_id", "ukey"))
    name = F.concat(_word(seed, "name", "ukey"), F.lit("_"), F.col("ukey").cast("string"))
    registered = F.col("kind") == 0
    users = _stage(combine_users(
        people.where(registered).select(
            "user_id", name.alias("username"), F.sha2(F.concat(F.lit(f"{seed}:"), name), 256).alias("password_hash"),
            F.concat(F.lower(name), F.lit("@example.com")).alias("email"), midnight.alias("created_at"), "date"),
        people.where(~registered).select("user_id", midnight.alias("created_at"), "date")))
    pool = (users.groupBy("date").agg(F.max("user_id").alias("top"))
            .select("date", F.max("top").over(Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0))
                    .alias("pool")))
    flags = users.select("user_id", F.col("username").isNotNull().alias("is_registered"))

    # Events: lo..hi per date, action and shard, each by a user drawn from those existing by then.
    # The catalogue is a handful of rows, so its ids are taken as literals.
    pairs = days.select("date", "shard", F.explode(F.array(*[F.lit(i) for i in action_ids])).alias("action_id"))
    events = expand_rows(pairs, ["date", "action_id", "shard"], seed, lo, hi, "events")
    events = events.withColumn("ekey", ((day_no * kinds + F.col("action_id")) * shards + F.col("shard")) * copies + F.col("copy"))
    events = (events.join(F.broadcast(pool), "date")
              .withColumn("user_id", _draw(seed, "author", F.col("pool"), "ekey") + 1)
              .join(flags, "user_id"))
    events = _stage(events.withColumn("is_success", F.when(F.col("action_id") == CREATE_TOPIC, F.col("is_registered"))
                                      .otherwise(F.lit(True))))

    # Topics, then messages to a topic drawn from those created by then.
    topics = _stage(assign_ids(events.where((F.col("action_id") == CREATE_TOPIC) & F.col("is_success")),
                               "content_id", "ekey"))
    topic_pool = (topics.groupBy("date").agg(F.max("content_id").alias("top"))
                  .unionByName(date_range(spark, start, end).select("date", F.lit(None).cast("bigint").alias("top")))
                  .select("date", F.max("top").over(Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0))
                          .alias("topics"))
                  .groupBy("date").agg(F.max("topics").alias("topics")))
    last_topic = topics.agg(F.coalesce(F.max("content_id"), F.lit(0))).first()[0]
    wanted = events.where(F.col("action_id") == WRITE_MESSAGE).join(F.broadcast(topic_pool), "date")
    messages = _stage(assign_ids(wanted.where(F.col("topics").isNotNull())
                                 .withColumn("topic_id", _draw(seed, "topic", F.col("topics"), "ekey") + 1),
                                 "content_id", "ekey", start=last_topic + 1))
    stored = events.join(wanted.where(F.col("topics").isNull()).select("ekey"), "ekey", "left_anti")
    logs_ = assign_ids(stored, "log_id", "ekey")
    with_content = _stage(logs_.join(topics.select("ekey", "content_id").unionByName(
        messages.select("ekey", "content_id")), "ekey", "left"))

    logs = with_content.select("log_id", "user_id", F.col("action_id").cast("bigint"), "is_success",
                               midnight.alias("created_at"))
    made = with_content.where(F.col("content_id").isNotNull())
    content = made.select("content_id", F.when(F.col("action_id") == CREATE_TOPIC, F.lit(TOPIC))
                          .otherwise(F.lit(MESSAGE)).alias("type"), midnight.alias("created_at"),
                          F.lit(None).cast("timestamp_ntz").alias("deleted_at"))
    topic_rows = _stage(topics.select("content_id", F.concat(_sentence(seed, "title", 3, "ekey"), F.lit(" #"),
                                                             F.col("content_id").cast("string")).alias("title")))
    message_rows = _stage(messages.select("content_id", "topic_id",
                                          _sentence(seed, "body", 8, "ekey").alias("message_content")))
    links = made.select(F.col("content_id").alias("id"), "log_id", "content_id")
    user_rows = users.drop("date")
    logs = _stage(logs)
    padding = _stage(top_up_failures(logs, user_rows, start, end, seed, minimum_failures))
    return Tables(users=user_rows, content=content, topics=topic_rows, messages=message_rows,
                  logs=logs.unionByName(padding), actions=actions, links=links)


def _hash_sql(purpose: str, *keys: str, seed: int = 42) -> str:
    parts = ", ".join([f"'{seed}'", f"'{purpose}'"] + [f"CAST({k} AS VARCHAR)" for k in keys])
    return f"CAST('0x' || substr(md5(concat_ws(':', {parts})), 1, 15) AS BIGINT)"


# Reference SQL (DuckDB) recomputing the same seeded draws (seed 42, January 2025).
EXPAND_ROWS_SQL = f"""
WITH d AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-01-31', INTERVAL 1 DAY)) AS DATE) AS date),
p AS (SELECT d.date, a.action_id, 5 + {_hash_sql('expand', 'd.date', 'a.action_id')} % 6 AS k
      FROM d, (SELECT DISTINCT action_id FROM action_types) a)
SELECT p.date, p.action_id, CAST(c.range AS BIGINT) AS copy FROM p, range(1, 11) c WHERE c.range <= p.k
"""
SAMPLE_KEYS_SQL = f"""
WITH u AS (SELECT DISTINCT user_id, created_at FROM forum_users WHERE created_at IS NOT NULL),
r AS (SELECT user_id, created_at, row_number() OVER (ORDER BY created_at, user_id) AS rank FROM u),
e AS (SELECT DISTINCT event_seq, created_at FROM raw_events),
s AS (SELECT e.event_seq, e.created_at, (SELECT count(*) FROM u WHERE u.created_at <= e.created_at) AS size FROM e)
SELECT s.event_seq, s.created_at, r.user_id AS sampled_user_id
FROM s LEFT JOIN r ON s.size > 0 AND r.rank = 1 + {_hash_sql('user', 's.event_seq')} % s.size
"""
TOP_UP_FAILURES_SQL = f"""
WITH d AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-01-31', INTERVAL 1 DAY)) AS DATE) AS date),
l AS (SELECT DISTINCT * FROM activity_logs),
f AS (SELECT CAST(created_at AS DATE) AS date, count(*) AS f FROM l
      WHERE action_id = 5 AND is_success = false AND created_at IS NOT NULL GROUP BY 1),
a AS (SELECT DISTINCT user_id, created_at FROM forum_users WHERE username IS NULL AND created_at IS NOT NULL),
r AS (SELECT user_id, created_at, row_number() OVER (ORDER BY created_at, user_id) AS rank FROM a),
g AS (SELECT d.date, greatest(2 - coalesce(f.f, 0), 0) AS missing,
             (SELECT count(*) FROM a WHERE CAST(a.created_at AS DATE) <= d.date) AS size
      FROM d LEFT JOIN f USING (date)),
p AS (SELECT g.date, g.size, CAST(k.range AS BIGINT) AS draw FROM g, range(1, 3) k WHERE k.range <= g.missing),
n AS (SELECT *, (SELECT coalesce(max(log_id), 0) FROM activity_logs) + row_number() OVER (ORDER BY date, draw) AS log_id,
             CASE WHEN size > 0 THEN 1 + {_hash_sql('pad', 'date', 'draw')} % size END AS rank FROM p)
SELECT CAST(n.log_id AS BIGINT) AS log_id, r.user_id, CAST(5 AS BIGINT) AS action_id, false AS is_success,
       CAST(n.date AS TIMESTAMP) AS created_at
FROM n LEFT JOIN r ON r.rank = n.rank
"""
