"""Ingestion: from a batch of raw events (and signups) to new rows of the store.

The forum stores one log per accepted event; a successful topic creation or a message also
makes a content row, its subtype row and a link from the content to its log. Point lookups of
the original loader (an action's id, whether a user is logged in, a topic to write to) become
joins over the whole batch, and its per-row inserts become id assignment over the whole batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.operators.ids import assign_ids, max_id, running_counts
from agora.operators.relations import once, user_flags
from agora.operators.skew import hot_keys, join_hot_split
from agora.schema import CREATE_TOPIC, CREATE_TOPIC_NAME, MESSAGE, TOPIC, WRITE_MESSAGE, Tables

REJECT_REASONS = ("unknown_action", "unknown_user", "missing_topic", "missing_text")


def resolve_action_ids(events: DataFrame, actions: DataFrame) -> DataFrame:
    """Add ``action_id``: the id of the action type whose name equals the event's action exactly.

    The action table is the fixed catalogue, so it is broadcast.
    """
    names = once(actions.select(F.col("type").alias("action"), "action_id"), "action")
    return events.join(F.broadcast(names), "action", "left")


def flag_logged_in(events: DataFrame, users: DataFrame, hot: list | None = None, rows: int | None = None) -> DataFrame:
    """Add ``is_logged_in``: true for a registered user, false for an anonymous one, NULL if unknown.

    The shared anonymous account sends a large share of events, so its rows join by broadcast. ``hot`` names such accounts
    if they are known; with ``rows``, the row count of the larger table, tasks hold a bounded number of events.
    """
    flags = user_flags(users, rows).withColumnRenamed("is_registered", "is_logged_in")
    hot = hot_keys(events.select("user_id"), "user_id") if hot is None else hot
    return join_hot_split(events, flags, "user_id", "left", hot, rows)


def authorize(events: DataFrame) -> DataFrame:
    """Add ``is_success``: only logged-in users may create topics; everything else is allowed."""
    return events.withColumn(
        "is_success",
        F.when(F.col("action") == F.lit(CREATE_TOPIC_NAME), F.col("is_logged_in")).otherwise(F.lit(True)))


def prepared_events(raw_events: DataFrame, tables: Tables) -> DataFrame:
    """Events once per event_seq with action_id, is_logged_in, is_success and reason (NULL if accepted).

    Events carry texts, so they are dealt out by row count: a task's share does not grow with the batch.
    """
    rows = raw_events.count()
    events = once(raw_events, "event_seq", rows)
    resolved = resolve_action_ids(events, tables.actions)
    hot = hot_keys(raw_events.select("user_id"), "user_id")
    flagged = authorize(flag_logged_in(resolved, tables.users, hot, max(rows, tables.users.count())))
    action = F.col("action_id")
    makes_content = action.isin(CREATE_TOPIC, WRITE_MESSAGE)
    reason = (F.when(action.isNull(), "unknown_action")
              .when(F.col("is_logged_in").isNull(), "unknown_user")
              .when((action == WRITE_MESSAGE) & F.col("topic_id").isNull(), "missing_topic")
              .when(makes_content & F.col("text").isNull(), "missing_text"))
    return flagged.withColumn("reason", reason)


def authorize_events(raw_events: DataFrame, users: DataFrame) -> DataFrame:
    """Per event: whether its user is logged in and whether the forum allows the action."""
    events = once(raw_events.select("event_seq", "user_id", "action"), "event_seq")
    return authorize(flag_logged_in(events, users)).select(
        "event_seq", "user_id", "action", "is_logged_in", "is_success")


def event_rejects(prepared: DataFrame) -> DataFrame:
    """The quarantine: refused events with their raw columns and the first reason that applies."""
    return prepared.where(F.col("reason").isNotNull()).select(
        "event_seq", "user_id", "action", "created_at", "text", "topic_id", "reason")


def number_events(prepared: DataFrame, last_log_id: int, last_content_id: int, last_link_id: int) -> DataFrame:
    """Accepted events with log_id and, for content-making ones, content_id and link_id.

    log_id continues after ``last_log_id`` in event_seq order over all accepted events;
    content and link ids continue after theirs in event_seq order over content-making events.
    Both are running counts in the same order, so one bucketing of the events gives both.
    """
    accepted = prepared.where(F.col("reason").isNull()).drop("reason")
    makes = ((F.col("action_id") == WRITE_MESSAGE)
             | ((F.col("action_id") == CREATE_TOPIC) & F.col("is_success")))
    ranked = running_counts(accepted, "event_seq", {"_log_rank": None, "_content_rank": makes}, rows=accepted.count())
    content_id = F.when(makes, F.lit(last_content_id) + F.col("_content_rank")).cast("bigint")
    numbered = ranked.select(*accepted.columns, (F.lit(last_log_id) + F.col("_log_rank")).cast("bigint").alias("log_id"),
                             content_id.alias("content_id"))
    return numbered.withColumn(
        "link_id", F.when(F.col("content_id").isNotNull(),
                          F.col("content_id") - F.lit(last_content_id) + F.lit(last_link_id)))


def next_ids(tables: Tables) -> tuple[int, int, int]:
    """The largest stored log, content and link ids (0 when a table is empty)."""
    return max_id(tables.logs, "log_id"), max_id(tables.content, "content_id"), max_id(tables.links, "id")


def ingest_events(raw_events: DataFrame, tables: Tables, numbered: DataFrame | None = None) -> DataFrame:
    """One row per accepted event with its new log_id and, if it made content, content_id."""
    if numbered is None:
        numbered = number_events(prepared_events(raw_events, tables), *next_ids(tables))
    return numbered.select("event_seq", "log_id", "user_id", "action_id", "is_success", "created_at", "content_id")


def new_logs(numbered: DataFrame) -> DataFrame:
    return numbered.select("log_id", "user_id", "action_id", "is_success", "created_at")


def new_topics(numbered: DataFrame) -> DataFrame:
    """Content and topic rows of successful topic creations."""
    rows = numbered.where((F.col("action_id") == CREATE_TOPIC) & F.col("content_id").isNotNull())
    return rows.select("content_id", "event_seq", F.lit(TOPIC).alias("type"), "created_at",
                       F.lit(None).cast("timestamp_ntz").alias("deleted_at"), F.col("text").alias("title"))


def new_messages(numbered: DataFrame) -> DataFrame:
    """Content and message rows of accepted message events."""
    rows = numbered.where((F.col("action_id") == WRITE_MESSAGE) & F.col("content_id").isNotNull())
    return rows.select("content_id", "event_seq", F.lit(MESSAGE).alias("type"), "created_at", "topic_id",
                       F.col("text").alias("message_content"))


def new_links(numbered: DataFrame) -> DataFrame:
    """Bridge rows from each new content row to the log that made it."""
    return numbered.where(F.col("content_id").isNotNull()).select(
        F.col("link_id").alias("id"), "event_seq", "log_id", "content_id")


def signup_clashes(batch: DataFrame, users: DataFrame) -> DataFrame:
    """Batch rows whose username or e-mail equals an existing user's or another batch row's."""
    columns = ("username", "email")

    def cells(df: DataFrame, *keep: str) -> DataFrame:
        arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
        return df.select(*keep, F.inline(arr)).where(F.col("value").isNotNull()).withColumn(
            "_key", F.concat_ws("\u0000", "column_name", "value"))

    values = cells(once(batch, "user_seq"), "user_seq")
    existing = cells(users).select("_key").distinct().withColumn("existing", F.lit(True))
    repeats = values.groupBy("_key").agg(F.count("*").alias("holders")).where(F.col("holders") > 1)
    hot = hot_keys(values, "_key")
    marked = join_hot_split(join_hot_split(values, existing, "_key", "left", hot), repeats, "_key", "left", hot)
    reason = F.when(F.col("existing"), "existing").when(F.col("holders").isNotNull(), "batch")
    return marked.select("user_seq", "column_name", "value", reason.alias("reason")).where(F.col("reason").isNotNull())


def number_signups(batch: DataFrame, users: DataFrame) -> DataFrame:
    """New user rows: user_id continues after the largest stored one, in user_seq order."""
    start = max_id(users, "user_id") + 1
    return assign_ids(once(batch, "user_seq"), "user_id", "user_seq", start=start).select(
        "user_id", "user_seq", "username", "password_hash", "email", "created_at")


def flatten_catalogue(catalogue: DataFrame) -> DataFrame:
    """One row per catalogue entry: action_id = its 1-based position, type = its name unchanged."""
    return catalogue.select(F.posexplode("actions").alias("pos", "entry")).select(
        (F.col("pos") + 1).cast("bigint").alias("action_id"), F.col("entry.name").alias("type"))


def added_actions(catalogue: DataFrame, actions: DataFrame) -> DataFrame:
    """Catalogue names (first occurrence, in order) missing from ``actions``, numbered after its largest id."""
    flat = flatten_catalogue(catalogue).withColumnRenamed("action_id", "position")
    first = flat.groupBy("type").agg(F.min("position").alias("position"))
    missing = first.join(actions.select("type").distinct(), "type", "left_anti")
    return assign_ids(missing, "action_id", "position", start=max_id(actions, "action_id") + 1).select(
        "action_id", "type")


def merge_action_catalogue(catalogue: DataFrame, actions: DataFrame) -> DataFrame:
    """The action table after merging the catalogue into it; merging twice changes nothing."""
    return actions.select("action_id", "type").unionByName(added_actions(catalogue, actions))


# Reference SQL (DuckDB) over tables registered under their store names.
_PREPARED_SQL = """
e AS (SELECT DISTINCT * FROM raw_events),
a AS (SELECT DISTINCT action_id, type FROM action_types),
u AS (SELECT DISTINCT user_id, username IS NOT NULL AS li FROM forum_users),
p AS (SELECT e.*, a.action_id, u.li AS is_logged_in,
             CASE WHEN e.action = 'Создание темы' THEN u.li ELSE true END AS is_success,
             CASE WHEN a.action_id IS NULL THEN 'unknown_action' WHEN u.li IS NULL THEN 'unknown_user'
                  WHEN a.action_id = 8 AND e.topic_id IS NULL THEN 'missing_topic'
                  WHEN a.action_id IN (5, 8) AND e.text IS NULL THEN 'missing_text' END AS reason
      FROM e LEFT JOIN a ON a.type = e.action LEFT JOIN u USING (user_id)),
ok AS (SELECT *, row_number() OVER (ORDER BY event_seq) AS r FROM p WHERE reason IS NULL),
mk AS (SELECT event_seq, row_number() OVER (ORDER BY event_seq) AS r FROM ok
       WHERE action_id = 8 OR (action_id = 5 AND is_success)),
n AS (SELECT ok.*, (SELECT coalesce(max(log_id), 0) FROM activity_logs) + ok.r AS log_id,
             (SELECT coalesce(max(content_id), 0) FROM forum_content) + mk.r AS content_id,
             (SELECT coalesce(max(id), 0) FROM content_links) + mk.r AS link_id
      FROM ok LEFT JOIN mk USING (event_seq))
"""
RESOLVE_ACTION_IDS_SQL = """
WITH e AS (SELECT DISTINCT event_seq, action FROM raw_events)
SELECT e.event_seq, e.action, a.action_id FROM e LEFT JOIN (SELECT DISTINCT action_id, type FROM action_types) a
ON a.type = e.action
"""
FLAG_LOGGED_IN_SQL = """
WITH e AS (SELECT DISTINCT event_seq, user_id FROM raw_events),
u AS (SELECT DISTINCT user_id, username IS NOT NULL AS li FROM forum_users)
SELECT e.event_seq, e.user_id, u.li AS is_logged_in FROM e LEFT JOIN u USING (user_id)
"""
AUTHORIZE_EVENTS_SQL = f"WITH {_PREPARED_SQL} SELECT event_seq, user_id, action, is_logged_in, is_success FROM p"
EVENT_REJECTS_SQL = (f"WITH {_PREPARED_SQL} SELECT event_seq, user_id, action, created_at, text, topic_id, reason "
                     "FROM p WHERE reason IS NOT NULL")
INGEST_EVENTS_SQL = (f"WITH {_PREPARED_SQL} SELECT event_seq, CAST(log_id AS BIGINT) AS log_id, user_id, action_id, "
                     "is_success, created_at, CAST(content_id AS BIGINT) AS content_id FROM n")
INGEST_TOPICS_SQL = (f"WITH {_PREPARED_SQL} SELECT CAST(content_id AS BIGINT) AS content_id, event_seq, "
                     "'Тема' AS type, created_at, CAST(NULL AS TIMESTAMP) AS deleted_at, text AS title "
                     "FROM n WHERE action_id = 5 AND content_id IS NOT NULL")
INGEST_MESSAGES_SQL = (f"WITH {_PREPARED_SQL} SELECT CAST(content_id AS BIGINT) AS content_id, event_seq, "
                       "'Сообщение' AS type, created_at, topic_id, text AS message_content "
                       "FROM n WHERE action_id = 8")
LINK_CONTENT_LOGS_SQL = (f"WITH {_PREPARED_SQL} SELECT CAST(link_id AS BIGINT) AS id, event_seq, "
                         "CAST(log_id AS BIGINT) AS log_id, CAST(content_id AS BIGINT) AS content_id "
                         "FROM n WHERE content_id IS NOT NULL")
SIGNUP_CLASHES_SQL = """
WITH b AS (SELECT DISTINCT * FROM signup_batch),
v AS (SELECT user_seq, 'username' AS column_name, username AS value FROM b WHERE username IS NOT NULL
      UNION ALL SELECT user_seq, 'email', email FROM b WHERE email IS NOT NULL),
x AS (SELECT 'username' AS column_name, username AS value FROM forum_users WHERE username IS NOT NULL
      UNION SELECT 'email', email FROM forum_users WHERE email IS NOT NULL),
r AS (SELECT column_name, value FROM v GROUP BY 1, 2 HAVING count(*) > 1)
SELECT v.user_seq, v.column_name, v.value,
       CASE WHEN EXISTS (SELECT 1 FROM x WHERE x.column_name = v.column_name AND x.value = v.value) THEN 'existing'
            ELSE 'batch' END AS reason
FROM v WHERE EXISTS (SELECT 1 FROM x WHERE x.column_name = v.column_name AND x.value = v.value)
          OR EXISTS (SELECT 1 FROM r WHERE r.column_name = v.column_name AND r.value = v.value)
"""
LOAD_ACTION_CATALOGUE_SQL = """
SELECT CAST(generate_subscripts(actions, 1) AS BIGINT) AS action_id, unnest(actions).name AS type FROM action_catalogue
"""
MERGE_ACTION_CATALOGUE_SQL = """
WITH c AS (SELECT CAST(generate_subscripts(actions, 1) AS BIGINT) AS pos, unnest(actions).name AS type
           FROM action_catalogue),
f AS (SELECT type, min(pos) AS pos FROM c GROUP BY type),
m AS (SELECT type, pos FROM f WHERE type NOT IN (SELECT type FROM action_types WHERE type IS NOT NULL))
SELECT action_id, type FROM action_types
UNION ALL
SELECT CAST((SELECT coalesce(max(action_id), 0) FROM action_types) + row_number() OVER (ORDER BY pos) AS BIGINT), type
FROM m
"""
