"""Declared schemas, vocabulary and constraints of the forum store.

The forum keeps seven relational tables. Topics and messages are subtypes of one
content row and share its id; a content row has no author column, so the only
route from content to its author is content -> link -> log -> user.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Content type values as stored, matched exactly: topic and message.
TOPIC = "Тема"
MESSAGE = "Сообщение"

# Action catalogue in id order: first visit, registration, login, logout,
# create topic, visit topic, delete topic, write message.
ACTION_NAMES = (
    "Первый заход на сайт",
    "Регистрация",
    "Логин",
    "Логаут",
    "Создание темы",
    "Заход на тему",
    "Удаление темы",
    "Написание сообщения",
)
FIRST_VISIT, REGISTRATION, LOGIN, LOGOUT = 1, 2, 3, 4
CREATE_TOPIC, VISIT_TOPIC, DELETE_TOPIC, WRITE_MESSAGE = 5, 6, 7, 8
CREATE_TOPIC_NAME = ACTION_NAMES[CREATE_TOPIC - 1]
WRITE_MESSAGE_NAME = ACTION_NAMES[WRITE_MESSAGE - 1]

# Length limit of the schema's VARCHAR columns, in characters.
VARCHAR_LIMIT = 255

_L = T.LongType()
_S = T.StringType()
_TS = T.TimestampNTZType()
_B = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


USERS = _struct(("user_id", _L), ("username", _S), ("password_hash", _S), ("email", _S), ("created_at", _TS))
CONTENT = _struct(("content_id", _L), ("type", _S), ("created_at", _TS), ("deleted_at", _TS))
TOPICS = _struct(("content_id", _L), ("title", _S))
MESSAGES = _struct(("content_id", _L), ("topic_id", _L), ("message_content", _S))
LOGS = _struct(("log_id", _L), ("user_id", _L), ("action_id", _L), ("is_success", _B), ("created_at", _TS))
ACTIONS = _struct(("action_id", _L), ("type", _S))
LINKS = _struct(("id", _L), ("log_id", _L), ("content_id", _L))

RAW_EVENTS = _struct(
    ("event_seq", _L), ("user_id", _L), ("action", _S), ("created_at", _TS), ("text", _S), ("topic_id", _L)
)
SIGNUP_BATCH = _struct(("user_seq", _L), ("username", _S), ("password_hash", _S), ("email", _S), ("created_at", _TS))
ACTION_CATALOGUE = T.StructType(
    [T.StructField("actions", T.ArrayType(T.StructType([T.StructField("name", _S, True)]), True), True)]
)
REPORT = _struct(
    ("day", _L), ("new_accounts", _L), ("new_messages", _L),
    ("anonymous_messages_pct", T.DoubleType()), ("new_topics_pct", T.DoubleType()),
)

# Stored table names and their schemas, in the order parents come before children.
STORE_TABLES: dict[str, T.StructType] = {
    "action_types": ACTIONS,
    "forum_users": USERS,
    "forum_content": CONTENT,
    "forum_topics": TOPICS,
    "forum_messages": MESSAGES,
    "activity_logs": LOGS,
    "content_links": LINKS,
}
INPUT_TABLES: dict[str, T.StructType] = {
    "raw_events": RAW_EVENTS,
    "signup_batch": SIGNUP_BATCH,
    "action_catalogue": ACTION_CATALOGUE,
}
PRIMARY_KEYS = {
    "action_types": "action_id",
    "forum_users": "user_id",
    "forum_content": "content_id",
    "forum_topics": "content_id",
    "forum_messages": "content_id",
    "activity_logs": "log_id",
    "content_links": "id",
    "raw_events": "event_seq",
    "signup_batch": "user_seq",
}

# Column defaults of the schema for a row that omits the column: a content row's creation time
# is the time of the insert and a log succeeds; any other omitted column is NULL.
NOW = "now"
COLUMN_DEFAULTS = {
    ("forum_content", "created_at"): NOW,
    ("activity_logs", "is_success"): True,
}

# Columns the schema declares NOT NULL (nineteen of them).
NOT_NULL = (
    ("forum_content", "content_id"), ("forum_content", "type"), ("forum_content", "created_at"),
    ("forum_users", "user_id"),
    ("forum_topics", "content_id"), ("forum_topics", "title"),
    ("forum_messages", "content_id"), ("forum_messages", "topic_id"), ("forum_messages", "message_content"),
    ("activity_logs", "log_id"), ("activity_logs", "user_id"), ("activity_logs", "action_id"),
    ("activity_logs", "is_success"), ("activity_logs", "created_at"),
    ("action_types", "action_id"), ("action_types", "type"),
    ("content_links", "id"), ("content_links", "log_id"), ("content_links", "content_id"),
)
# Primary keys, then the other unique columns.
UNIQUE = (
    ("forum_content", "content_id"), ("forum_users", "user_id"), ("forum_topics", "content_id"),
    ("forum_messages", "content_id"), ("activity_logs", "log_id"), ("action_types", "action_id"),
    ("content_links", "id"),
    ("forum_users", "username"), ("forum_users", "email"), ("forum_topics", "title"),
    ("action_types", "type"), ("content_links", "log_id"),
)
# (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("activity_logs", "user_id", "forum_users", "user_id"),
    ("activity_logs", "action_id", "action_types", "action_id"),
    ("forum_topics", "content_id", "forum_content", "content_id"),
    ("forum_messages", "content_id", "forum_content", "content_id"),
    ("forum_messages", "topic_id", "forum_content", "content_id"),
    ("content_links", "content_id", "forum_content", "content_id"),
    ("content_links", "log_id", "activity_logs", "log_id"),
)
# VARCHAR(255) columns.
MAX_LENGTH = (
    ("forum_content", "type"), ("forum_users", "username"), ("forum_users", "password_hash"),
    ("forum_users", "email"), ("forum_topics", "title"), ("action_types", "type"),
)


@dataclass(frozen=True)
class Tables:
    """The seven store tables as DataFrames, read as stored (repeats included)."""

    users: DataFrame
    content: DataFrame
    topics: DataFrame
    messages: DataFrame
    logs: DataFrame
    actions: DataFrame
    links: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "action_types": self.actions,
            "forum_users": self.users,
            "forum_content": self.content,
            "forum_topics": self.topics,
            "forum_messages": self.messages,
            "activity_logs": self.logs,
            "content_links": self.links,
        }

    @staticmethod
    def from_names(frames: dict[str, DataFrame]) -> "Tables":
        return Tables(
            users=frames["forum_users"],
            content=frames["forum_content"],
            topics=frames["forum_topics"],
            messages=frames["forum_messages"],
            logs=frames["activity_logs"],
            actions=frames["action_types"],
            links=frames["content_links"],
        )
