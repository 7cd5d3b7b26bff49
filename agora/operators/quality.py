"""Constraint checks of the forum schema, run as data-quality jobs.

Parquet tables do not enforce keys, so the relational schema's rules are re-checked here. Each
check returns ``(table_name, column_name, rule, key, n)`` rows; no rows means the data is valid.
Checks of one kind over all tables are unioned into one narrow frame first, so each kind costs a
single shuffle however many columns it covers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.expressions import code_points
from agora.operators.relations import once
from agora.operators.skew import hot_keys, join_hot_split, spread
from agora.schema import FOREIGN_KEYS, MAX_LENGTH, MESSAGE, NOT_NULL, PRIMARY_KEYS, TOPIC, UNIQUE, VARCHAR_LIMIT, Tables

VIOLATION_COLUMNS = ["table_name", "column_name", "rule", "key", "n"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _grouped(pairs: list[tuple[str, str]]) -> dict[str, list[str]]:
    out: dict[str, list[str]] = {}
    for table, column in pairs:
        out.setdefault(table, []).append(column)
    return out


def check_not_null(tables: Tables) -> DataFrame:
    """Required columns holding NULLs, with the number of stored rows where they are NULL."""
    frames = tables.by_name()
    parts = []
    for table, columns in _grouped(list(NOT_NULL)).items():
        counts = frames[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
        parts.append(counts.selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, n)").select(
            F.lit(table).alias("table_name"), "column_name", F.lit("not_null").alias("rule"),
            F.lit(None).cast("string").alias("key"), F.col("n").cast("bigint").alias("n")))
    return _union(parts).where(F.col("n") > 0)


def row_counts(tables: Tables) -> dict[str, int]:
    """Stored rows of each table."""
    return {name: rows.count() for name, rows in tables.by_name().items()}


def check_unique(tables: Tables, rows: dict[str, int] | None = None) -> DataFrame:
    """Non-null values held by two or more stored rows of a unique column. Values are grouped in their own type; only repeated ones become text."""
    frames, rows = tables.by_name(), rows or row_counts(tables)
    return _union([spread(frames[table].select(column).where(F.col(column).isNotNull()), column, rows[table]).groupBy(column).agg(F.count("*").alias("n")).where(F.col("n") > 1)
                   .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit("unique").alias("rule"),
                           F.col(column).cast("string").alias("key"), "n") for table, column in UNIQUE])


def value_counts(child: DataFrame, table: str, column: str, rows: int) -> DataFrame:
    """``value`` and ``n``: how many rows hold each non-null value of a column, dealt out by value.

    Columns that should be unique are dealt out as they are; others are counted where they are read, so a value held by a
    third of the rows (a shared account) is a few rows by the time it moves.
    """
    values = child.where(F.col(column).isNotNull()).select(F.col(column).alias("value"))
    if (table, column) in UNIQUE:
        return spread(values, "value", rows).groupBy("value").agg(F.count("*").alias("n"))
    return spread(values.groupBy("value").agg(F.count("*").alias("n")), "value", rows)


def check_foreign_keys(tables: Tables, rows: dict[str, int] | None = None) -> DataFrame:
    """Child values naming no parent row, with the number of child rows holding each."""
    frames, rows = tables.by_name(), rows or row_counts(tables)
    parts = []
    for child, ccol, parent, pcol in FOREIGN_KEYS:
        both = max(rows[child], rows[parent])
        parents = spread(frames[parent].select(F.col(pcol).alias("value")).where(F.col("value").isNotNull()), "value", both)
        orphans = value_counts(frames[child], child, ccol, both).join(parents, "value", "left_anti")
        parts.append(orphans.select(F.lit(child).alias("table_name"), F.lit(ccol).alias("column_name"),
                                    F.lit("foreign_key").alias("rule"), F.col("value").cast("string").alias("key"),
                                    F.col("n").cast("bigint")))
    return _union(parts)


def check_max_length(tables: Tables) -> DataFrame:
    """Values over 255 characters in the length-limited columns, keyed by the row's primary key."""
    frames = tables.by_name()
    parts = []
    for table, column in MAX_LENGTH:
        pk = PRIMARY_KEYS[table]
        length = code_points(column)
        parts.append(frames[table].where(length > VARCHAR_LIMIT).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit("max_length").alias("rule"),
            F.col(pk).cast("string").alias("key"), length.alias("n")))
    return _union(parts).distinct()


def integrity_report(tables: Tables) -> DataFrame:
    """Every violation of every schema rule; no rows means the store is valid."""
    rows = row_counts(tables)
    return _union([check_not_null(tables), check_unique(tables, rows), check_foreign_keys(tables, rows),
                   check_max_length(tables)])


def check_new_rows(stored: Tables, new: Tables) -> DataFrame:
    """Violations that appending ``new`` to ``stored`` would add, at a cost that follows ``new``.

    Stored rows enter only through semi joins against the new rows' values, so an old
    violation elsewhere in the store is not reported again.
    """
    old, fresh = stored.by_name(), new.by_name()
    stored_rows, new_rows = row_counts(stored), row_counts(new)
    parts = [check_not_null(new), check_max_length(new)]
    for table, column in UNIQUE:
        if not new_rows[table]:
            continue
        rows = stored_rows[table] + new_rows[table]
        values = spread(fresh[table].select(column).where(F.col(column).isNotNull()), column, rows)
        known = spread(old[table].select(column), column, rows).join(values, column, "left_semi")
        parts.append(spread(known.unionByName(values), column, rows).groupBy(column).agg(F.count("*").alias("n"))
                     .where(F.col("n") > 1).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                                                   F.lit("unique").alias("rule"), F.col(column).cast("string").alias("key"), "n"))
    for child, ccol, parent, pcol in FOREIGN_KEYS:
        if not new_rows[child]:
            continue
        rows = max(new_rows[child], stored_rows[parent] + new_rows[parent])
        parents = old[parent].select(F.col(pcol).alias("value")).unionByName(fresh[parent].select(F.col(pcol).alias("value")))
        parts.append(value_counts(fresh[child], child, ccol, rows).join(spread(parents, "value", rows), "value", "left_anti")
                     .select(F.lit(child).alias("table_name"), F.lit(ccol).alias("column_name"),
                             F.lit("foreign_key").alias("rule"), F.col("value").cast("string").alias("key"),
                             F.col("n").cast("bigint")))
    return _union(parts)


def require_valid(tables: Tables, what: str = "store") -> None:
    """Raise when the integrity report finds any violation."""
    found = integrity_report(tables).limit(20).collect()
    if found:
        lines = "; ".join(f"{r.table_name}.{r.column_name} {r.rule} {r.key} ({r.n})" for r in found)
        raise ValueError(f"integrity violations in {what}: {lines}")


def content_subtype_mismatches(tables: Tables) -> DataFrame:
    """Content rows without exactly the subtype row their type calls for, and orphan subtype rows."""
    content = once(tables.content.select("content_id", "type"), "content_id")
    topics = tables.topics.select("content_id").distinct().withColumn("in_topics", F.lit(True))
    messages = tables.messages.select("content_id").distinct().withColumn("in_messages", F.lit(True))
    flagged = (content.join(topics, "content_id", "left").join(messages, "content_id", "left")
               .fillna(False, ["in_topics", "in_messages"]))
    t, m = F.col("in_topics"), F.col("in_messages")
    is_topic, is_message = F.col("type") == TOPIC, F.col("type") == MESSAGE
    problem = (F.when(~(is_topic | is_message) | F.col("type").isNull(), "unknown_type")
               .when(t & m, "both_subtypes")
               .when(~t & ~m, "missing_subtype")
               .when(is_topic & ~t, "wrong_subtype")
               .when(is_message & ~m, "wrong_subtype"))
    on_content = flagged.select("content_id", F.lit("forum_content").alias("table_name"), problem.alias("problem"))
    ids = content.select("content_id")
    orphans = [
        df.select("content_id").join(ids, "content_id", "left_anti")
        .select("content_id", F.lit(name).alias("table_name"), F.lit("missing_content").alias("problem"))
        for name, df in (("forum_topics", topics), ("forum_messages", messages))]
    return on_content.where(F.col("problem").isNotNull()).unionByName(orphans[0]).unionByName(orphans[1])


def unlinked_content(tables: Tables) -> DataFrame:
    """Content whose author cannot be traced: no link leads to an existing log."""
    content = once(tables.content.select("content_id", "type", "created_at"), "content_id")
    log_ids = tables.logs.select("log_id").distinct().withColumn("log_exists", F.lit(True))
    links = once(tables.links.select("id", "log_id", "content_id"), "id")
    per_content = (links.join(log_ids, "log_id", "left").groupBy("content_id")
                   .agg(F.count("*").alias("links"), F.max(F.col("log_exists").isNotNull()).alias("traced")))
    return (content.join(per_content, "content_id", "left")
            .where(~F.coalesce(F.col("traced"), F.lit(False)))
            .select("content_id", "type", "created_at", F.coalesce(F.col("links"), F.lit(0)).cast("bigint").alias("links")))


def message_topic_anomalies(tables: Tables) -> DataFrame:
    """Messages whose topic_id does not name a topic content row, with what it names instead.

    The pinned topic draws a large share of messages, so its rows join by broadcast.
    """
    targets = once(tables.content.select(F.col("content_id").alias("topic_id"), F.col("type").alias("target_type")),
                   "topic_id")
    messages = tables.messages.select("content_id", "topic_id")
    hot = hot_keys(messages, "topic_id")
    joined = join_hot_split(messages, targets, "topic_id", "left", hot)
    ty = F.col("target_type")
    problem = (F.when(ty.isNull(), "no_content").when(ty == MESSAGE, "message").otherwise("other_type"))
    return (joined.where(ty.isNull() | (ty != TOPIC))
            .select("content_id", "topic_id", problem.alias("problem")))


_NOT_NULL_SQL_PARTS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'not_null' AS rule, CAST(NULL AS VARCHAR) AS key, "
    f"CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS BIGINT) AS n FROM {t}" for t, c in NOT_NULL)
_UNIQUE_SQL_PARTS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'unique' AS rule, CAST(\"{c}\" AS VARCHAR) AS key, "
    f"CAST(count(*) AS BIGINT) AS n FROM {t} WHERE \"{c}\" IS NOT NULL GROUP BY \"{c}\" HAVING count(*) > 1"
    for t, c in UNIQUE)
_FK_SQL_PARTS = " UNION ALL ".join(
    f"SELECT '{ct}' AS table_name, '{cc}' AS column_name, 'foreign_key' AS rule, CAST(\"{cc}\" AS VARCHAR) AS key, "
    f"CAST(count(*) AS BIGINT) AS n FROM {ct} c WHERE \"{cc}\" IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {pt} p WHERE p.\"{pc}\" = c.\"{cc}\") GROUP BY \"{cc}\"" for ct, cc, pt, pc in FOREIGN_KEYS)
_MAX_LENGTH_SQL_PARTS = " UNION ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'max_length' AS rule, "
    f"CAST(\"{PRIMARY_KEYS[t]}\" AS VARCHAR) AS key, CAST(length(\"{c}\") AS BIGINT) AS n FROM {t} "
    f"WHERE length(\"{c}\") > {VARCHAR_LIMIT}" for t, c in MAX_LENGTH)

# Reference SQL (DuckDB), generated from the same constraint declarations as the checks.
CHECK_NOT_NULL_SQL = f"SELECT * FROM ({_NOT_NULL_SQL_PARTS}) WHERE n > 0"
CHECK_UNIQUE_SQL = _UNIQUE_SQL_PARTS
CHECK_FOREIGN_KEYS_SQL = _FK_SQL_PARTS
CHECK_MAX_LENGTH_SQL = _MAX_LENGTH_SQL_PARTS
INTEGRITY_REPORT_SQL = (f"SELECT * FROM ({CHECK_NOT_NULL_SQL}) UNION ALL ({CHECK_UNIQUE_SQL}) "
                        f"UNION ALL ({CHECK_FOREIGN_KEYS_SQL}) UNION ALL ({CHECK_MAX_LENGTH_SQL})")
CONTENT_SUBTYPE_MISMATCHES_SQL = """
WITH c AS (SELECT DISTINCT content_id, type FROM forum_content),
t AS (SELECT DISTINCT content_id FROM forum_topics),
m AS (SELECT DISTINCT content_id FROM forum_messages),
f AS (SELECT c.content_id, c.type, t.content_id IS NOT NULL AS it, m.content_id IS NOT NULL AS im
      FROM c LEFT JOIN t USING (content_id) LEFT JOIN m USING (content_id))
SELECT content_id, 'forum_content' AS table_name,
       CASE WHEN type IS NULL OR type NOT IN ('Тема', 'Сообщение') THEN 'unknown_type'
            WHEN it AND im THEN 'both_subtypes' WHEN NOT it AND NOT im THEN 'missing_subtype'
            ELSE 'wrong_subtype' END AS problem
FROM f WHERE NOT ((type = 'Тема' AND it AND NOT im) OR (type = 'Сообщение' AND im AND NOT it))
UNION ALL SELECT content_id, 'forum_topics', 'missing_content' FROM t WHERE content_id NOT IN (SELECT content_id FROM c)
UNION ALL SELECT content_id, 'forum_messages', 'missing_content' FROM m WHERE content_id NOT IN (SELECT content_id FROM c)
"""
UNLINKED_CONTENT_SQL = """
WITH c AS (SELECT DISTINCT content_id, type, created_at FROM forum_content),
l AS (SELECT DISTINCT id, log_id, content_id FROM content_links)
SELECT c.content_id, c.type, c.created_at,
       CAST((SELECT count(*) FROM l WHERE l.content_id = c.content_id) AS BIGINT) AS links
FROM c WHERE NOT EXISTS (SELECT 1 FROM l JOIN activity_logs g ON g.log_id = l.log_id WHERE l.content_id = c.content_id)
"""
MESSAGE_TOPIC_ANOMALIES_SQL = """
WITH c AS (SELECT DISTINCT content_id, type FROM forum_content)
SELECT m.content_id, m.topic_id,
       CASE WHEN c.content_id IS NULL THEN 'no_content' WHEN c.type = 'Сообщение' THEN 'message' ELSE 'other_type' END
         AS problem
FROM forum_messages m LEFT JOIN c ON c.content_id = m.topic_id
WHERE c.content_id IS NULL OR c.type IS DISTINCT FROM 'Тема'
"""
