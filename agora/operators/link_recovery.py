"""Finding the log behind content whose link was lost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.operators.ids import assign_ids, max_id
from agora.operators.quality import unlinked_content
from agora.operators.relations import once
from agora.schema import CREATE_TOPIC, MESSAGE, TOPIC, WRITE_MESSAGE, Tables


def recovered_links(tables: Tables) -> DataFrame:
    """Each content row without an author: ``content_id``, ``candidates``, and ``log_id`` and ``id`` of its new link if there is no doubt.

    A log fits content of the same moment made by the matching action, if it succeeded and no link names it. Both sides are
    counted for each moment and action, and only a log and a content row that are alone there are linked: so
    many equal times cost a count and never become pairs, and no author is guessed.
    """
    moment = ["created_at", "action_id"]
    listed = unlinked_content(tables).select(
        "content_id", "created_at", F.when(F.col("type") == TOPIC, CREATE_TOPIC).when(F.col("type") == MESSAGE, WRITE_MESSAGE).cast("bigint").alias("action_id"))
    wanted = listed.where("created_at IS NOT NULL AND action_id IS NOT NULL").groupBy(*moment).agg(F.count("*").alias("rivals"))
    free = (once(tables.logs, "log_id").where("is_success").join(wanted, moment, "left_semi")
            .join(tables.links.select("log_id").distinct(), "log_id", "left_anti")
            .groupBy(*moment).agg(F.count("*").alias("candidates"), F.min("log_id").alias("log_id")))
    found = (listed.join(wanted.join(free, moment), moment, "left")
             .select("content_id", F.coalesce("candidates", F.lit(0)).alias("candidates"),
                     F.when(F.greatest("candidates", "rivals") == 1, F.col("log_id")).alias("log_id")))
    restored = assign_ids(found.where("log_id IS NOT NULL"), "id", "content_id", max_id(tables.links, "id") + 1)
    return restored.unionByName(found.where("log_id IS NULL").withColumn("id", F.lit(None).cast("bigint")))


# Reference SQL (DuckDB) over tables registered under their store names.
RECOVER_CONTENT_LINKS_SQL = """
WITH c AS (SELECT DISTINCT content_id, type, created_at FROM forum_content),
l AS (SELECT DISTINCT * FROM activity_logs),
k AS (SELECT DISTINCT * FROM content_links),
u AS (SELECT c.*, CASE type WHEN 'Тема' THEN 5 WHEN 'Сообщение' THEN 8 END AS action_id FROM c
      WHERE NOT EXISTS (SELECT 1 FROM k JOIN l USING (log_id) WHERE k.content_id = c.content_id)),
f AS (SELECT * FROM l WHERE is_success AND log_id NOT IN (SELECT log_id FROM k)),
p AS (SELECT u.content_id, f.log_id, count(f.log_id) OVER (PARTITION BY u.content_id) AS candidates,
             count(*) OVER (PARTITION BY f.log_id) AS rivals
      FROM u LEFT JOIN f ON f.created_at = u.created_at AND f.action_id = u.action_id),
r AS (SELECT content_id, max(candidates) AS candidates,
             max(CASE WHEN candidates = 1 AND rivals = 1 THEN log_id END) AS log_id FROM p GROUP BY content_id)
SELECT content_id, CAST(candidates AS BIGINT) AS candidates, log_id,
       CASE WHEN log_id IS NOT NULL THEN CAST(coalesce((SELECT max(id) FROM k), 0)
            + row_number() OVER (PARTITION BY log_id IS NULL ORDER BY content_id) AS BIGINT) END AS id
FROM r
"""
