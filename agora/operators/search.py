"""The word index behind the forum's search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.functions.expressions import simple_lower

WORD = r"[\p{L}\p{M}\p{Nd}]+"


def words(text: Column | str) -> Column:
    """All words of a text in lower case: the longest runs of letters, combining marks and digits."""
    return F.regexp_extract_all(simple_lower(text), F.lit(WORD), F.lit(0))


def search_index(topics: DataFrame, messages: DataFrame) -> DataFrame:
    """How often each word occurs in each topic's title and each message: ``word``, ``content_id``, ``occurrences``."""
    texts = topics.select("content_id", F.col("title").alias("text")).unionByName(
        messages.select("content_id", F.col("message_content").alias("text")))
    return (texts.select("content_id", F.explode(words("text")).alias("word"))
            .groupBy("word", "content_id").agg(F.count("*").alias("occurrences")))


def content_with_words(index: DataFrame, query: str) -> DataFrame:
    """The content that holds every word of ``query``: ``content_id`` and ``occurrences`` of all of them together.

    The words are plain filters on the index, so only the files and row groups whose range of words holds one of them are read.
    """
    spark = index.sparkSession
    wanted = spark.range(1).select(F.array_distinct(words(F.lit(query)))).first()[0]
    return (index.where(F.col("word").isin(wanted)).groupBy("content_id")
            .agg(F.sum("occurrences").alias("occurrences"), F.count("*").alias("_words"))
            .where((F.col("_words") == len(wanted)) & F.lit(bool(wanted))).drop("_words"))


# Reference SQL (DuckDB) over tables registered under their store names.
FORUM_SEARCH_INDEX_SQL = r"""
WITH t AS (SELECT content_id, title AS text FROM forum_topics UNION ALL SELECT content_id, message_content FROM forum_messages),
w AS (SELECT content_id, unnest(regexp_extract_all(lower(translate(text, 'İΣ', 'iσ')), '[\p{L}\p{M}\p{Nd}]+')) AS word FROM t)
SELECT word, content_id, CAST(count(*) AS BIGINT) AS occurrences FROM w GROUP BY word, content_id
"""
