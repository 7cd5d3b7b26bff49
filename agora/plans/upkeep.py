"""Jobs that mend a store or derive lasting tables from it. Each reads one folder and writes another, which must not hold these tables yet."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators import exports, quality, removal, search
from agora.operators.link_recovery import recovered_links
from agora.operators.relations import once
from agora.schema import PRIMARY_KEYS, STORE_TABLES
from agora.session import new_work_path, work_dir
from agora.sources.store import append_table, read_store, read_table, table_path, write_by_date


def _checkpoint(df: DataFrame) -> DataFrame:
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def purge_store(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write the content, topic, message and link tables of ``source`` to ``target`` without deleted content and all that depends on it.

    Returns the removed ids with their reason. Purging the result again removes nothing.
    """
    tables = read_store(spark, source)
    removed = _checkpoint(removal.purged_content(tables))
    for name, rows in removal.without_content(tables, removed).items():
        rows.write.mode("errorifexists").parquet(table_path(target, name))
    return removed


def purge_deleted_content(spark: SparkSession, root: str) -> DataFrame:
    """Purge the store at ``root`` into a fresh folder of the work area."""
    return purge_store(spark, root, new_work_path(spark, "purged"))


def repair_store(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write a copy of the store at ``source`` that meets every constraint, and the other rows, whole and with their reason, to ``<target>/quarantine``.

    Tables are judged parents first. No reference leads back to an earlier table, so one pass settles removals that follow from others. Fails if
    the copy still breaks a rule, as for two different rows with one primary key. Returns table, key and reason of each row set aside.
    """
    tables = read_store(spark, source).by_name()
    kept, aside = {}, []
    for name in STORE_TABLES:
        judged = _checkpoint(removal.judged_rows(name, tables[name], kept))
        judged.where("reason IS NULL").drop("reason").write.mode("errorifexists").parquet(table_path(target, name))
        judged.where("reason IS NOT NULL").write.mode("errorifexists").parquet(table_path(f"{target}/quarantine", name))
        kept[name] = read_table(spark, target, name)
        aside.append(spark.read.parquet(table_path(f"{target}/quarantine", name))
                     .select(F.lit(name).alias("table_name"), F.col(PRIMARY_KEYS[name]).alias("key"), "reason"))
    quality.require_valid(read_store(spark, target), "repaired store")
    return reduce(DataFrame.unionByName, aside)


def repair_forum_tables(spark: SparkSession, root: str) -> DataFrame:
    """Repair the store at ``root`` into a fresh folder of the work area."""
    return repair_store(spark, root, new_work_path(spark, "repaired"))


def restore_links(spark: SparkSession, store: str, links_folder: str | None = None) -> DataFrame:
    """Append the links that can be restored to the link table of ``links_folder``, by default the store's own.

    Returns every content row without an author, with its new link or without one. A second run restores nothing more.
    """
    found = _checkpoint(recovered_links(read_store(spark, store)))
    append_table(found.where("id IS NOT NULL").select("id", "log_id", "content_id"), links_folder or store, "content_links")
    return found.select("content_id", "candidates", "log_id", "id")


def recover_content_links(spark: SparkSession, root: str) -> DataFrame:
    """Restore the lost links of the store at ``root`` in a copy of its link table."""
    copy = new_work_path(spark, "links")
    read_table(spark, root, "content_links").write.mode("errorifexists").parquet(table_path(copy, "content_links"))
    return restore_links(spark, root, copy)


def write_threads(spark: SparkSession, source: str, path: str) -> DataFrame:
    """Write all messages as threads: files hold ranges of topics, and each topic's messages stand together in order.

    A topic with very many messages continues in the next files. Message texts join last, after places are known.
    """
    tables = read_store(spark, source)
    places = _checkpoint(exports.thread_places(tables))
    texts = once(tables.messages.select("content_id", "message_content"), "content_id")
    (places.join(texts, "content_id").select(*places.columns, "message_content").repartitionByRange("topic_id", "position")
     .sortWithinPartitions("topic_id", "position").write.mode("errorifexists").parquet(path))
    return spark.read.parquet(path)


def topic_threads(spark: SparkSession, root: str) -> DataFrame:
    """Export the threads of the store at ``root`` into the work area."""
    return write_threads(spark, root, new_work_path(spark, "threads"))


def write_activity_fact(spark: SparkSession, source: str, path: str) -> DataFrame:
    """Write the wide table of all logged actions, partitioned by date; undated ones have a partition of their own."""
    fact = exports.activity_fact(read_store(spark, source))
    write_by_date(fact, path)
    return spark.read.parquet(path).select(*fact.columns)


def activity_fact(spark: SparkSession, root: str) -> DataFrame:
    """Write the wide table of the store at ``root`` into the work area."""
    return write_activity_fact(spark, root, new_work_path(spark, "activity-fact"))


def write_search_index(spark: SparkSession, source: str, path: str) -> DataFrame:
    """Write the word index in the order of its words.

    Each file covers a range of words and says so in its statistics, as do its row groups, so a lookup skips nearly all of them
    (:func:`agora.operators.search.content_with_words`). A very common word goes on through several files.
    """
    index = search.search_index(read_table(spark, source, "forum_topics"), read_table(spark, source, "forum_messages"))
    (_checkpoint(index).repartitionByRange("word", "content_id").sortWithinPartitions("word", "content_id")
     .write.mode("errorifexists").option("parquet.block.size", 16 << 20).parquet(path))
    return spark.read.parquet(path)


def forum_search_index(spark: SparkSession, root: str) -> DataFrame:
    """Build the word index of the store at ``root`` in the work area."""
    return write_search_index(spark, root, new_work_path(spark, "search-index"))
