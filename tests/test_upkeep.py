"""Purging, repairing, link recovery, sessions, exports, search and suggestions: reference SQL, and small stores with results written by hand."""

import datetime as dt
import glob
import random

import pyarrow.parquet as pq
import pytest

from agora.operators import exports, link_recovery, removal, search, sessions
from agora.plans import queries, upkeep
from agora.schema import CREATE_TOPIC, MESSAGE, STORE_TABLES, TOPIC, WRITE_MESSAGE
from agora.session import new_work_path
from agora.sources.store import read_store, read_table, table_path
from conftest import ODD, SMALL, assert_same_rows

CASES = {
    "purge_deleted_content": (upkeep.purge_deleted_content, removal.PURGE_DELETED_CONTENT_SQL),
    "repair_forum_tables": (upkeep.repair_forum_tables, removal.REPAIR_FORUM_TABLES_SQL),
    "recover_content_links": (upkeep.recover_content_links, link_recovery.RECOVER_CONTENT_LINKS_SQL),
    "topic_threads": (upkeep.topic_threads, exports.TOPIC_THREADS_SQL),
    "activity_fact": (upkeep.activity_fact, exports.ACTIVITY_FACT_SQL),
    "forum_search_index": (upkeep.forum_search_index, search.FORUM_SEARCH_INDEX_SQL),
    "action_transitions": (queries.action_transitions, sessions.ACTION_TRANSITIONS_SQL),
    "peak_concurrent_sessions": (queries.peak_concurrent_sessions, sessions.PEAK_CONCURRENT_SESSIONS_SQL),
}
NOON = dt.datetime(2025, 1, 5, 12)


def at(**past):
    return NOON + dt.timedelta(**past)


def write_rows(spark, **rows):
    """A store with the given rows; tables that aren't named are empty."""
    root = new_work_path(spark, "made-up")
    for name, schema in STORE_TABLES.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(table_path(root, name))
    return root


@pytest.mark.parametrize("root", [SMALL, ODD], ids=["sf0.001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, root, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, root), sql, root)


def test_purge_follows_long_chains_and_leaves_circles(spark):
    gone = dt.datetime(2025, 1, 9)
    content = [(1, TOPIC, NOON, gone), (2, TOPIC, NOON, None), (50, MESSAGE, NOON, gone)]
    messages = [(10, 1, "a")] + [(i, i - 1, "b") for i in range(11, 48)]           # a chain below a deleted topic
    messages += [(60, 61, "c"), (61, 62, "c"), (62, 60, "c"), (63, 60, "c")]       # a circle and what leads into it
    messages += [(70, 71, "d"), (71, 50, "d"), (50, 70, "d"), (72, 71, "d")]       # a circle that loses one member
    messages += [(80, 2, "e"), (81, 80, "e"), (82, 999, "e")]
    store = write_rows(spark, forum_content=content, forum_topics=[(1, "x"), (2, "y")], forum_messages=messages,
                       content_links=[(1, 1, 1), (2, 2, 20), (3, 3, 80)])
    target = new_work_path(spark, "purged")
    removed = {tuple(row) for row in upkeep.purge_store(spark, store, target).collect()}
    assert removed == {(1, "deleted"), (50, "deleted")} | {(i, "parent") for i in [*range(10, 48), 70, 71, 72]}
    assert {row.content_id for row in read_table(spark, target, "forum_messages").collect()} == {60, 61, 62, 63, 80, 81, 82}
    assert [row.id for row in read_table(spark, target, "content_links").collect()] == [3]
    assert [tuple(row) for row in read_table(spark, target, "forum_topics").collect()] == [(2, "y")]
    for name in ("forum_users", "activity_logs", "action_types"):
        read_table(spark, store, name).write.parquet(table_path(target, name))
    assert upkeep.purge_store(spark, target, new_work_path(spark, "again")).isEmpty()


def test_repair_cascades_and_is_final(spark):
    users = [(1, "ann", None, "a@x", NOON), (2, "ann", None, "b@x", NOON), (3, "cat", None, "b@x", NOON), (4, "x" * 256, None, "a@x", NOON), (5, None, None, None, None)]
    logs = [(1, 1, 1, True, NOON), (1, 1, 1, True, NOON), (2, 2, 1, True, NOON), (3, 5, 1, True, None), (4, 5, 7, True, NOON), (5, 5, 1, True, NOON)]
    content = [(1, TOPIC, NOON, None), (2, TOPIC, NOON, None), (4, MESSAGE, NOON, None), (5, MESSAGE, NOON, None)]
    topics = [(1, "same"), (2, "same"), (3, "same"), (0, "same")]
    links = [(1, 1, 1), (2, 2, 2), (3, 1, 4), (4, 5, 5), (5, 5, 9)]
    store = write_rows(spark, action_types=[(1, "Логин")], forum_users=users, activity_logs=logs, forum_content=content, forum_topics=topics,
                       forum_messages=[(4, 2, ""), (5, 3, "")], content_links=links)
    target = new_work_path(spark, "repaired")
    aside = {tuple(row) for row in upkeep.repair_store(spark, store, target).collect()}
    assert aside == {("forum_users", 2, "unique"), ("forum_users", 3, "unique"), ("forum_users", 4, "max_length"),
                     ("activity_logs", 2, "foreign_key"), ("activity_logs", 3, "not_null"), ("activity_logs", 4, "foreign_key"),
                     ("forum_topics", 0, "foreign_key"), ("forum_topics", 3, "foreign_key"), ("forum_topics", 2, "unique"),
                     ("forum_messages", 5, "foreign_key"),
                     ("content_links", 2, "foreign_key"), ("content_links", 3, "unique"), ("content_links", 5, "foreign_key")}
    whole = read_table(spark, f"{target}/quarantine", "forum_users").orderBy("user_id").first()
    assert (whole.username, whole.email) == ("ann", "b@x")
    assert upkeep.repair_store(spark, target, new_work_path(spark, "again")).isEmpty()


def test_only_links_without_doubt_are_restored_once(spark):
    content = [(1, TOPIC, at(), None), (2, MESSAGE, at(), None), (3, MESSAGE, at(hours=1), None), (4, MESSAGE, at(hours=1), None),
               (5, MESSAGE, at(hours=2), None), (6, "тема", at(hours=3), None), (7, TOPIC, at(hours=4), None)]
    logs = [(1, 1, CREATE_TOPIC, True, at()), (2, 1, WRITE_MESSAGE, True, at()), (3, 1, WRITE_MESSAGE, True, at(hours=1)), (4, 1, WRITE_MESSAGE, True, at(hours=2)),
            (5, 1, WRITE_MESSAGE, True, at(hours=2)), (6, 1, CREATE_TOPIC, True, at(hours=3)), (7, 1, CREATE_TOPIC, False, at(hours=4))]
    store = write_rows(spark, forum_content=content, activity_logs=logs, content_links=[(40, 1, 1), (41, 99, 2)])
    found = {tuple(row) for row in upkeep.restore_links(spark, store).collect()}
    assert found == {(2, 1, 2, 42), (3, 1, None, None), (4, 1, None, None), (5, 2, None, None), (6, 0, None, None), (7, 0, None, None)}
    assert {row.id for row in read_table(spark, store, "content_links").collect()} == {40, 41, 42}
    again = upkeep.restore_links(spark, store).collect()
    assert len(again) == 5 and all(row.id is None for row in again)


def test_peaks_over_midnight_and_with_touching_sessions(spark):
    late = dt.datetime(2025, 1, 1, 23, 50)
    times = {1: [late, late + dt.timedelta(minutes=20)], 2: [late + dt.timedelta(minutes=5)], 3: [late + dt.timedelta(minutes=5), late + dt.timedelta(minutes=6)],
             4: [late + dt.timedelta(minutes=20)], 5: [dt.datetime(2025, 1, 3)],
             6: [dt.datetime(2025, 1, 10, 23, 45) + dt.timedelta(minutes=30 * i) for i in range(60)]}
    rows = [(user * 100 + i, user, 1, True, moment) for user, each in times.items() for i, moment in enumerate(each)]
    logs = spark.createDataFrame(rows + rows[:2], STORE_TABLES["activity_logs"])
    expected = {(dt.date(2025, 1, 1), 3, late + dt.timedelta(minutes=5)), (dt.date(2025, 1, 2), 2, late + dt.timedelta(minutes=20)),
                (dt.date(2025, 1, 3), 1, dt.datetime(2025, 1, 3)), (dt.date(2025, 1, 10), 1, dt.datetime(2025, 1, 10, 23, 45)),
                (dt.date(2025, 1, 11), 1, dt.datetime(2025, 1, 11)), (dt.date(2025, 1, 12), 1, dt.datetime(2025, 1, 12))}
    for hot in ([], [1, 6]):
        assert {tuple(row) for row in sessions.peak_concurrent_sessions(logs, hot=hot).collect()} == expected


def test_crowded_topics_are_numbered_without_gaps(spark):
    tables = read_store(spark, SMALL)
    plain = {tuple(row) for row in exports.thread_places(tables, hot=[]).collect()}
    assert plain == {tuple(row) for row in exports.thread_places(tables, hot=[1]).collect()}


def test_a_word_is_looked_up_in_few_files(spark):
    rng = random.Random(3)
    letters = "абвгдежзик"
    texts = [" ".join(rng.choice(letters) + "".join(rng.choices(letters, k=5)) for _ in range(40)) for _ in range(4000)]
    texts[7] += " ЁЛКА, ёлка_2"
    store = write_rows(spark, forum_topics=[(7, "Ёлка!")], forum_messages=[(i, 1, text) for i, text in enumerate(texts)])
    path = new_work_path(spark, "index")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else so small an index is one file
    try:
        index = upkeep.write_search_index(spark, store, path)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    ranges = []
    for file in glob.glob(path.removeprefix("file:") + "/*.parquet"):
        groups = pq.ParquetFile(file).metadata
        ranges += [groups.row_group(i).column(0).statistics for i in range(groups.num_row_groups)]
    word = texts[100].split()[0]
    assert len(ranges) >= 6 and sum(each.min <= word <= each.max for each in ranges) <= 2
    assert {tuple(row) for row in search.content_with_words(index, "2 Ёлка").collect()} == {(7, 4)}
    assert search.content_with_words(index, "ёлка missing").isEmpty() and search.content_with_words(index, " - ").isEmpty()
