"""Reports and durations against expected values written out by hand."""

import datetime as dt
import json

from agora.operators import metrics
from agora.schema import  MESSAGE, STORE_TABLES, TOPIC, WRITE_MESSAGE, Tables

# day: accounts, messages, anonymous messages, topics, anonymous share, topic growth
MONTH = """
1 6 7 3 3 42.9 300.0
2 10 10 6 3 60.0 100.0
3 7 6 3 4 50.0 66.7
4 7 5 2 4 40.0 40.0
5 10 9 4 2 44.4 14.3
6 10 7 4 3 57.1 18.8
7 10 8 6 5 75.0 26.3
8 8 6 4 2 66.7 8.3
9 5 6 2 6 33.3 23.1
10 9 8 4 5 50.0 15.6
11 7 8 4 3 50.0 8.1
12 10 7 4 2 57.1 5.0
13 5 10 9 4 90.0 9.5
14 7 9 5 2 55.6 4.3
15 9 7 5 2 71.4 4.2
16 5 8 6 4 75.0 8.0
17 6 10 4 4 40.0 7.4
18 10 7 5 6 71.4 10.3
19 5 10 7 5 70.0 7.8
20 5 10 8 3 80.0 4.3
21 9 5 4 4 80.0 5.6
22 5 9 7 6 77.8 7.9
23 8 9 5 4 55.6 4.9
24 10 7 4 0 57.1 0.0
25 10 6 3 3 50.0 3.5
26 6 7 4 6 57.1 6.7
27 5 10 3 4 30.0 4.2
28 6 6 1 1 16.7 1.0
29 5 8 4 7 50.0 7.0
30 8 7 4 2 57.1 1.9
31 8 6 3 4 50.0 3.7
"""


def _store(spark, days):
    """A store with, for each (time, accounts, messages, anonymous messages, topics), that many rows at that time."""
    users = [(1, None, None, None, None), (2, "", None, None, None)]
    content, logs, links = [], [], []
    for at, accounts, messages, anonymous, topics in days:
        for _ in range(accounts):
            users.append((len(users) + 1, f"user{len(users)}", None, None, at))
            users.append((len(users) + 1, None, None, None, at))
        for i in range(messages + topics):
            key = len(content) + 1
            content.append((key, MESSAGE if i < messages else TOPIC, at, None))
            logs.append((key, 1 if i < anonymous else 2, WRITE_MESSAGE, True, at))
            links.append((key, key, key))
    rows = {"forum_users": users, "forum_content": content, "activity_logs": logs, "content_links": links}
    return Tables.from_names({name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in STORE_TABLES.items()})


def test_known_month(spark):
    month = [line.split() for line in MONTH.split("\n") if line]
    store = _store(spark, [(dt.datetime(2025, 1, int(d)), *map(int, counts)) for d, *counts, _, _ in month])
    expected = [(int(d), int(a), int(m), float(share), float(growth)) for d, a, m, _, _, share, growth in month]
    assert [tuple(r) for r in metrics.daily_report(store).collect()] == expected
    assert [tuple(r) for r in metrics.daily_report(store, 3, 7).collect()] == expected[2:7]


def test_empty_store_reports_zeros(spark):
    assert [tuple(r) for r in metrics.daily_report(_store(spark, [])).collect()] == [(d, 0, 0, 0.0, 0.0) for d in range(1, 32)]


def test_months_fold_and_ties_round_as_stated(spark):
    store = _store(spark, [(dt.datetime(2025, 1, 5), 0, 16, 1, 16), (dt.datetime(2025, 1, 6), 0, 80, 23, 1),
                           (dt.datetime(2025, 2, 7), 0, 1, 0, 0), (dt.datetime(2025, 1, 7), 0, 1, 0, 0)])
    rows = {r.day: r for r in metrics.daily_report(store).collect()}
    assert (rows[5].anonymous_messages_pct, rows[6].anonymous_messages_pct) == (6.2, 28.7)
    assert (rows[5].new_topics_pct, rows[6].new_topics_pct) == (1600.0, 6.2)
    assert rows[7].new_messages == 2


def test_growth_on_one_day(spark):
    store = _store(spark, [(dt.datetime(2025, 1, d), 0, 1, 0, topics) for d, topics in ((1, 3), (2, 3), (10, 4), (11, 9))])
    assert [tuple(metrics.topic_growth_on(store.content, day).first()) for day in (1, 10, 12)] == [(1, 3, 0, 300.0), (10, 4, 6, 66.7), (12, 0, 19, 0.0)]
