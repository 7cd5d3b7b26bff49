"""The digest of unread messages and the likelihood of coming back: reference SQL, and small tables with results written by hand."""

import datetime as dt
import random

import pytest

from agora.operators import digest, returning
from agora.plans import queries
from agora.schema import STORE_TABLES
from conftest import ODD, SMALL, assert_same_rows

CUTOFF = dt.datetime(2025, 1, 25)


@pytest.mark.parametrize("root", [SMALL, ODD], ids=["sf0.001", "odd"])
def test_digest_matches_reference_sql(spark, root):
    assert_same_rows(queries.unread_digest(spark, root), digest.UNREAD_DIGEST_SQL, root)


def test_messages_at_the_moment_of_the_visit_are_read(spark):
    noon = dt.datetime(2025, 1, 5, 12)
    minutes = lambda n: noon + dt.timedelta(minutes=n)
    sent = spark.createDataFrame([(1, minutes(n)) for n in (-1, 0, 0, 5, 5, 59, 60, 600)] + [(2, minutes(1))], "topic_id long, sent_at timestamp_ntz")
    visits = spark.createDataFrame([(1, 7, noon), (1, 8, minutes(59)), (1, 9, minutes(600)), (1, 10, minutes(-500)), (3, 7, noon)],
                                   "topic_id long, user_id long, seen_at timestamp_ntz")
    found = {(row.topic_id, row.user_id): (row.later, row.first_later_at) for row in digest.later_messages(visits, sent).collect()}
    assert found == {(1, 7): (5, minutes(5)), (1, 8): (2, minutes(60)), (1, 9): (0, None), (1, 10): (8, minutes(-1)), (3, 7): (0, None)}


def made_up_accounts(spark, later_logs=()):
    """Accounts made up for the test: even ids act daily, odd ones stopped after their first days."""
    draw = random.Random(3)
    start = dt.datetime(2025, 1, 1)
    users = [(i, f"name{i}", None, None, start + dt.timedelta(hours=i % 48)) for i in range(200)] + [(900, None, None, None, start)]
    logs = [(i, day) for i in range(200) for day in range(31) if (draw.random() < 0.6 if i % 2 == 0 else day < 4)]
    rows = [(n, i, 1, start + dt.timedelta(days=day, hours=draw.randrange(24)), True) for n, (i, day) in enumerate(logs)]
    names = ("log_id", "user_id", "action_id", "created_at", "is_success")
    return (spark.createDataFrame(users, "user_id long, username string, password_hash string, email string, created_at timestamp_ntz"),
            spark.createDataFrame(rows + list(later_logs), "log_id long, user_id long, action_id long, created_at timestamp_ntz, is_success boolean")
            .select(*names))


def test_scores_tell_who_returns_and_ignore_the_future(spark):
    users, logs = made_up_accounts(spark)
    found = {row.user_id: row for row in returning.predict_returning(users, logs, CUTOFF).collect()}
    assert set(found) == set(range(200))
    assert all(found[i].score > 0.5 if i % 2 == 0 else found[i].score < 0.2 for i in found)
    users, logs = made_up_accounts(spark, [(10_000 + i, i, 1, CUTOFF, True) for i in range(1, 200, 2)])
    again = {row.user_id: row for row in returning.predict_returning(users, logs, CUTOFF).collect()}
    assert all(again[i].score == found[i].score for i in found)
    assert all(again[i].returned for i in range(1, 200, 2)) and not found[1].returned


def test_without_earlier_accounts_scores_are_even(spark):
    users, logs = made_up_accounts(spark)
    young = returning.predict_returning(users, logs, dt.datetime(2025, 1, 4)).collect()
    assert {row.score for row in young} == {0.5}
    none = spark.createDataFrame([], STORE_TABLES["forum_users"])
    assert returning.predict_returning(none, logs, CUTOFF).isEmpty()


def test_scores_are_calibrated(spark):
    rows = queries.predict_returning_accounts(spark, SMALL).collect()
    share = sum(row.returned for row in rows) / len(rows)
    assert sum((row.score - row.returned) ** 2 for row in rows) / len(rows) <= 1.1 * share * (1 - share) + 0.02


def test_examples_are_grouped_before_they_are_gathered(spark, monkeypatch):
    """Otherwise a single task holds the grouping memory of all partitions."""
    plans, fit = [], returning.LogisticRegression.fit
    monkeypatch.setattr(returning.LogisticRegression, "fit",
                        lambda self, examples: plans.append(examples._jdf.queryExecution().toString()) or fit(self, examples))
    returning.predict_returning(*made_up_accounts(spark), CUTOFF)
    assert len(plans) == 1 and "Coalesce 1" not in plans[0] and "InMemoryRelation" in plans[0]
