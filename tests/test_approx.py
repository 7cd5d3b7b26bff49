"""Estimates checked against exact counts within their stated error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from agora.plans import queries
from conftest import ODD, SMALL, duck_rows

ROOTS = pytest.mark.parametrize("root", [SMALL, ODD], ids=["sf0.001", "odd"])


@ROOTS
def test_daily_active_users_within_five_percent(spark, root):
    _, exact = duck_rows("SELECT CAST(created_at AS DATE), count(DISTINCT user_id) FROM activity_logs "
                         "WHERE created_at IS NOT NULL GROUP BY 1", root)
    got = {r.date: r.approx_active_users for r in queries.approx_daily_active_users(spark, root).collect()}
    assert set(got) == {d for d, _ in exact}
    for d, n in exact:
        assert abs(got[d] - n) <= 0.05 * n


@ROOTS
def test_heavy_topics_laws(spark, root):
    _, rows = duck_rows("SELECT topic_id FROM forum_messages", root)
    counts = Counter(r[0] for r in rows)
    total = len(rows)
    got = {r.topic_id: r.approx_messages for r in queries.approx_heavy_topics(spark, root).collect()}
    for t, c in counts.items():
        if c >= 0.01 * total:
            assert t in got
        if c < 0.005 * total:
            assert t not in got
    for t, a in got.items():
        assert abs(a - counts[t]) <= 0.001 * total


@ROOTS
def test_length_quantiles_rank_error(spark, root):
    _, rows = duck_rows("WITH c AS (SELECT DISTINCT content_id, created_at FROM forum_content) "
                        "SELECT CAST(c.created_at AS DATE), length(m.message_content) FROM forum_messages m "
                        "JOIN c USING (content_id)", root)
    by_date = defaultdict(list)
    for d, n in rows:
        by_date[d].append(n)
    got = {r.date: r for r in queries.approx_message_length_quantiles(spark, root).collect()}
    assert set(got) == set(by_date)
    for d, lengths in by_date.items():
        lengths.sort()
        n = len(lengths)
        for q, value in ((0.5, got[d].p50_chars), (0.9, got[d].p90_chars), (0.99, got[d].p99_chars)):
            assert value in lengths
            ranks = [i + 1 for i, v in enumerate(lengths) if v == value]
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_sample_is_stable_and_within_bounds(spark):
    root = ODD
    first = sorted(r.content_id for r in queries.sample_messages_by_day(spark, root).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sorted(r.content_id for r in queries.sample_messages_by_day(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == again
    _, rows = duck_rows("WITH c AS (SELECT DISTINCT content_id, created_at FROM forum_content) "
                        "SELECT CAST(c.created_at AS DATE), count(*) FROM forum_messages m JOIN c USING (content_id) "
                        "GROUP BY 1", root)
    kept = Counter(r.date for r in queries.sample_messages_by_day(spark, root).collect())
    for d, n in rows:
        assert abs(kept.get(d, 0) - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1
