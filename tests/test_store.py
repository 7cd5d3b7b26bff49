"""Appends fill omitted columns with the schema's defaults and keep explicit NULLs."""

import datetime as dt
import tempfile

from agora.sources.store import append_table, apply_defaults, read_table


def test_omitted_columns_get_defaults_and_explicit_nulls_stay(spark):
    root = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    now = dt.datetime(2025, 1, 31, 12, 30, 0, 123456)
    logs = spark.createDataFrame([(1, 7, 5), (2, None, 8)], "log_id bigint, user_id bigint, action_id bigint")
    append_table(logs, root, "activity_logs", now=now)
    stored = {r.log_id: r for r in read_table(spark, root, "activity_logs").collect()}
    assert stored[1].is_success is True and stored[2].is_success is True
    assert stored[2].user_id is None and stored[1].created_at is None

    content = spark.createDataFrame([(10, "Тема", None), (11, None, None)],
                                    "content_id bigint, type string, deleted_at timestamp_ntz")
    append_table(content, root, "forum_content", now=now)
    rows = {r.content_id: r for r in read_table(spark, root, "forum_content").collect()}
    assert rows[10].created_at == now and rows[11].created_at == now
    assert rows[11].type is None and rows[10].deleted_at is None


def test_present_columns_are_kept_in_table_order(spark):
    given = dt.datetime(2025, 1, 2)
    batch = spark.createDataFrame([(False, given, 3)], "is_success boolean, created_at timestamp_ntz, log_id bigint")
    out = apply_defaults(batch, "activity_logs")
    assert out.columns == ["log_id", "user_id", "action_id", "is_success", "created_at"]
    row = out.first()
    assert (row.log_id, row.is_success, row.created_at, row.user_id) == (3, False, given, None)
