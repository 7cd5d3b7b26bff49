"""Entry points: each reads the tables it needs from a store folder and returns a DataFrame.

Every function takes ``(spark, root)`` where ``root`` holds one Parquet dataset per table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators import (
    approx, content, digest, ingest, metrics, quality, relations, returning, sampling, sessions)
from agora.session import work_dir
from agora.sources.store import read_store, read_table


def new_accounts_by_day(spark: SparkSession, root: str) -> DataFrame:
    return metrics.new_accounts_by_day(read_table(spark, root, "forum_users"))


def new_messages_by_day(spark: SparkSession, root: str) -> DataFrame:
    return metrics.new_messages_by_day(read_table(spark, root, "forum_content"))


def new_topics_by_day(spark: SparkSession, root: str) -> DataFrame:
    return metrics.new_topics_by_day(read_table(spark, root, "forum_content"))


def topics_before_day(spark: SparkSession, root: str) -> DataFrame:
    return metrics.topics_before_day(read_table(spark, root, "forum_content"))


def anonymous_messages_pct(spark: SparkSession, root: str) -> DataFrame:
    return metrics.anonymous_messages_pct(read_store(spark, root))


def new_topics_pct(spark: SparkSession, root: str) -> DataFrame:
    return metrics.new_topics_pct(read_table(spark, root, "forum_content"))


def message_authors(spark: SparkSession, root: str) -> DataFrame:
    return relations.message_authors(read_store(spark, root))


def daily_report_frame(spark: SparkSession, root: str) -> DataFrame:
    return metrics.daily_report(read_store(spark, root))


def daily_report_by_date(spark: SparkSession, root: str) -> DataFrame:
    return metrics.daily_report_by_date(read_store(spark, root))


def report_totals(spark: SparkSession, root: str) -> DataFrame:
    return metrics.report_totals(read_store(spark, root))


def failed_topic_attempts(spark: SparkSession, root: str) -> DataFrame:
    return metrics.failed_topic_attempts(read_table(spark, root, "activity_logs"))


def rows_outside_month(spark: SparkSession, root: str) -> DataFrame:
    return metrics.rows_outside_month(
        read_table(spark, root, "forum_users"), read_table(spark, root, "forum_content"),
        read_table(spark, root, "activity_logs"), read_table(spark, root, "raw_events"))


def _tables(spark: SparkSession, root: str):
    return read_store(spark, root)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_null(_tables(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique(_tables(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_foreign_keys(_tables(spark, root))


def check_max_length(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_max_length(_tables(spark, root))


def integrity_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.integrity_report(_tables(spark, root))


def content_subtype_mismatches(spark: SparkSession, root: str) -> DataFrame:
    return quality.content_subtype_mismatches(_tables(spark, root))


def unlinked_content(spark: SparkSession, root: str) -> DataFrame:
    return quality.unlinked_content(_tables(spark, root))


def message_topic_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return quality.message_topic_anomalies(_tables(spark, root))


def action_transitions(spark: SparkSession, root: str) -> DataFrame:
    return sessions.action_transitions(read_table(spark, root, "activity_logs"))


def peak_concurrent_sessions(spark: SparkSession, root: str) -> DataFrame:
    return sessions.peak_concurrent_sessions(read_table(spark, root, "activity_logs"))


def topic_lifetime(spark: SparkSession, root: str) -> DataFrame:
    return content.topic_lifetime(_tables(spark, root))


def topic_stats(spark: SparkSession, root: str) -> DataFrame:
    return content.topic_stats(_tables(spark, root))


def top_topics(spark: SparkSession, root: str) -> DataFrame:
    return content.top_topics(_tables(spark, root))


def top_posters(spark: SparkSession, root: str) -> DataFrame:
    return content.top_posters(_tables(spark, root))


def anonymous_share_by_topic(spark: SparkSession, root: str) -> DataFrame:
    return content.anonymous_share_by_topic(_tables(spark, root))


def deletions_by_day(spark: SparkSession, root: str) -> DataFrame:
    return content.deletions_by_day(read_table(spark, root, "forum_content"))


def message_length_by_day(spark: SparkSession, root: str) -> DataFrame:
    return content.message_length_by_day(_tables(spark, root))


def duplicate_messages(spark: SparkSession, root: str) -> DataFrame:
    return content.duplicate_messages(read_table(spark, root, "forum_messages"))


def email_domain_counts(spark: SparkSession, root: str) -> DataFrame:
    return content.email_domain_counts(read_table(spark, root, "forum_users"))


def username_collisions(spark: SparkSession, root: str) -> DataFrame:
    return content.username_collisions(read_table(spark, root, "forum_users"))


def _prepared(spark: SparkSession, root: str):
    tables = _tables(spark, root)
    return tables, ingest.prepared_events(read_table(spark, root, "raw_events"), tables)


def _numbered(spark: SparkSession, root: str):
    """Numbered events; the prepared batch is checkpointed once, as numbering reads it twice."""
    tables, prepared = _prepared(spark, root)
    work_dir(spark)
    return ingest.number_events(prepared.checkpoint(eager=True), *ingest.next_ids(tables))


def resolve_action_ids(spark: SparkSession, root: str) -> DataFrame:
    events = relations.once(read_table(spark, root, "raw_events").select("event_seq", "action"), "event_seq")
    return ingest.resolve_action_ids(events, read_table(spark, root, "action_types")).select(
        "event_seq", "action", "action_id")


def flag_logged_in(spark: SparkSession, root: str) -> DataFrame:
    events = relations.once(read_table(spark, root, "raw_events").select("event_seq", "user_id"), "event_seq")
    return ingest.flag_logged_in(events, read_table(spark, root, "forum_users")).select(
        "event_seq", "user_id", "is_logged_in")


def authorize_events(spark: SparkSession, root: str) -> DataFrame:
    return ingest.authorize_events(read_table(spark, root, "raw_events"), read_table(spark, root, "forum_users"))


def event_rejects(spark: SparkSession, root: str) -> DataFrame:
    return ingest.event_rejects(_prepared(spark, root)[1])


def ingest_topics(spark: SparkSession, root: str) -> DataFrame:
    return ingest.new_topics(_numbered(spark, root))


def ingest_messages(spark: SparkSession, root: str) -> DataFrame:
    return ingest.new_messages(_numbered(spark, root))


def link_content_logs(spark: SparkSession, root: str) -> DataFrame:
    return ingest.new_links(_numbered(spark, root))


def signup_clashes(spark: SparkSession, root: str) -> DataFrame:
    return ingest.signup_clashes(read_table(spark, root, "signup_batch"), read_table(spark, root, "forum_users"))


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_daily_active_users(read_table(spark, root, "activity_logs"))


def approx_heavy_topics(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_heavy_topics(read_table(spark, root, "forum_messages"))


def approx_message_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_message_length_quantiles(_tables(spark, root))


def sample_messages_by_day(spark: SparkSession, root: str) -> DataFrame:
    return approx.sample_messages_by_day(_tables(spark, root))


def unread_digest(spark: SparkSession, root: str) -> DataFrame:
    return digest.unread_digest(read_store(spark, root))


def predict_returning_accounts(spark: SparkSession, root: str) -> DataFrame:
    """How likely each account registered before 25 January is to come back within the week after."""
    return returning.predict_returning(read_table(spark, root, "forum_users"), read_table(spark, root, "activity_logs"), dt.datetime(2025, 1, 25))


MONTH = (dt.date(2025, 1, 1), dt.date(2025, 1, 31))
SEED = 42


def expand_rows(spark: SparkSession, root: str) -> DataFrame:
    return sampling.expand_dates_and_actions(read_table(spark, root, "action_types"), *MONTH, SEED)


def sample_keys(spark: SparkSession, root: str) -> DataFrame:
    return sampling.sample_keys(read_table(spark, root, "raw_events"), read_table(spark, root, "forum_users"), SEED)


def top_up_failures(spark: SparkSession, root: str) -> DataFrame:
    return sampling.top_up_failures(read_table(spark, root, "activity_logs"), read_table(spark, root, "forum_users"),
                                    *MONTH, SEED)


def synthetic_forum_tables(spark: SparkSession, root: str) -> DataFrame:
    """Generate a month from the catalogue and summarize each table: rows, distinct keys, violations."""
    tables = sampling.synthetic_forum_tables(read_table(spark, root, "action_catalogue"), *MONTH, SEED)
    found = quality.integrity_report(tables).groupBy("table_name").agg(F.count("*").alias("violations"))
    parts = [df.agg(F.count("*").alias("rows"), F.count_distinct(df.columns[0]).alias("distinct_keys"))
             .select(F.lit(name).alias("table_name"), "rows", "distinct_keys") for name, df in tables.by_name().items()]
    summary = parts[0]
    for p in parts[1:]:
        summary = summary.unionByName(p)
    return (summary.join(found, "table_name", "left")
            .select("table_name", "rows", "distinct_keys", F.coalesce("violations", F.lit(0)).alias("violations")))
