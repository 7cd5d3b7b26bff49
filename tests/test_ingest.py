import pytest
from pyspark.sql import functions as F

from agora.operators import ingest, skew
from agora.plans import queries
from agora.sources.store import read_store
from conftest import SMALL, duck_rows


def test_event_batches_are_prepared_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 100)
    # Made up for the test: one event for each of 4,000 accounts.
    events = spark.range(4000).select(
        F.col("id").alias("event_seq"), F.col("id").alias("user_id"), F.lit("none").alias("action"),
        F.lit("2025-01-01").cast("timestamp_ntz").alias("created_at"), F.lit("text").alias("text"), F.lit(None).cast("bigint").alias("topic_id"))
    prepared = ingest.prepared_events(events, read_store(spark, SMALL))
    per_task = prepared.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in per_task) == 4000 and max(r["count"] for r in per_task) < 500
