"""How likely accounts are to come back, learned from how earlier ones did."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.functions.expressions import wall_micros
from agora.operators.relations import once, registered_users
from agora.operators.skew import spread

HABITS = ("idle_days", "active_days", "volume", "age_days")
LONGEST_IDLE = 14   # days; accounts that were never active count as idle for so long
OLDEST = 7          # days since creation, from where on accounts count as equally old
LARGEST_VOLUME = 12  # as a power of two


def _whole_days(later: dt.datetime, earlier: str) -> Column:
    return F.floor((wall_micros(F.lit(later)) - wall_micros(earlier)) / F.lit(86_400_000_000))


def habits_before(users: DataFrame, logs: DataFrame, moment: dt.datetime, horizon: dt.timedelta) -> DataFrame:
    """What was known at ``moment`` about each account registered before it, and whether it ``returned`` within ``horizon`` after it.

    All habits are small whole numbers: days since the last action, active dates and the power of two of actions in the week before,
    and days since creation.
    """
    accounts = once(registered_users(users).where(F.col("created_at") < F.lit(moment)).select("user_id", "created_at"), "user_id")
    recent = F.col("created_at") >= F.lit(moment - dt.timedelta(days=7))
    past = F.col("created_at") < F.lit(moment)
    # One row for each account and date comes first, so that a busy account's actions are counted where they are read.
    daily = (spread(logs.where(F.col("created_at") < F.lit(moment + horizon)).select("log_id", "user_id", "created_at"), "log_id").distinct()
             .groupBy("user_id", past.alias("past"), recent.alias("recent"), F.to_date("created_at").alias("date"))
             .agg(F.count("*").alias("actions"), F.max("created_at").alias("last_at")))
    lately = F.col("past") & F.col("recent")
    summary = daily.groupBy("user_id").agg(
        F.max(F.when(F.col("past"), F.col("last_at"))).alias("last_at"), F.count_if(lately).alias("active_days"),
        F.sum(F.when(lately, F.col("actions")).otherwise(0)).alias("actions"), F.bool_or(~F.col("past")).alias("returned"))
    return accounts.join(summary, "user_id", "left").select(
        "user_id",
        F.least(F.coalesce(_whole_days(moment, "last_at"), F.lit(LONGEST_IDLE)), F.lit(LONGEST_IDLE)).cast("int").alias("idle_days"),
        F.coalesce("active_days", F.lit(0)).cast("int").alias("active_days"),
        F.least(F.floor(F.log2(F.coalesce("actions", F.lit(0)) + 1)), F.lit(LARGEST_VOLUME)).cast("int").alias("volume"),
        F.least(_whole_days(moment, "created_at"), F.lit(OLDEST)).cast("int").alias("age_days"),
        F.coalesce("returned", F.lit(False)).alias("returned"))


def predict_returning(users: DataFrame, logs: DataFrame, cutoff: dt.datetime, horizon: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """``user_id``, ``score`` and ``returned`` for each account registered before ``cutoff``.

    ``score`` is the likelihood that the account logs an action within ``horizon`` after ``cutoff``. It is learned from the accounts as they
    were one horizon earlier, whose outcome is known at the cutoff; what happens later never changes it. Accounts with equal habits
    are one weighted example, so the training data are small and ordered, and equal input gives equal scores.
    Where all earlier accounts fared alike, or none existed, every account gets their smoothed share.
    """
    known = logs.where(F.col("created_at") < F.lit(cutoff))
    examples = (habits_before(users, known, cutoff - horizon, horizon).groupBy(*HABITS, "returned").agg(F.count("*").cast("double").alias("weight"))
                .withColumn("label", F.col("returned").cast("double")).repartition(1).sortWithinPartitions(*HABITS, "returned").persist())
    vector = array_to_vector(F.array(*[F.col(name).cast("double") for name in HABITS])).alias("habits")
    now = habits_before(users, logs, cutoff, horizon)
    try:
        totals = {row["label"]: row["weight"] for row in examples.groupBy("label").agg(F.sum("weight").alias("weight")).collect()}
        if len(totals) < 2:
            share = (totals.get(1.0, 0.0) + 1) / (sum(totals.values()) + 2)
            return now.select("user_id", F.lit(share).alias("score"), "returned")
        model = LogisticRegression(featuresCol="habits", labelCol="label", weightCol="weight", regParam=0.001).fit(examples.select(vector, "label", "weight"))
    finally:
        examples.unpersist()
    return (model.transform(now.select("user_id", "returned", vector))
            .select("user_id", vector_to_array("probability")[1].alias("score"), "returned"))
