"""What happens within and across sessions: the next action after each, and how many sessions are open at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.expressions import calendar_date, wall_micros
from agora.operators.activity import activity_sessions, dated_logs
from agora.operators.ordered import minute_bucket, time_bucket, with_neighbours
from agora.operators.skew import hot_keys


def action_transitions(logs: DataFrame, gap_minutes: int = 30, hot: list | None = None) -> DataFrame:
    """Per action and next action of the same session (null after the last one): how often, by how many users, the share of the
    first action's transitions and the mean seconds between both.

    Logs of the busiest accounts are windowed minute by minute, and transitions are counted for each user before their users are.
    """
    busy = hot_keys(logs.select("user_id"), "user_id") if hot is None else hot
    rows = dated_logs(logs).select("user_id", "log_id", "action_id", "created_at", time_bucket("user_id", "created_at", busy).alias("_bucket"))
    near = with_neighbours(rows, "user_id", ["created_at", "log_id"], ["action_id"])
    follows = F.col("next.created_at") <= F.col("created_at") + F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    steps = near.select("user_id", "action_id", F.when(follows, F.col("next.action_id")).alias("next_action_id"),
                        F.when(follows, wall_micros("next.created_at") - wall_micros("created_at")).alias("micros"))
    pair = ["action_id", "next_action_id"]
    counted = (steps.groupBy("user_id", *pair).agg(F.count("*").alias("transitions"), F.sum("micros").alias("micros"))
               .groupBy(*pair).agg(F.sum("transitions").alias("transitions"), F.count("*").alias("users"), F.sum("micros").alias("micros")))
    return counted.select(*pair, "transitions", "users",
                          (F.col("transitions") / F.sum("transitions").over(Window.partitionBy("action_id"))).alias("share"),
                          (F.col("micros") / F.col("transitions") / 1e6).alias("avg_seconds"))


def peak_concurrent_sessions(logs: DataFrame, gap_minutes: int = 30, hot: list | None = None) -> DataFrame:
    """Per calendar date: the most sessions open at one moment (``peak_sessions``) and the first such moment (``peak_at``).

    A session counts from its first to its last log, both included, on every date it touches. Openings and closings are
    summed for each moment, then counted up within each minute, starting from the sessions that earlier minutes left open;
    only the minutes of the time span meet in one task.
    """
    sessions = activity_sessions(logs, gap_minutes, hot).select("session_start", "session_end")
    days = F.sequence(calendar_date("session_start"), calendar_date("session_end"))
    midnights = F.transform(F.filter(days, lambda day: day > calendar_date("session_start")),
                            lambda day: F.struct(day.cast("timestamp_ntz").alias("moment"), F.lit(0).alias("change")))
    closed = F.expr("session_end + INTERVAL '0.000001' SECOND")
    changes = F.concat(F.array(F.struct(F.col("session_start").alias("moment"), F.lit(1).alias("change")),
                               F.struct(closed.alias("moment"), F.lit(-1).alias("change"))), midnights)
    moments = (sessions.select(F.inline(changes)).groupBy("moment").agg(F.sum("change").alias("change"))
               .withColumn("minute", minute_bucket("moment")))
    before = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = moments.groupBy("minute").agg(F.sum("change").alias("change")).select(
        "minute", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried"))
    upto = Window.partitionBy("minute").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    counted = (moments.withColumn("change", F.sum("change").over(upto)).join(carried, "minute")
               .select(calendar_date("moment").alias("date"), "moment", (F.col("carried") + F.col("change")).alias("open")).where("open > 0"))
    earliest = F.struct("open", -wall_micros("moment"))
    return counted.groupBy("date").agg(F.max("open").alias("peak_sessions"), F.max_by("moment", earliest).alias("peak_at"))


# Reference SQL (DuckDB) over tables registered under their store names.
_SESSIONS = """
WITH l AS (SELECT DISTINCT * FROM activity_logs WHERE created_at IS NOT NULL),
g AS (SELECT *, coalesce(created_at > lag(created_at) OVER w + INTERVAL 30 MINUTE, true) AS opens FROM l
      WINDOW w AS (PARTITION BY user_id ORDER BY created_at, log_id)),
n AS (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY created_at, log_id ROWS UNBOUNDED PRECEDING) AS session FROM g)
"""
ACTION_TRANSITIONS_SQL = _SESSIONS + """,
t AS (SELECT user_id, action_id, lead(action_id) OVER w AS next_action_id,
             epoch_us(lead(created_at) OVER w) - epoch_us(created_at) AS micros FROM n
      WINDOW w AS (PARTITION BY user_id, session ORDER BY created_at, log_id))
SELECT action_id, next_action_id, CAST(count(*) AS BIGINT) AS transitions, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY action_id) AS share, avg(micros) / 1e6 AS avg_seconds
FROM t GROUP BY action_id, next_action_id
"""
PEAK_CONCURRENT_SESSIONS_SQL = _SESSIONS + """,
s AS (SELECT min(created_at) AS a, max(created_at) AS b FROM n GROUP BY user_id, session),
m AS (SELECT DISTINCT a AS moment FROM s UNION
      SELECT CAST(unnest(generate_series(CAST(a AS DATE) + INTERVAL 1 DAY, CAST(b AS DATE), INTERVAL 1 DAY)) AS TIMESTAMP) FROM s),
o AS (SELECT moment, (SELECT count(*) FROM s WHERE a <= moment) - (SELECT count(*) FROM s WHERE b < moment) AS open FROM m)
SELECT CAST(moment AS DATE) AS date, CAST(max(open) AS BIGINT) AS peak_sessions, arg_min(moment, (-open, moment)) AS peak_at
FROM o WHERE open > 0 GROUP BY 1
"""
