"""Reading the forum's relational store over JDBC, and the action catalogue file.

Connection settings come from the environment: ``POSTGRES_HOST`` (default ``db``),
``POSTGRES_PORT`` (default 5432), ``POSTGRES_DB``, ``POSTGRES_USER`` and ``POSTGRES_PASSWORD``.
Tables are read in parallel slices of their primary key, timestamps without zone, and cast to
the declared schema, so nothing is inferred.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agora.schema import ACTION_CATALOGUE, PRIMARY_KEYS, STORE_TABLES

# Table names in the relational store, for each stored table.
RELATIONAL_NAMES = {
    "forum_content": "Content",
    "forum_users": "Users",
    "forum_topics": "Topics",
    "forum_messages": "Messages",
    "activity_logs": "Logs",
    "action_types": "Actions",
    "content_links": "Content_Log",
}


@dataclass(frozen=True)
class ConnectionSettings:
    host: str = "db"
    port: int = 5432
    database: str = ""
    user: str = ""
    password: str = ""

    @staticmethod
    def from_env(env: dict[str, str] | None = None) -> "ConnectionSettings":
        env = os.environ if env is None else env
        return ConnectionSettings(
            host=env.get("POSTGRES_HOST", "db"), port=int(env.get("POSTGRES_PORT", "5432")),
            database=env.get("POSTGRES_DB", ""), user=env.get("POSTGRES_USER", ""),
            password=env.get("POSTGRES_PASSWORD", ""))

    @property
    def url(self) -> str:
        return f"jdbc:postgresql://{self.host}:{self.port}/{self.database}"

    def options(self) -> dict[str, str]:
        return {"url": self.url, "user": self.user, "password": self.password,
                "driver": "org.postgresql.Driver", "preferTimestampNTZ": "true", "fetchsize": "10000"}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast the declared columns, by name and in declared order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_jdbc_table(spark: SparkSession, settings: ConnectionSettings, table: str,
                    partitions: int | None = None) -> DataFrame:
    """Read one store table over JDBC, split into ``partitions`` ranges of its primary key."""
    name = f'"{RELATIONAL_NAMES[table]}"'
    key = PRIMARY_KEYS[table]
    opts = settings.options()
    bounds = (spark.read.format("jdbc").options(**opts)
              .option("query", f'SELECT min("{key}") AS lo, max("{key}") AS hi FROM {name}').load().first())
    reader = spark.read.format("jdbc").options(**opts).option("dbtable", name)
    if bounds is not None and bounds["lo"] is not None and bounds["hi"] > bounds["lo"]:
        parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        reader = (reader.option("partitionColumn", key).option("lowerBound", str(bounds["lo"]))
                  .option("upperBound", str(bounds["hi"] + 1)).option("numPartitions", str(parts)))
    return conform(reader.load(), STORE_TABLES[table])


def read_catalogue_json(spark: SparkSession, path: str) -> DataFrame:
    """Read the action catalogue: one multi-line UTF-8 JSON object with an ``actions`` array.

    Without ``multiLine`` Spark would parse each line as a record and silently find no rows.
    """
    df = (spark.read.schema(ACTION_CATALOGUE).option("multiLine", True).option("encoding", "UTF-8")
          .option("mode", "FAILFAST").json(path))
    return df
