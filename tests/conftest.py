"""Shared fixtures: one local Spark session and a DuckDB comparison helper."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from agora.session import DEFAULT_CONF
from agora.sources.store import ALL_TABLES

DATA_DIR = os.environ["TEST_DATA_DIR"]
SMALL = os.path.join(DATA_DIR, "sf0.001")
ODD = os.path.join(os.path.dirname(DATA_DIR.rstrip("/")), "odd") if not os.path.isdir(
    os.path.join(DATA_DIR, "odd")) else os.path.join(DATA_DIR, "odd")


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[4]").appName("agora-tests")
    for k, v in DEFAULT_CONF.items():
        builder = builder.config(k, v)
    session = (builder.config("spark.sql.shuffle.partitions", "8")
               .config("spark.default.parallelism", "4")
               .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="agora-test-ckpt-"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(session.conf.get("spark.checkpoint.dir"))
    yield session
    session.stop()


def duck_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    """Run reference SQL in DuckDB over the Parquet tables of ``root``."""
    con = duckdb.connect()
    for name in ALL_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def assert_same_rows(df, sql: str, root: str, ordered: bool = False):
    """The Spark frame and the DuckDB query give the same columns and the same rows."""
    cols, expected = duck_rows(sql, root)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    if not ordered:
        key = lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)
        got, exp = sorted(got, key=key), sorted(exp, key=key)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert g == e, (g, e)
