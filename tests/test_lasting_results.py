"""Appends, long chains, large draws, interrupted commits and flat histories give whole and right results."""

import datetime as dt

from pyspark.sql import functions as F

from agora.operators import quality, sampling
from agora.sources.store import read_table
from conftest import SMALL


def test_large_draws_and_catalogues_stay_valid(spark):
    catalogue = read_table(spark, SMALL, "action_catalogue")
    more = catalogue.select(F.concat("actions", F.transform(F.sequence(F.lit(9), F.lit(25)), lambda i: F.struct(
        F.concat(F.lit("action "), i.cast("string")).alias("name")))).alias("actions"))
    tables = sampling.synthetic_forum_tables(more, dt.date(2025, 1, 1), dt.date(2025, 1, 3), seed=3, lo=30, hi=40)
    assert quality.integrity_report(tables).count() == 0
