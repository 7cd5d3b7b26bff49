"""Bounded samples for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DRAWS = 1 << 30


def sample_by_class(rows: DataFrame, key: str, label: Column, most: int, total: int | None = None) -> DataFrame:
    """About ``most`` rows of each class (all of a smaller one), drawn by a hash of ``key``.

    With ``total``, many classes share about that many rows. The classes are counted over all rows. ``label`` must have few values; rows where it is null are
    left out. The same rows are drawn on every run. The result has the extra column ``_class``.
    """
    classed = rows.withColumn("_class", label).where("_class IS NOT NULL")
    counts = {row["_class"]: row["count"] for row in classed.groupBy("_class").count().collect()}
    if not counts:
        return classed
    most = min(most, max(total // len(counts), 1)) if total else most
    chance = F.create_map(*[F.lit(x) for name, count in counts.items() for x in (name, min(1.0, most / count))])
    draw = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(DRAWS))
    return classed.where(draw < chance[F.col("_class")] * DRAWS)
