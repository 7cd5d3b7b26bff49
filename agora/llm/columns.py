"""Adding computed columns to a DataFrame of texts, batch by batch."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from agora.llm.words import slices

SLICE_BYTES = 4 << 20
BATCH_ROWS = 512


def bound_batches(spark: SparkSession) -> None:
    """Send texts to Python in batches of at most ``BATCH_ROWS``: Spark's usual 10,000 long texts fill an executor's memory."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, BATCH_ROWS)


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` without the columns that have one of these names in any case."""
    taken = {name.lower() for name in names}
    return df.select(*[df[name] for name in df.columns if name.lower() not in taken])


def add_text_columns(df: DataFrame, text: str, added: T.StructType,
                     start: Callable[[], Callable[[pa.Array], list]]) -> DataFrame:
    """Add the ``added`` columns, computed from column ``text``; all other columns stay as they are.

    ``start`` runs once in each task and returns the function from a slice of texts to one list or
    array for each added column. A column that already has an added column's name is replaced.
    """
    bound_batches(df.sparkSession)
    kept = without(df, [name for name in added.names if name.lower() != text.lower()])
    schema = T.StructType([*kept.schema.fields, *added.fields])

    def run(batches):
        compute = start()
        kinds = [_arrow(field.dataType) for field in added.fields]
        for batch in batches:
            for first, part in slices(batch.column(text), SLICE_BYTES):
                rows = batch.slice(first, len(part))
                values = [v if isinstance(v, pa.Array) else pa.array(v, kind)
                          for v, kind in zip(compute(part), kinds)]
                yield pa.RecordBatch.from_arrays([*rows.columns, *values], names=schema.names)

    return kept.mapInArrow(run, schema)


def _arrow(kind: T.DataType) -> pa.DataType:
    if isinstance(kind, T.ArrayType):
        return pa.list_(_arrow(kind.elementType))
    if isinstance(kind, T.StructType):
        return pa.struct([(field.name, _arrow(field.dataType)) for field in kind.fields])
    return {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(),
            "boolean": pa.bool_(), "binary": pa.binary()}[kind.simpleString()]
