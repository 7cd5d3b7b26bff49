"""Reading and writing the forum store as Parquet tables with declared schemas.

A store is a folder holding one Parquet dataset per table (``<root>/<table>.parquet``). Reads
always pass the declared schema, so nothing is inferred and column pruning and filter pushdown
reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agora.schema import COLUMN_DEFAULTS, INPUT_TABLES, NOW, STORE_TABLES, Tables

ALL_TABLES = {**STORE_TABLES, **INPUT_TABLES}
DATE_PARTITION = "created_date"


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one stored table with its declared schema."""
    schema = schema or ALL_TABLES[table]
    return spark.read.schema(schema).parquet(table_path(root, table))


def read_store(spark: SparkSession, root: str) -> Tables:
    """Read the seven store tables of ``root``."""
    return Tables.from_names({name: read_table(spark, root, name) for name in STORE_TABLES})


def read_extended(spark: SparkSession, root: str, additions: str) -> Tables:
    """The store at ``root`` with the rows that jobs have added in another folder; tables without additions are as stored."""
    frames = read_store(spark, root).by_name()
    return Tables.from_names({name: rows.unionByName(read_table(spark, additions, name)) if path_exists(spark, table_path(additions, name)) else rows
                              for name, rows in frames.items()})


def apply_defaults(df: DataFrame, table: str, now: dt.datetime | None = None) -> DataFrame:
    """Add the columns of ``table`` that ``df`` omits, with the schema's defaults, in table order.

    ``now`` is the insert time given to an omitted content creation time; it is fixed once per
    batch (the current time when not given), so every row of one append gets the same value.
    A column that is present keeps its values, explicit NULLs included.
    """
    schema = ALL_TABLES[table]
    stamp = (now or dt.datetime.now()).replace(tzinfo=None).isoformat(sep=" ")
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType))
            continue
        default = COLUMN_DEFAULTS.get((table, field.name))
        value = F.lit(stamp) if default == NOW else F.lit(default)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def append_table(df: DataFrame, root: str, table: str, partition_by: list[str] | None = None,
                 now: dt.datetime | None = None) -> None:
    """Append rows to a stored table, creating it when missing; omitted columns get their defaults.

    A table stored by date gets its new rows by date as well: Spark reads no files beside partitions.
    """
    writer = apply_defaults(df, table, now) if table in ALL_TABLES else df
    if not partition_by and is_date_partitioned(df.sparkSession, table_path(root, table)):
        writer, partition_by = writer.withColumn(DATE_PARTITION, F.to_date("created_at")), [DATE_PARTITION]
    w = writer.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(table_path(root, table))


def is_date_partitioned(spark: SparkSession, path: str) -> bool:
    """Whether the stored table has folders by date of creation."""
    folders = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{DATE_PARTITION}=*")
    found = folders.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(folders)
    return found is not None and len(found) > 0


def create_tables(spark: SparkSession, root: str, tables: dict[str, T.StructType] | None = None) -> list[str]:
    """Create every missing store table as an empty typed Parquet dataset; return those created."""
    created = []
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for name, schema in (tables or STORE_TABLES).items():
        path = jvm_path(table_path(root, name))
        if not path.getFileSystem(conf).exists(path):
            spark.createDataFrame([], schema).write.mode("errorifexists").parquet(table_path(root, name))
            created.append(name)
    return created


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def write_by_date(df: DataFrame, path: str) -> None:
    """Write rows into a folder for each date of ``created_at``, in files of even size instead of one for each task and date."""
    (df.withColumn(DATE_PARTITION, F.to_date("created_at")).hint("rebalance", DATE_PARTITION)
     .write.mode("errorifexists").partitionBy(DATE_PARTITION).parquet(path))


def write_store(tables: Tables, root: str, date_partitioned: bool = True) -> None:
    """Write all seven tables under a new ``root``; content and logs are partitioned by date.

    Fails if a table already exists there, so an existing store is never replaced.
    """
    for name, df in tables.by_name().items():
        cols = [f.name for f in STORE_TABLES[name].fields]
        if date_partitioned and name in ("forum_content", "activity_logs"):
            write_by_date(df.select(*cols), table_path(root, name))
        else:
            df.select(*cols).write.mode("errorifexists").parquet(table_path(root, name))
