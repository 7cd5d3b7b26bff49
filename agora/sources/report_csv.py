"""The daily report as one CSV file.

Spark writes a folder of part files; the report is a single small file, so it is written as one
partition into a fresh staging folder and the part file is then renamed onto the target path,
replacing an older report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.schema import REPORT
from agora.session import new_work_path


def _fs(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def write_report_csv(report: DataFrame, path: str, order_by: str = "day") -> str:
    """Write ``report`` as one CSV with a header, rows ordered by ``order_by``, replacing ``path``.

    Doubles are written as plain decimals with one place, never in exponent form.
    """
    spark = report.sparkSession
    cols = []
    for f in report.schema.fields:
        if f.dataType.typeName() == "double":
            cols.append(F.call_function("format_number", F.col(f.name), F.lit("0.0")).alias(f.name))
        else:
            cols.append(F.col(f.name).cast("string").alias(f.name))
    staging = new_work_path(spark, "report-staging")
    (report.coalesce(1).sortWithinPartitions(order_by).select(*cols)
     .write.mode("errorifexists").option("header", True).csv(staging))
    fs, staged = _fs(spark, staging)
    parts = [s.getPath() for s in fs.listStatus(staged) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    target_fs, target = _fs(spark, path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    # Copy with overwrite: an older report at the target is replaced in place.
    ok = spark._jvm.org.apache.hadoop.fs.FileUtil.copy(fs, parts[0], target_fs, target, False, True, conf)
    if not ok:
        raise RuntimeError(f"could not write the report to {path}")
    fs.delete(staged, True)
    return path


def read_report_csv(spark: SparkSession, path: str, schema=REPORT) -> DataFrame:
    """Read a written report back with its declared schema."""
    return spark.read.schema(schema).option("header", True).csv(path)
