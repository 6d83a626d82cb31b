"""Tables published in versions, so that readers never see a half-written one.

Every version is written to a folder of its own and then listed in a small table of finished
versions.  A write that stops part-way is never listed, and nothing that a reader may be using
is overwritten.  One writer at a time may publish to a table.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F


def _exists(spark: SparkSession, pattern: str) -> bool:
    try:
        spark.read.format("binaryFile").load(pattern)
        return True
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def finished_versions(spark: SparkSession, root: str) -> list[Row]:
    """The newest complete version and all later parts, oldest first: ``version, complete,
    folder``.  Empty when nothing was published yet."""
    if not _exists(spark, f"{root}/finished"):
        if _exists(spark, f"{root}/*.parquet") or _exists(spark, f"{root}/*=*"):
            raise ValueError(f"{root} holds a table that was not published in versions")
        return []
    finished = spark.read.parquet(f"{root}/finished")
    newest = finished.agg(F.coalesce(F.max(F.when(F.col("complete"), F.col("version"))), F.lit(0))).first()[0]
    return finished.where(F.col("version") >= newest).orderBy("version").collect()


def publish(df: DataFrame, root: str, complete: bool = True) -> None:
    """Write ``df`` as the next version: the complete table, or a part that adds to it."""
    root, spark = root.rstrip("/"), df.sparkSession
    versions = finished_versions(spark, root)
    folder = f"{root}/versions/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    number = versions[-1].version + 1 if versions else 1
    entry = spark.range(1).select(F.lit(number).alias("version"), F.lit(complete).alias("complete"), F.lit(folder).alias("folder"))
    entry.coalesce(1).write.mode("append").parquet(f"{root}/finished")
