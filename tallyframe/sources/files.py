"""CSV exports and year-partitioned Parquet folders.

CSV is read and written with RFC 4180 quoting (a double quote inside a quoted field is doubled)
and an empty field for NULL.  Blanks around values are kept on both sides (Spark's writer trims
them by default), so ``'Harbor Flats '`` stays distinct from ``'Harbor Flats'``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv_inferred(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """CSV files with a header row; column names from the header, types inferred from the
    values (an extra pass over the sampled fraction of the files)."""
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("inferSchema", "true")
        .option("samplingRatio", str(sampling_ratio))
        .csv(path)
    )


def read_csv_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV files bound to ``schema`` by position: the header line is skipped, its names are
    ignored, and a value that does not fit its type becomes NULL instead of failing the read."""
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("enforceSchema", "true")
        .option("mode", "PERMISSIVE")
        .schema(schema)
        .csv(path)
    )


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV files with a header row."""
    df.write.options(**CSV_OPTIONS).mode(mode).csv(path)


def write_partitions_replacing(df: DataFrame, path: str, column: str) -> None:
    """Write ``df`` under ``path`` split into one sub-folder per value of ``column``.

    Only the sub-folders whose values occur in ``df`` are replaced; the others are left as
    they are.  Spark writes the new files aside and swaps whole partitions in at commit, so a
    job that stops part-way leaves earlier partitions intact and a rerun writes the same files.
    Rows are first brought together by ``column``, in tasks of even size, so that a sub-folder
    gets a few large files rather than one from every task.
    """
    (
        df.hint("rebalance", column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )
