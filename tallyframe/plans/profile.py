"""A quality profile of whole tables: rows, NULLs, blank texts and distinct values per column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.sources.tables import read_table

SOURCES = ("fire_calls", "ratings", "movies", "iot", "citizens", "realestate")
# Base-2 logarithm of a sketch's registers: 2 ** 14 estimate within about 1%, in 16 kB a column.
SKETCH_SIZE = 14


def profile_columns(table: DataFrame, name: str) -> DataFrame:
    """One row per column of ``table``: ``table_name, column_name, rows, nulls, blanks,
    distinct_values``.

    Blanks are texts that are empty or hold only spaces.  Distinct values are estimated; all
    columns are profiled in one pass, and an empty table has zeros.
    """

    def measures(field: T.StructField) -> list:
        value = F.col(f"`{field.name}`")
        # Hashed first, so that values of every type, empty text too, enter the sketch alike.
        sketch = F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_SIZE)
        blank = F.count_if(F.trim(value) == "") if isinstance(field.dataType, T.StringType) else F.lit(0).cast("bigint")
        return [F.lit(field.name).alias("column_name"), F.count_if(value.isNull()).alias("nulls"),
                blank.alias("blanks"), F.hll_sketch_estimate(sketch).alias("distinct_values")]

    columns = F.array(*[F.struct(*measures(field)) for field in table.schema])
    profiled = table.agg(F.count("*").alias("rows"), columns.alias("_columns")).withColumn("_column", F.explode("_columns"))
    return profiled.select(
        F.lit(name).alias("table_name"), "_column.column_name", "rows", "_column.nulls", "_column.blanks", "_column.distinct_values"
    )


def sources_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every column of all six sources, to check them before reports rely on them."""
    return reduce(DataFrame.unionByName, [profile_columns(read_table(spark, tables_dir, name), name) for name in SOURCES])


# The profile of one table's column in DuckDB SQL, with exact distinct counts.
COLUMN_PROFILE_SQL = """
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows, count(*) - count("{column}") AS nulls,
  {blanks} AS blanks, count(DISTINCT "{column}") AS distinct_values FROM {table}
"""
