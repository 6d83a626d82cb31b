"""Registry analyses: one row of ``citizens`` is one registered person (``id`` unique).

Countries are grouped exactly as entered: ``Germany``, ``GERMANY`` and ``'Germany '`` are three
groups and NULL is one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import layout
from tallyframe.sources.store import Store, replace_with_own_summary
from tallyframe.sources.tables import read_table

DEFAULT_BUCKETS = 16
DEFAULT_PREVIEW_ROWS = 5


def count_by_country(citizens: DataFrame) -> DataFrame:
    """People per country, most first, then country ascending with NULL first."""
    counted = citizens.groupBy("country").agg(F.count(F.lit(1)).alias("count"))
    return counted.orderBy(F.desc("count"), F.asc_nulls_first("country"))


def country_key(c: str = "country"):
    """Country as entered, without surrounding blanks and in lower case, so ``Germany``,
    ``GERMANY`` and ``'Germany '`` meet; NULL stays NULL."""
    return F.lower(F.trim(F.col(c)))


def count_by_normalized_country(citizens: DataFrame) -> DataFrame:
    """People per normalised country, with the number of distinct spellings merged into it."""
    counted = citizens.groupBy(country_key().alias("country")).agg(
        F.count(F.lit(1)).alias("count"), F.countDistinct("country").alias("spellings")
    )
    return counted.orderBy(F.desc("count"), F.asc_nulls_first("country"))


def count_rows(df: DataFrame) -> DataFrame:
    """One row: the table's row count (0 when empty)."""
    return df.agg(F.count(F.lit(1)).alias("count"))


def preview(df: DataFrame, k: int = DEFAULT_PREVIEW_ROWS, report: Callable[[str], None] = print) -> DataFrame:
    """Report the schema, then any ``k`` rows (no order is implied)."""
    report(df.schema.treeString())
    return df.limit(k)


def buckets_by_id(citizens: DataFrame, n: int = DEFAULT_BUCKETS) -> DataFrame:
    """``id, bucket``: rows numbered 1, 2, ... by id, bucket = number modulo ``n``."""
    return layout.row_number_buckets(citizens.select("id"), "id", n)


def replace_with_counts(
    spark: SparkSession, store: Store, name: str = "citizens", staging_root: str | None = None
) -> DataFrame:
    """The registry job: replace the citizens table with its own per-country counts.

    The counts are staged durably before the table is replaced, so the table never ends empty
    or partial and a rerun after a stop finishes from the staged copy.  Returns the table as
    replaced.
    """
    def summarize(table: DataFrame) -> DataFrame:
        return table.groupBy("country").agg(F.count(F.lit(1)).alias("count"))

    replace_with_own_summary(spark, store, name, summarize, staging_root)
    return store.read(spark, name)


def citizens_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People per country, most first, then country ascending with NULL first."""
    return count_by_country(read_table(spark, tables_dir, "citizens"))


def citizens_by_normalized_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People per normalised country, with the number of distinct spellings merged into it."""
    return count_by_normalized_country(read_table(spark, tables_dir, "citizens"))


def citizens_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the table's row count (0 when empty)."""
    return count_rows(read_table(spark, tables_dir, "citizens"))


def citizens_preview(spark: SparkSession, tables_dir: str, k: int = DEFAULT_PREVIEW_ROWS) -> DataFrame:
    """Report the schema, then any ``k`` rows (no order is implied)."""
    return preview(read_table(spark, tables_dir, "citizens"), k)


def citizens_row_number_buckets(spark: SparkSession, tables_dir: str, n: int = DEFAULT_BUCKETS) -> DataFrame:
    """``id, bucket``: rows numbered 1, 2, ... by id, bucket = number modulo ``n``."""
    return buckets_by_id(read_table(spark, tables_dir, "citizens"), n)


CITIZENS_BY_COUNTRY_SQL = "SELECT country, count(*) AS count FROM citizens GROUP BY 1"
CITIZENS_COUNT_SQL = "SELECT count(*) AS count FROM citizens"
CITIZENS_BY_NORMALIZED_COUNTRY_SQL = (
    "SELECT lower(trim(country)) AS country, count(*) AS count, count(DISTINCT country) AS spellings "
    "FROM citizens GROUP BY 1"
)
CITIZENS_ROW_NUMBER_BUCKETS_SQL = (
    "SELECT id, CAST(row_number() OVER (ORDER BY id) % 16 AS INT) AS bucket FROM citizens"
)
