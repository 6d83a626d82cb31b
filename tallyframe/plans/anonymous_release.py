"""Publishing the registry as counts in which nobody can be singled out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.lineage import cut_lineage
from tallyframe.sources.store import Store
from tallyframe.sources.tables import read_table

SMALLEST_GROUP = 10
# From most to least detail.
LEVELS = (("country", "city", "decade"), ("country", "decade"), ("country",))


def anonymous_release(citizens: DataFrame, smallest: int = SMALLEST_GROUP) -> DataFrame:
    """``level, country, city, decade, people``: everyone in as much detail as groups of at least
    ``smallest`` people allow.

    People whose country, city and decade of birth are too rare are counted by country and
    decade, and where that is too rare, by country.  Nobody is counted twice, and whoever is
    left is withheld.  NULL is a value like any other.

    People are counted once; the later levels add up counts that were too small.
    """
    decade = (F.year("birth_date") - F.pmod(F.year("birth_date"), F.lit(10))).alias("decade")
    left = cut_lineage(citizens.groupBy("country", "city", decade).agg(F.count("*").alias("people")))
    released = []
    for level, traits in enumerate(LEVELS, 1):
        groups = left.groupBy(*traits).agg(F.sum("people").alias("people"))
        shown = [F.col(c) if c in traits else F.lit(None).cast(left.schema[c].dataType).alias(c) for c in LEVELS[0]]
        released.append(groups.where(F.col("people") >= smallest).select(F.lit(level).alias("level"), *shown, "people"))
        left = groups.where(F.col("people") < smallest).select(*shown, "people")
    return reduce(DataFrame.union, released)


def publish_release(spark: SparkSession, source: Store, sink: Store) -> DataFrame:
    """Write the release to table ``citizensRelease``, replacing any earlier one."""
    sink.replace(anonymous_release(source.read(spark, "citizens")), "citizensRelease")
    return sink.read(spark, "citizensRelease")


def citizens_anonymous_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of people in as much detail as groups of ten allow."""
    return anonymous_release(read_table(spark, tables_dir, "citizens"))


ANONYMOUS_RELEASE_SQL = """
WITH people AS (SELECT country, city, CAST(floor(year(birth_date) / 10) * 10 AS INT) AS decade FROM citizens),
first AS (SELECT *, count(*) OVER (PARTITION BY country, city, decade) AS n1 FROM people),
second AS (SELECT *, count(*) OVER (PARTITION BY country, decade, n1 >= 10) AS n2 FROM first),
third AS (SELECT *, count(*) OVER (PARTITION BY country, n1 >= 10 OR n2 >= 10) AS n3 FROM second)
SELECT 1 AS level, country, city, decade, count(*) AS people FROM third WHERE n1 >= 10 GROUP BY ALL
UNION ALL SELECT 2, country, NULL, decade, count(*) FROM third WHERE n1 < 10 AND n2 >= 10 GROUP BY ALL
UNION ALL SELECT 3, country, NULL, NULL, count(*) FROM third WHERE n1 < 10 AND n2 < 10 AND n3 >= 10 GROUP BY ALL
"""
